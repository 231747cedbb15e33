"""Hadoop FileSystem helpers for any path that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_path: str, *segments: object) -> str:
    """Append segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *map(str, segments)])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def require_present(spark: SparkSession, *patterns: str) -> None:
    """Fail fast if an input path or glob pattern matches nothing."""
    for pattern in patterns:
        if not count_matches(spark, pattern):
            raise FileNotFoundError(f"input path does not exist: {pattern}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _matches(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def count_matches(spark: SparkSession, pattern: str) -> int:
    return len(_matches(spark, pattern))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    matches = _matches(spark, pattern)
    return [matches[index].getPath().toString() for index in range(len(matches))]


def read_parquet_row_counts(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield the row count of each Parquet file, read from its footer."""
    class_names = (
        "java.net.URI",
        "org.apache.hadoop.fs.Path",
        "org.apache.parquet.hadoop.ParquetFileReader",
    )
    uri_class, path_class, reader_class = (
        getattr(spark._jvm, name) for name in class_names
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    open_file = reader_class.open
    for uri in uris:
        reader = open_file(hadoop_conf, path_class(uri_class(uri)))
        try:
            yield reader.getRecordCount()
        finally:
            reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def remove_on_exit(spark: SparkSession, owned_path: str) -> None:
    """Register a directory that this process has just written for deletion on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, owned_path)
    fs.deleteOnExit(hadoop_path)


class OwnedFolder:
    """A temporary directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        require_absent(spark, path)
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
