"""Output directories that let a job resume after an interruption.

A directory is committed only once its marker files exist. Partial output is never deleted, because its writer
may still be running: subsequent attempts go to the subdirectories ``retry-1``, ``retry-2`` and so on.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.frames import union_all
from edgewise.sources import files

SUCCESS_MARKER = "_SUCCESS"
METADATA_FILE = "_NOTES.json"


def _find_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> set[str]:
    """Return the directories containing the marker file, among the glob matches and their retry subdirectories."""
    marker_paths = files.glob(
        spark, files.join(pattern, f"{{{marker},retry-*/{marker}}}")
    )
    return {path.removesuffix(f"/{marker}") for path in marker_paths}


def find_completed_attempt(
    spark: SparkSession, output_dir: str, marker: str = SUCCESS_MARKER
) -> str | None:
    """Return the path of the completed attempt for ``output_dir``, or ``None`` if no attempt has completed."""
    return (
        min(_find_folders_with_marker(spark, output_dir, marker), default=None)
        if files.is_folder(spark, output_dir)
        else None
    )


def next_attempt(spark: SparkSession, output_dir: str) -> str:
    """Return the first unused attempt path: ``output_dir`` itself or a retry subdirectory."""
    retry_paths = (
        files.join(output_dir, f"retry-{attempt}") for attempt in itertools.count(1)
    )
    return next(
        path
        for path in itertools.chain([output_dir], retry_paths)
        if not files.exists(spark, path)
    )


def mark_complete(
    spark: SparkSession, path: str, metadata: Mapping[str, Any] | None = None
) -> None:
    """Ensure the success marker exists, even if Spark is configured to omit it, and write optional metadata."""
    if not files.exists(spark, files.join(path, SUCCESS_MARKER)):
        files.write_text(spark, files.join(path, SUCCESS_MARKER), "")
    if metadata is not None:
        files.write_text(spark, files.join(path, METADATA_FILE), json.dumps(metadata))


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the metadata of a completed output, or an empty dict if it has no metadata file."""
    metadata_path = files.join(path, METADATA_FILE)
    return (
        json.loads(files.read_text(spark, metadata_path))
        if files.exists(spark, metadata_path)
        else {}
    )


def require_matching_origin(
    spark: SparkSession, path: str, origin: Mapping[str, Any]
) -> None:
    """Raise ``ValueError`` unless the output's metadata shows it was built from the input described by ``origin``."""
    metadata = read_metadata(spark, path)
    for key, expected in origin.items():
        if metadata.get(key, "unknown") != expected:
            raise ValueError(
                f"{path} was made from {key} {metadata.get(key, 'unknown')}, not {expected}"
            )


def compute_fingerprints(**dfs: DataFrame | None) -> dict[str, str | None]:
    """Compute an order-independent digest of each DataFrame's rows in one job. ``None`` inputs map to ``None``."""
    provided_dfs = {name: df for name, df in dfs.items() if df is not None}
    hashes = union_all(
        df.selectExpr(f"xxhash64(*) AS {name}") for name, df in provided_dfs.items()
    )
    digest_exprs = (
        f"count({name}) || ':' || coalesce(sum(CAST({name} AS decimal(28, 0))), 0) AS {name}"
        for name in provided_dfs
    )
    return dict.fromkeys(dfs) | hashes.selectExpr(*digest_exprs).first().asDict()


class NumberedFolders:
    """Output directories for successive iterations or batches, laid out as ``<root>/<number>``.

    If ``noted`` is true, an output also needs its metadata file to be considered complete.
    """

    def __init__(self, spark: SparkSession, root: str, noted: bool = False):
        self._spark = spark
        self._root = root
        self._markers = (SUCCESS_MARKER, METADATA_FILE) if noted else (SUCCESS_MARKER,)

    def finished(self) -> dict[int, str]:
        """Return the paths of all completed outputs, keyed by number in ascending order."""
        pattern = files.join(self._root, "*")
        paths = set.intersection(
            *(
                _find_folders_with_marker(self._spark, pattern, marker)
                for marker in self._markers
            )
        )
        paths_by_number: dict[int, str] = {}
        for path in sorted(paths):
            if match := re.search(r"/(\d+)(/retry-\d+)?$", path):
                paths_by_number.setdefault(int(match[1]), path)
        return dict(sorted(paths_by_number.items()))

    def unbroken_run(self, first: int, last: int) -> list[str]:
        """Return the paths of completed outputs from ``first`` to ``last`` inclusive, stopping at the first gap."""
        completed = self.finished()
        return [
            completed[number]
            for number in itertools.takewhile(
                completed.__contains__, range(first, last + 1)
            )
        ]

    def next_attempt(self, number: int) -> str:
        """Return the path for the next attempt at writing output ``number``."""
        return next_attempt(self._spark, files.join(self._root, number))
