"""Queries that run the raw edge file jobs on the ``edge_lines`` archive and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs import followers, inspection, paths, triangles
from edgewise.plans.workspace import new_scratch_path
from edgewise.queries.inputs import (
    LINE_EDGES_SQL,
    LINE_FIELDS_SQL,
    scratch_quarantine,
    unpack_text_files,
)
from edgewise.queries.triangles import HITS_BY_RULE_SQL, MARKED_PATHS_SQL
from edgewise.sources.tables import read_table


def _unpack_edge_files(spark: SparkSession, folder: str) -> str:
    return unpack_text_files(spark, folder, "edge_lines")


def _run_follower_count_job(
    spark: SparkSession, folder: str, output_format: str, tokenized: bool = False
) -> DataFrame:
    source = _unpack_edge_files(spark, folder)
    output = new_scratch_path(spark, "counts")
    counts = followers.count_followers(
        spark, source, output, output_format, tokenized, scratch_quarantine(spark)
    )
    return counts.withColumnsRenamed({"id": "account", "line": "out_line"})


def follower_count_tsv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count followers from files that may have multiple edges per line, and write sorted TSV files."""
    return _run_follower_count_job(spark, folder, "tsv", tokenized=True).drop(
        "out_line"
    )


FOLLOWER_COUNT_TSV_JOB_SQL = r"""
    SELECT split_part(token, ',', 2) AS account, count(*) AS followers
    FROM (SELECT unnest(regexp_split_to_array(line_text, '[ \t\f]+')) AS token FROM edge_lines)
    WHERE split_part(token, ',', 2) <> '' GROUP BY account"""


def follower_count_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count followers from files with one edge per line, and publish the result as headerless CSV."""
    return _run_follower_count_job(spark, folder, "csv")


FOLLOWER_COUNT_CSV_JOB_SQL = f"""
    SELECT dst AS account, count(*) AS followers FROM ({LINE_FIELDS_SQL}) WHERE dst <> '' GROUP BY dst"""


def follower_count_tuple_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count followers from files with one edge per line, and write ``(id,count)`` lines."""
    return _run_follower_count_job(spark, folder, "tuples")


FOLLOWER_COUNT_TUPLE_JOB_SQL = f"""
    SELECT *, concat('(', account, ',', followers, ')') AS out_line FROM ({FOLLOWER_COUNT_CSV_JOB_SQL})"""


def cap_ids_inclusive(
    spark: SparkSession, folder: str, max_id: int = 50_000
) -> DataFrame:
    """Return raw edges with both ids numerically at most ``max_id``, preserving the original id strings."""
    return paths.read_capped_edges(
        spark, _unpack_edge_files(spark, folder), max_id, scratch_quarantine(spark)
    )


CAP_IDS_INCLUSIVE_SQL = f"""
    SELECT src, dst FROM ({LINE_EDGES_SQL})
    WHERE regexp_full_match(src, '[-+]?[0-9]+') AND TRY_CAST(src AS BIGINT) <= 50000
        AND regexp_full_match(dst, '[-+]?[0-9]+') AND TRY_CAST(dst AS BIGINT) <= 50000"""


def two_hop_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the two-hop walks in the raw files to gauge the cost of enumerating them."""
    return paths.count_walks(
        spark,
        _unpack_edge_files(spark, folder),
        new_scratch_path(spark, "walks"),
        scratch_quarantine(spark),
    )


TWO_HOP_CARDINALITY_JOB_SQL = f"""
    WITH edges AS ({LINE_EDGES_SQL})
    SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS walks FROM edges x JOIN edges y ON x.dst = y.src"""


def two_hop_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enumerate the two-hop paths in the raw files and write them as ``start,mid,end`` lines."""
    source = _unpack_edge_files(spark, folder)
    output = new_scratch_path(spark, "paths")
    return paths.list_paths(spark, source, output, bad_lines=scratch_quarantine(spark))


TWO_HOP_PATHS_JOB_SQL = (
    f"WITH edges AS ({LINE_EDGES_SQL}) SELECT src, mid, dst FROM ({MARKED_PATHS_SQL})"
)


def triangle_count_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles in two stages: write all two-hop paths, then count those with a closing edge."""
    source = _unpack_edge_files(spark, folder)
    staging = new_scratch_path(spark, "paths")
    output = new_scratch_path(spark, "triangles")
    return triangles.count_triangles_staged(
        spark, source, staging, output, bad_lines=scratch_quarantine(spark)
    )


TRIANGLE_COUNT_STAGED_JOB_SQL = f"""
    WITH edges AS ({LINE_EDGES_SQL})
    SELECT count(*) AS paths, count(*) FILTER (closed) AS hits, hits // 3 AS triangles FROM ({MARKED_PATHS_SQL})"""


def triangle_count_guarded_probe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count two-hop paths and triangles in one job, excluding round trips and without materializing the paths."""
    return triangles.count_paths_and_triangles(
        spark, _unpack_edge_files(spark, folder), bad_lines=scratch_quarantine(spark)
    )


TRIANGLE_COUNT_GUARDED_PROBE_JOB_SQL = f"""
    WITH edges AS ({LINE_EDGES_SQL}), once AS (SELECT DISTINCT * FROM edges)
    SELECT count(*) AS paths, count(z.src) AS hits, hits // 3 AS triangles
    FROM edges x JOIN once y ON x.dst = y.src LEFT JOIN once z ON z.src = y.dst AND z.dst = x.src
    WHERE x.src <> y.dst"""


def triangle_count_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles as closed three-hop walks, including duplicate edges."""
    source = _unpack_edge_files(spark, folder)
    return triangles.count_triangles(
        spark, source, "walks", bad_lines=scratch_quarantine(spark)
    )


TRIANGLE_COUNT_WALKS_JOB_SQL = f"""
    WITH edges AS ({LINE_EDGES_SQL})
    SELECT hits, hits // 3 AS triangles FROM ({HITS_BY_RULE_SQL}) WHERE rule = 'walks'"""


def triangle_count_set_probe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles from the distinct accounts that connect each edge's destination back to its source."""
    source = _unpack_edge_files(spark, folder)
    return triangles.count_triangles(
        spark, source, "set_probe", bad_lines=scratch_quarantine(spark)
    )


TRIANGLE_COUNT_SET_PROBE_JOB_SQL = f"""
    WITH edges AS ({LINE_EDGES_SQL})
    SELECT hits, hits // 3 AS triangles FROM ({HITS_BY_RULE_SQL}) WHERE rule = 'set_probe'"""


def edge_csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files as headerless CSV with two string columns and print a preview."""
    return inspection.preview_csv(spark, _unpack_edge_files(spark, folder), columns=2)


EDGE_CSV_SCAN_JOB_SQL = r"""
    SELECT nullif(fields.quoted0 || fields.plain0, '') AS c0, nullif(fields.quoted1 || fields.plain1, '') AS c1
    FROM (
        SELECT regexp_extract(
            line_text, '^(?:"([^"]*)"|([^,]*))(?:,(?:"([^"]*)"|([^,]*)))?', ['quoted0', 'plain0', 'quoted1', 'plain1']
        ) AS fields
        FROM edge_lines WHERE NOT regexp_full_match(line_text, '[\x00- ]*')
    )"""


def edge_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues per input file: malformed lines, extra fields, self-follows and duplicates."""
    return inspection.report_edge_files(read_table(spark, folder, "edge_lines"))


EDGE_FILES_REPORT_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
        count(*) FILTER (good AND line_text LIKE '%,%,%') AS extra_field_lines,
        count(*) FILTER (good AND src = dst) AS self_follows,
        count(*) FILTER (good AND copy_number > 1) AS repeated_edges
    FROM (
        SELECT *, src <> '' AND dst <> '' AS good,
            row_number() OVER (PARTITION BY src, dst ORDER BY line_id) AS copy_number
        FROM ({LINE_FIELDS_SQL})
    )
    GROUP BY file_name"""
