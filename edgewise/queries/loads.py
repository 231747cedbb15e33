"""Queries that load the three raw line archives into typed tables and read back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.loads import AnswerLoader, EdgeLoader, PageLoader
from edgewise.plans.workspace import new_scratch_path
from edgewise.queries.inputs import LINE_FIELDS_SQL
from edgewise.sources.tables import read_table


def edge_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw edge lines and return each line's numeric edge or quarantine reason."""
    loader = EdgeLoader(spark, new_scratch_path(spark, "edges"))
    loader.load(read_table(spark, folder, "edge_lines"))
    return loader.ledger().toDF("line_id", "status", "follower_id", "followed_id")


EDGE_LINES_LOAD_SQL = f"""
    SELECT line_id,
        CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank' WHEN src = '' OR dst = '' THEN 'short'
            WHEN src_number IS NULL OR dst_number IS NULL THEN 'not_numeric' ELSE 'ok' END AS status,
        if(status = 'ok', src_number, NULL) AS follower_id, if(status = 'ok', dst_number, NULL) AS followed_id
    FROM (
        SELECT *, if(regexp_full_match(src, '[-+]?[0-9]+'), TRY_CAST(src AS BIGINT), NULL) AS src_number,
            if(regexp_full_match(dst, '[-+]?[0-9]+'), TRY_CAST(dst AS BIGINT), NULL) AS dst_number
        FROM ({LINE_FIELDS_SQL})
    )"""


def page_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw adjacency lines and return one row per page with its score and links."""
    loader = PageLoader(spark, new_scratch_path(spark, "pages"))
    loader.load(read_table(spark, folder, "page_lines"))
    return loader.table.read().withColumnRenamed("id", "page")


PAGE_LINES_LOAD_SQL = r"""
    SELECT pieces[1] AS page, line_id, TRY_CAST(pieces[2] AS DOUBLE) AS score, pieces[3:] AS links
    FROM (SELECT line_id, regexp_extract_all(line_text, '[^ ]+') AS pieces FROM page_lines)
    WHERE regexp_full_match(pieces[2], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND TRY_CAST(pieces[2] AS DOUBLE) < 1e9
    QUALIFY row_number() OVER (PARTITION BY pieces[1] ORDER BY line_id DESC) = 1"""


def answer_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw answer lines and return each line's label and features, or its quarantine reason."""
    loader = AnswerLoader(spark, new_scratch_path(spark, "answers"))
    loader.load(read_table(spark, folder, "answer_lines"))
    return loader.ledger().withColumnRenamed("id", "answer")


ANSWER_LINES_LOAD_SQL = r"""
    WITH split AS (SELECT line_id, string_split(line_text, ',') AS fields FROM answer_lines),
    parsed AS (
        SELECT *, [
            if(regexp_full_match(piece, '[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                AND isfinite(TRY_CAST(piece AS DOUBLE)), TRY_CAST(piece AS DOUBLE), NULL)
            FOR piece IN list_prepend(fields[2], regexp_extract_all(fields[3], '[^ ]+'))
        ] AS numbers
        FROM split
    ),
    checked AS (
        SELECT *, CASE WHEN len(fields) < 3 THEN 'short' WHEN fields[1] = '' THEN 'no_id'
            WHEN numbers[1] IS NULL OR numbers[1] NOT IN (0, 1, 2) THEN 'bad_label'
            WHEN len(numbers) <> 6 OR list_count(numbers) <> 6 THEN 'bad_features' ELSE 'ok' END AS status
        FROM parsed
    )
    SELECT line_id, status, if(status = 'ok', fields[1], NULL) AS answer,
        if(status = 'ok', TRY_CAST(numbers[1] AS INT), NULL) AS label, if(status = 'ok', numbers[2:], NULL) AS features
    FROM checked"""
