"""Tests for valid edge cases: IDs that start with a byte order mark (BOM) and data with no training examples."""

import logging

import pytest

from edgewise.jobs.answers import predict_ungraded_answers
from edgewise.plans.frames import create_local_df
from edgewise.queries.catalog import QUERIES, get_reference_sql
from edgewise.sources import readers, writers
from tests.support import assert_rows, run_sql, write_tables

BOM_LINES = ["\ufeffa,\ufeffb", "\ufeffb,\ufeffc", "\ufeffc,\ufeffa"]


@pytest.mark.parametrize(
    "name",
    [
        "follower_count_tsv_job",
        "follower_count_csv_job",
        "edge_csv_scan_job",
        "two_hop_paths_job",
        "triangle_count_staged_job",
        "stream_distinct_edges",
    ],
)
def test_bom_in_id_is_preserved_at_start_of_file(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        {"edge_lines": [(n, "a.txt", line) for n, line in enumerate(BOM_LINES)]},
    )
    assert_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))[1]
    )


def test_bom_is_not_duplicated_in_quoted_csv_field(spark, tmp_path):
    rows = [("\ufeffa,b", 1)]
    path = str(tmp_path / "out")
    writers.write_csv(create_local_df(spark, rows, "id string, n bigint"), path)
    assert_rows(readers.read_csv(spark, path, "id string, n bigint"), rows)


@pytest.fixture
def nothing_graded(tmp_path):
    return write_tables(tmp_path, {"answers": [(1, None, 1, 2, 3, 4, 5)] * 2})


@pytest.mark.parametrize("name", ["stream_answer_scoring"])
def test_queries_without_training_examples_warn_and_predict_null(
    spark, nothing_graded, caplog, name
):
    with caplog.at_level(logging.WARNING):
        assert_rows(QUERIES[name](spark, nothing_graded), [(1, False, None)])
    assert "no usable examples" in caplog.text
