"""Incremental, out-of-order and repeated loads and merges produce the same tables as a single full load."""

import random

import pytest

from edgewise.jobs.history import StoredHistory
from edgewise.jobs.loads import EdgeLoader, PageLoader
from edgewise.operators.triangles import find_new_triangles
from edgewise.queries import loads
from edgewise.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="module")
def log(spark, folder):
    return read_table(spark, folder, "follow_changes")


def test_edge_load_is_idempotent(spark, folder, tmp_path):
    lines_df = read_table(spark, folder, "edge_lines")
    loader = EdgeLoader(spark, str(tmp_path))
    for batch_df in (lines_df.filter("line_id % 2 = 0"), lines_df, lines_df):
        loader.load(batch_df)
    assert_rows(loader.ledger(), run_sql(folder, loads.EDGE_LINES_LOAD_SQL)[1])
    assert (
        loader.table.read_batches(2).isEmpty()
        and loader.quarantine.read_batches(2).isEmpty()
    )
    assert_rows(
        loader.quarantine.read().filter("line_text = '7;8'").drop("line_id"),
        [("b.txt", "7;8", "short")],
    )


def test_page_files_load_in_any_order(spark, folder, tmp_path):
    lines_df = read_table(spark, folder, "page_lines")
    loader = PageLoader(spark, str(tmp_path))
    for file_name in ("b.txt", "a.txt", "c.txt", "a.txt"):
        loader.load(lines_df.filter(lines_df.file_name == file_name))
    assert_rows(loader.table.read(), run_sql(folder, loads.PAGE_LINES_LOAD_SQL)[1])
    assert loader.quarantine.read().count() == 13
