import pytest
from pyspark.sql.functions import raise_error

from edgewise.plans.frames import create_local_df
from edgewise.plans.sizing import session_settings
from edgewise.sources import stored
from edgewise.sources.stored import AppendTable, CounterTable, KeyedTable
from tests.support import assert_rows

SCHEMA = "name string, amount bigint"


@pytest.fixture
def batch(spark):
    return lambda **amounts: create_local_df(spark, amounts.items(), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])


def test_new_table_is_empty(keyed):
    assert keyed.last_batch() is None
    assert keyed.read().dtypes == [("name", "string"), ("amount", "bigint")]
    assert_rows(keyed.read(), [])


def test_upserts_deletes_and_time_travel(keyed, batch):
    keyed.write(batch(a=1, b=2, c=3))
    keyed.write(batch(a=10, b=0, d=4), delete_when="amount = 0")
    keyed.write(batch(b=20, d=0, e=0), delete_when="amount = 0")
    assert_rows(keyed.read(), [("a", 10), ("b", 20), ("c", 3)])
    assert_rows(keyed.read(through=1), [("a", 10), ("c", 3), ("d", 4)])
    assert_rows(keyed.read_batches(2), [("b", 20), ("d", 0), ("e", 0)])


def test_write_skips_already_committed_batch_id(spark, tmp_path, batch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.write(batch(a=1), 5)
    assert not table.write(batch(a=2), 5)
    assert_rows(table.read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged(keyed, batch):
    keyed.write(batch(a=1))
    with pytest.raises(Exception, match="lost"):
        keyed.write(
            batch(a=2, b=3).repartition(2).withColumn("amount", raise_error("lost")), 1
        )
    assert_rows(keyed.read(), [("a", 1)])
    keyed.write(batch(a=2, b=3), 1)
    assert_rows(keyed.read(), [("a", 2), ("b", 3)])


def test_uncommitted_batch_is_ignored_but_not_deleted(keyed, batch, tmp_path):
    keyed.write(batch(stale=1), 0)
    (tmp_path / "batches/0/_SUCCESS").unlink()
    uncommitted_files = set((tmp_path / "batches/0").glob("part-*"))
    assert_rows(keyed.read(), [])
    keyed.write(batch(fresh=2), 0)
    assert_rows(keyed.read(), [("fresh", 2)])
    assert set((tmp_path / "batches/0").glob("part-*")) == uncommitted_files


def test_batch_commits_when_spark_success_markers_are_disabled(spark, keyed, batch):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    ):
        keyed.write(batch(a=1))
    assert_rows(keyed.read(), [("a", 1)])


def test_only_missing_or_newer_rows_are_written(keyed, batch):
    keyed.insert_missing(batch(a=5, b=None))
    keyed.insert_missing(batch(a=6, c=5))
    keyed.upsert_newer(batch(a=4, b=1, c=5, d=1), ["amount"])
    assert_rows(keyed.read(), [("a", 5), ("b", 1), ("c", 5), ("d", 1)])
    assert_rows(keyed.read_batches(1), [("c", 5), ("b", 1), ("d", 1)])


@pytest.mark.parametrize(("kind", "expected"), [(KeyedTable, 4), (CounterTable, 10)])
def test_compaction_reduces_scanned_files_without_changing_results(
    spark, tmp_path, batch, monkeypatch, kind, expected
):
    monkeypatch.setattr(stored, "COMPACT_EVERY", 3)
    table = kind(spark, str(tmp_path), SCHEMA, ["name"])
    table.write(batch(a=1, b=7))
    for amount in (2, 3, 4):
        table.write(batch(a=amount, c=0))
    assert_rows(table.read(), [("a", expected), ("b", 7), ("c", 0)])
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"compacted/2", "batches/3"}
    assert_rows(table.read(through=0), [("a", 1), ("b", 7)])


def test_small_batches_do_not_trigger_compaction_of_large_table(
    spark, keyed, batch, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_EVERY", 2)
    keyed.write(spark.range(10_000).selectExpr("id AS name", "id AS amount"))
    keyed.write(batch(a=1))
    assert not (tmp_path / "compacted").exists()
