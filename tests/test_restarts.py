"""Check that restarted jobs are idempotent and only reuse output built from the same inputs and parameters."""

import pytest

from edgewise.jobs.paths import list_paths
from edgewise.jobs.ranking import rank_with_history
from edgewise.jobs.triangles import count_triangles_staged
from edgewise.plans.frames import create_local_df
from edgewise.sources.quarantine import BadLinePolicy
from edgewise.sources.readers import read_edges
from tests.support import (
    assert_rows,
    write_edge_file,
    make_edges_df,
    make_ids_df,
    write_text,
)

TWO_TRIANGLES = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)]


def test_rank_history_rejects_restart_with_different_inputs(spark, tmp_path):
    base_kwargs = {
        "edges": make_edges_df(spark, TWO_TRIANGLES),
        "folder": str(tmp_path),
        "iterations": 1,
    }
    rank_with_history(**base_kwargs)
    overrides = {
        "edges": make_edges_df(spark, [(7, 8)]),
        "damping": 0.5,
        "vertices": make_ids_df(spark, [9]),
        "initial": create_local_df(spark, [(1, 2.0)], "id bigint, rank double"),
    }
    for name, value in overrides.items():
        with pytest.raises(ValueError, match=f"made from {name}"):
            rank_with_history(**base_kwargs | {name: value})
    assert (
        rank_with_history(
            **base_kwargs | {"edges": make_edges_df(spark, TWO_TRIANGLES[::-1])}
        ).count()
        == 6
    )


def test_staged_count_reuses_paths_only_with_same_max_id(spark, tmp_path):
    source = write_edge_file(tmp_path, TWO_TRIANGLES)
    paths_dir = str(tmp_path / "paths")
    list_paths(spark, source, paths_dir, max_id=3)
    with pytest.raises(ValueError, match="made from max_id"):
        count_triangles_staged(spark, source, paths_dir, str(tmp_path / "all"))
    assert_rows(
        count_triangles_staged(
            spark, source, paths_dir, str(tmp_path / "capped"), max_id=3
        ),
        [(3, 3, 1)],
    )


def test_paths_without_lineage_metadata_are_recomputed(spark, tmp_path):
    write_text(tmp_path / "paths/part-00000", ["1,2,3"])
    write_text(tmp_path / "paths/_SUCCESS", [])
    job_args = (
        write_edge_file(tmp_path, TWO_TRIANGLES),
        str(tmp_path / "paths"),
        str(tmp_path / "out"),
    )
    assert_rows(count_triangles_staged(spark, *job_args), [(6, 6, 2)])


def test_quarantine_writes_are_idempotent(spark, tmp_path):
    quarantine = tmp_path / "bad"
    source = write_text(tmp_path / "a.csv", ["1,2", "x", "x"])
    policy = BadLinePolicy(str(quarantine))
    read_edges(spark, source, policy)
    files_before = sorted(quarantine.iterdir())
    assert_rows(read_edges(spark, source, policy, stored=True), [("1", "2")])
    assert sorted(quarantine.iterdir()) == files_before
    read_edges(spark, write_text(tmp_path / "b.csv", ["x"]), policy)
    assert_rows(
        spark.read.parquet(str(quarantine)).select("file_name"),
        [("a.csv",), ("a.csv",), ("b.csv",)],
    )
