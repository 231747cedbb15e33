"""Tests for file-based jobs: output formats, validation and recovery after an interruption."""

import json
import re
from pathlib import Path

import pytest

from edgewise.jobs import followers, paths, ranking, snapshots, triangles
from edgewise.sources import writers
from edgewise.sources.quarantine import STRICT, BadLineError
from tests import brute_force
from tests.support import (
    MULTIGRAPH_EDGES,
    assert_rows,
    write_edge_file,
    make_edges_df,
    make_hub_graph,
    read_text_lines,
    read_text_parts,
    write_text,
)

FOLLOWS = [
    (1, 11),
    (1, 22),
    (1, 33),
    (2, 22),
    (4, 33),
    (5, 33),
    (7, 44),
    (3, 22),
    (3, 33),
]
FOLLOWS += [(343434, 6), (375445, 7), (22, 12852), (11, 90259)]
COUNTS = {11: 1, 12852: 1, 22: 3, 33: 4, 44: 1, 6: 1, 7: 1, 90259: 1}
# Exact serialized scores of the second page of a two-page chain in the first five snapshots.
CHAIN_END_SCORES = [
    "1.0",
    "0.6387499999999999",
    "0.79228125",
    "0.7270286625",
    "0.7547582125",
]


def part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def fail_on_call(monkeypatch, module, func_name, call_number):
    """Patch a function to raise on the given call (1-based), simulating an interrupted job."""
    original, calls = getattr(module, func_name), []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise InterruptedError
        return original(*args)

    monkeypatch.setattr(module, func_name, wrapper)


@pytest.mark.parametrize(
    ("output_format", "line"),
    [("tsv", "{}\t{}"), ("tuples", "({},{})"), ("csv", "{},{}")],
)
def test_follower_count_output_formats(spark, tmp_path, output_format, line):
    followers.count_followers(
        spark, write_edge_file(tmp_path, FOLLOWS), str(tmp_path / "out"), output_format
    )
    assert read_text_lines(tmp_path / "out") == [
        line.format(*count) for count in COUNTS.items()
    ]


def test_tsv_part_files_are_sorted_in_byte_order(spark, tmp_path):
    ids = ["22a", "22", "12852", "Z", "é", "ｚ", "\U0001f331"]
    followers.count_followers(
        spark,
        write_edge_file(tmp_path, [(1, name) for name in ids]),
        str(tmp_path / "out"),
    )
    for part in read_text_parts(tmp_path / "out"):
        assert part == sorted(part, key=lambda line: line.split("\t")[0].encode())


@pytest.mark.parametrize(
    "job", [followers.count_followers, paths.count_walks, paths.list_paths]
)
def test_jobs_reject_existing_output_and_write_nothing_on_strict_failure(
    spark, tmp_path, job
):
    source = write_text(tmp_path / "edges.csv", ["1,2", "3"])
    with pytest.raises(FileExistsError):
        job(spark, source, str(tmp_path))
    with pytest.raises(BadLineError):
        job(spark, source, str(tmp_path / "out"), bad_lines=STRICT)
    assert [path.name for path in tmp_path.iterdir()] == ["edges.csv"]


def test_count_walks_writes_single_line(spark, tmp_path):
    assert_rows(
        paths.count_walks(
            spark, write_edge_file(tmp_path, FOLLOWS), str(tmp_path / "out")
        ),
        [(13, 5)],
    )
    assert read_text_lines(tmp_path / "out") == ["path2 count:\t5"]


def test_list_paths_filters_by_max_id(spark, tmp_path):
    paths.list_paths(
        spark, write_edge_file(tmp_path, FOLLOWS), str(tmp_path / "out"), max_id=50_000
    )
    assert read_text_lines(tmp_path / "out") == [
        "1,22,12852",
        "2,22,12852",
        "3,22,12852",
    ]


def test_non_numeric_id_is_rejected_when_max_id_is_set(spark, tmp_path):
    with pytest.raises(BadLineError, match="not_numeric"):
        paths.list_paths(
            spark,
            write_edge_file(tmp_path, [(1, "22a")]),
            str(tmp_path / "out"),
            50_000,
            bad_lines=STRICT,
        )


def test_triangle_counts_with_inclusive_and_exclusive_id_bounds(
    spark, tmp_path, capsys
):
    source = write_edge_file(tmp_path, [(1, 2), (2, 3), (3, 1)])
    assert_rows(triangles.count_triangles(spark, source, below_id=3), [(0, 0)])
    assert_rows(
        triangles.count_paths_and_triangles(spark, source, max_id=3), [(3, 3, 1)]
    )
    assert capsys.readouterr().out.splitlines() == ["triangles: 0", "triangles: 1"]


def test_staged_count_reuses_complete_paths_and_recomputes_partial_output(
    spark, tmp_path
):
    source = write_edge_file(tmp_path, MULTIGRAPH_EDGES)
    paths_dir = tmp_path / "paths"
    write_text(paths_dir / "part-00000", ["1,2,3"])

    def run_job(output, **options):
        return triangles.count_triangles_staged(
            spark, source, str(paths_dir), str(tmp_path / output), **options
        )

    assert_rows(run_job("first"), [(13, 13, 4)])
    assert read_text_lines(tmp_path / "first") == [
        "hits\t13",
        "paths\t13",
        "triangles\t4",
    ]
    mtimes_before = part_file_mtimes(paths_dir)
    assert_rows(run_job("second"), [(13, 13, 4)])
    assert part_file_mtimes(paths_dir) == mtimes_before
    with pytest.raises(FileExistsError):
        run_job("second")
    with pytest.raises(ValueError, match="made from"):
        run_job("third", max_id=3)


def test_second_stage_does_not_run_when_first_stage_fails(spark, tmp_path, monkeypatch):
    fail_on_call(monkeypatch, writers, "write_paths", 1)
    source = write_edge_file(tmp_path, MULTIGRAPH_EDGES)
    with pytest.raises(InterruptedError):
        triangles.count_triangles_staged(
            spark, source, str(tmp_path / "paths"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_chain_snapshots_resume_with_exact_scores_after_interruption(
    spark, tmp_path, monkeypatch, capsys
):
    fail_on_call(monkeypatch, writers, "write_adjacency", 4)
    with pytest.raises(InterruptedError):
        snapshots.rank_chain_snapshots(spark, str(tmp_path), 2, 5)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "1", "2"]
    mtimes_before = part_file_mtimes(tmp_path)

    assert snapshots.rank_chain_snapshots(spark, str(tmp_path), 2, 5).count() == 20
    assert part_file_mtimes(tmp_path).items() > mtimes_before.items()
    assert read_text_lines(tmp_path / "0") == ["1 1.0 2", "2 1.0 ", "3 1.0 4", "4 1.0 "]
    for iteration, score in enumerate(CHAIN_END_SCORES, start=1):
        assert read_text_lines(tmp_path / str(iteration)) == [
            "1 0.15 2",
            f"2 {score} ",
            "3 0.15 4",
            f"4 {score} ",
        ]
    assert (
        json.loads((tmp_path / "1/_NOTES.json").read_text())["pending_share"] == 0.425
    )
    assert "iteration 1: dangling total 2.0, 4 pages" in capsys.readouterr().out
    with pytest.raises(ValueError, match="made from k 2, not 3"):
        snapshots.rank_chain_snapshots(spark, str(tmp_path), 3, 5)


def test_ranking_continues_from_snapshot_with_large_scores(spark, tmp_path):
    source = write_text(
        tmp_path / "pages.txt",
        ["a 9e8 hub", "b 9e8 hub hub end", "hub 1.0 a", "broken"],
    )
    full_run_dirs = snapshots.rank_adjacency_files(
        spark, source, str(tmp_path / "whole"), 2
    )
    (resumed_dir,) = snapshots.rank_adjacency_files(
        spark, full_run_dirs[0], str(tmp_path / "continued"), 1, STRICT
    )
    assert len(read_text_lines(resumed_dir)) == 4
    assert read_text_lines(resumed_dir) == read_text_lines(full_run_dirs[1])
    with pytest.raises(ValueError, match="made from source"):
        snapshots.rank_adjacency_files(spark, source, str(tmp_path / "continued"), 2)


def test_snapshot_without_metadata_is_recomputed(spark, tmp_path):
    source = write_text(tmp_path / "pages.txt", ["1 1.0 2", "2 1.0"])
    output_dir = tmp_path / "snapshots"
    snapshots.rank_adjacency_files(spark, source, str(output_dir), 2)
    (output_dir / "2/_NOTES.json").unlink()
    snapshot_dirs = snapshots.rank_adjacency_files(spark, source, str(output_dir), 3)
    assert snapshot_dirs[1].endswith("/2/retry-1")
    assert read_text_lines(output_dir / "3") == [
        "1 0.15 2",
        f"2 {CHAIN_END_SCORES[2]} ",
    ]


def test_rank_history_ignores_partially_written_iteration(spark, tmp_path):
    graph = sorted(set(make_hub_graph(1, 40, 60)))
    edges = make_edges_df(spark, graph)
    ranking.rank_with_history(edges, str(tmp_path), 2)
    write_text(tmp_path / "3/part-00000.parquet", ["cut off in the middle"])
    mtimes_before = part_file_mtimes(tmp_path)
    expected = [
        (n, *rank)
        for n in range(1, 5)
        for rank in brute_force.pagerank(graph, n).items()
    ]
    assert_rows(ranking.rank_with_history(edges, str(tmp_path), 4), expected)
    assert part_file_mtimes(tmp_path).items() > mtimes_before.items()
