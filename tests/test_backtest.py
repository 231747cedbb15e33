import itertools

import pytest

from edgewise.operators import backtest
from edgewise.operators.degrees import degrees
from edgewise.queries import paths
from tests.odd_tables import BASE_TIME
from tests.support import (
    assert_rows,
    make_edges_df,
    make_hub_graph,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize("longest", [2, 8])
def test_backtest_matches_reference_sql_across_hub_thresholds(
    spark, tmp_path, monkeypatch, longest
):
    monkeypatch.setattr(backtest, "MAX_LIST", longest)
    changes = [
        (n, *edge, "follow", BASE_TIME, BASE_TIME)
        for n, edge in enumerate(make_hub_graph(2, 50, 600))
    ]
    data_dir = write_tables(
        tmp_path, {"follows": make_hub_graph(1, 50, 300), "follow_changes": changes}
    )
    expected = run_sql(data_dir, paths.FOLLOW_PREDICTION_BACKTEST_JOB_SQL)[1]
    assert_rows(paths.follow_prediction_backtest_job(spark, data_dir), expected)


def test_shuffled_row_count_scales_with_edges_not_walks(spark):
    graph = list(itertools.permutations(range(30), 2))
    edges = make_edges_df(spark, graph)
    assert (
        backtest._candidate_lists(edges, degrees(edges), edges.limit(0)).count()
        == 2 * len(graph) + 30
    )
