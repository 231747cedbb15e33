import pytest
from edgewise.queries import ranking
from edgewise.queries.inputs import PAGE_EDGES_SQL
from tests import brute_force
from tests.support import (
    run_sql,
)


def test_pagerank_converges_to_reference_on_sample_data(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.01")
    crawled_ids = [
        page_id
        for (page_id,) in run_sql(data_dir, "SELECT page_id FROM crawled_pages")[1]
    ]
    expected = brute_force.pagerank(
        run_sql(data_dir, PAGE_EDGES_SQL)[1], 400, crawled_ids
    )
    assert dict(ranking.pagerank_converged(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-3
    )
    assert "settled after" in capsys.readouterr().out
