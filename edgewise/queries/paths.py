"""Walk, path and audience queries over the ``follows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import audience, paths
from edgewise.operators.backtest import backtest_predictors
from edgewise.operators.changes import usable_changes
from edgewise.operators.lookalikes import find_similar_pairs
from edgewise.queries.inputs import (
    DEGREES_SQL,
    FOLLOW_EDGES_SQL,
    SIMPLE_FOLLOW_EDGES_SQL,
    USABLE_CHANGES_SQL,
    read_follow_edges,
    read_watchlist_ids,
)
from edgewise.sources.tables import read_table


def two_hop_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the endpoints of every two-hop walk, including round trips."""
    return paths.two_hop_paths(read_follow_edges(spark, folder), round_trips=True).drop(
        "mid"
    )


TWO_HOP_WALKS_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT x.src, y.dst FROM edges x JOIN edges y ON x.dst = y.src"""


def two_hop_paths(
    spark: SparkSession, folder: str, strategy: str = "auto"
) -> DataFrame:
    """Return every two-hop path with its intermediate account, excluding round trips."""
    return paths.two_hop_paths(read_follow_edges(spark, folder), strategy=strategy)


TWO_HOP_PATHS_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT x.src, x.dst AS mid, y.dst FROM edges x JOIN edges y ON x.dst = y.src WHERE x.src <> y.dst"""


def two_hop_path_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count two-hop paths without enumerating them, deduplicating the second-hop edges."""
    return paths.two_hop_path_count(read_follow_edges(spark, folder))


TWO_HOP_PATH_COUNT_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL})
    SELECT count(*) AS paths
    FROM edges x JOIN (SELECT DISTINCT * FROM edges) y ON x.dst = y.src WHERE x.src <> y.dst"""


def two_hop_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Join each follow edge to the followed account's adjacency list."""
    return paths.two_hop_neighbors(read_follow_edges(spark, folder))


TWO_HOP_NEIGHBORS_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL}),
    onward AS (SELECT src AS mid, list_sort(list(DISTINCT dst)) AS neighbors FROM edges GROUP BY src)
    SELECT src, mid, neighbors FROM edges JOIN onward ON dst = mid"""


def two_hop_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the two-hop paths between each pair of accounts connected by at least one."""
    return paths.two_hop_pair_counts(read_follow_edges(spark, folder))


TWO_HOP_PAIR_COUNTS_SQL = (
    f"SELECT src, dst, count(*) AS paths FROM ({TWO_HOP_PATHS_SQL}) GROUP BY src, dst"
)


def two_hop_hubs(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the top intermediate accounts by two-hop walk count, which dominate the cost of path jobs."""
    return paths.two_hop_hubs(
        read_follow_edges(spark, folder), count
    ).withColumnRenamed("id", "account_id")


TWO_HOP_HUBS_SQL = f"""
    WITH edges AS ({FOLLOW_EDGES_SQL}),
    middles AS (SELECT *, in_degree * out_degree AS walks FROM ({DEGREES_SQL}) WHERE in_degree * out_degree > 0)
    SELECT (row_number() OVER busiest)::INT AS place, id AS account_id, in_degree, out_degree, walks,
        sum(walks) OVER busiest / sum(walks) OVER () AS running_share
    FROM middles WINDOW busiest AS (ORDER BY walks DESC, id) QUALIFY place <= 100"""


def walk_counts_by_length(
    spark: SparkSession, folder: str, max_hops: int = 4
) -> DataFrame:
    """Compute exact walk counts by length to show how the cost of path jobs grows with each hop."""
    return paths.walk_counts(read_follow_edges(spark, folder), max_hops)


WALK_COUNTS_BY_LENGTH_SQL = f"""
    WITH RECURSIVE edges AS ({FOLLOW_EDGES_SQL}),
    ending(hops, id, walks) AS (
        SELECT 1, dst, count(*)::HUGEINT FROM edges GROUP BY dst
        UNION ALL
        SELECT hops + 1, dst, sum(walks) FROM ending JOIN edges ON id = src WHERE hops < 4 GROUP BY hops, dst
    )
    SELECT hops::INT AS hops, coalesce(sum(walks), 0)::DECIMAL(38, 0) AS walks
    FROM range(1, 5) lengths(hops) LEFT JOIN ending USING (hops) GROUP BY hops"""


def follow_suggestions(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Recommend new follows for each account, ranked by how many of its followees follow the candidate."""
    return audience.follow_suggestions(
        read_follow_edges(spark, folder), count
    ).withColumnRenamed("id", "account_id")


# Pairs that are exactly two hops apart in a table or view named ``edges``.
SECOND_DEGREE_SQL = """
    SELECT * FROM (
        SELECT x.src, y.dst, count(*) AS paths FROM edges x JOIN edges y ON x.dst = y.src
        WHERE x.src <> y.dst GROUP BY x.src, y.dst
    ) ANTI JOIN edges USING (src, dst)"""

FOLLOW_SUGGESTIONS_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL})
    SELECT src AS account_id, (row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst))::INT AS place,
        dst AS suggested_id, paths
    FROM ({SECOND_DEGREE_SQL}) QUALIFY place <= 5"""


def two_hop_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's distinct direct and second-degree followers."""
    return audience.two_hop_audience(
        read_follow_edges(spark, folder)
    ).withColumnRenamed("id", "account_id")


TWO_HOP_AUDIENCE_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}),
    direct AS (SELECT dst, count(*) AS followers FROM edges GROUP BY dst),
    indirect AS (SELECT dst, count(*) AS people FROM ({SECOND_DEGREE_SQL}) GROUP BY dst)
    SELECT dst AS account_id, followers, coalesce(people, 0) AS second_degree,
        followers + coalesce(people, 0) AS audience
    FROM direct LEFT JOIN indirect USING (dst)"""


def watchlist_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the common followers of each pair of watchlist accounts."""
    return audience.audience_overlap(
        read_follow_edges(spark, folder), read_watchlist_ids(spark, folder)
    )


WATCHLIST_AUDIENCE_OVERLAP_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}), watched AS (SELECT DISTINCT account_id AS id FROM watchlist),
    pairs AS (SELECT x.id AS low_id, y.id AS high_id FROM watched x JOIN watched y ON x.id < y.id),
    fans AS (
        SELECT low_id, high_id, src, count(*) AS followed
        FROM (SELECT *, unnest([low_id, high_id]) AS dst FROM pairs) JOIN edges USING (dst) GROUP BY ALL
    )
    SELECT low_id, high_id, count(*) FILTER (followed = 2) AS common_followers,
        count(*) FILTER (followed = 2) / nullif(count(src), 0) AS overlap
    FROM pairs LEFT JOIN fans USING (low_id, high_id) GROUP BY low_id, high_id"""


def lookalike_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs whose follower sets have high Jaccard similarity, such as alt accounts and follow rings."""
    return find_similar_pairs(read_follow_edges(spark, folder))


LOOKALIKE_ACCOUNTS_SQL = f"""
    WITH edges AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM ({SIMPLE_FOLLOW_EDGES_SQL}))
    SELECT x.dst AS low_id, y.dst AS high_id, count(*) AS common_followers,
        count(*) / (x.size + y.size - count(*)) AS similarity
    FROM edges x JOIN edges y ON x.src = y.src AND x.dst < y.dst
    GROUP BY x.dst, y.dst, x.size, y.size HAVING common_followers >= 3 AND similarity >= 0.5"""


def follow_prediction_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest two-hop and triangle-closing link predictors on the change log against a popularity baseline."""
    future_follows = usable_changes(read_table(spark, folder, "follow_changes")).filter(
        "is_follow"
    )
    return backtest_predictors(read_follow_edges(spark, folder), future_follows)


FOLLOW_PREDICTION_BACKTEST_JOB_SQL = f"""
    WITH edges AS ({SIMPLE_FOLLOW_EDGES_SQL}), accounts AS ({DEGREES_SQL}),
    walks AS (SELECT x.src, y.dst, count(*) AS score FROM edges x JOIN edges y ON x.dst = y.src GROUP BY x.src, y.dst),
    scored AS (
        SELECT 'paths' AS predictor, * FROM walks UNION ALL SELECT 'cycles', dst, src, score FROM walks
        UNION ALL SELECT 'popular', a.id, c.id, c.in_degree FROM accounts a, accounts c WHERE c.in_degree > 0
    ),
    suggested AS (
        FROM scored ANTI JOIN edges USING (src, dst) WHERE src <> dst
        QUALIFY row_number() OVER (PARTITION BY predictor, src ORDER BY score DESC, dst) <= 5
    ),
    fresh AS (
        SELECT DISTINCT src, dst, true AS hit FROM ({USABLE_CHANGES_SQL}) ANTI JOIN edges USING (src, dst)
        WHERE is_follow AND src <> dst AND src IN (SELECT id FROM accounts) AND dst IN (SELECT id FROM accounts)
    )
    SELECT predictor, count(score) AS suggestions, count(hit) AS hits, (SELECT count(*) FROM fresh) AS new_follows,
        count(hit) / nullif(count(score), 0) AS hit_rate, count(hit) / (SELECT nullif(count(*), 0) FROM fresh) AS recall
    FROM (VALUES ('paths'), ('cycles'), ('popular')) predictors(predictor)
        LEFT JOIN (FROM suggested LEFT JOIN fresh USING (src, dst)) USING (predictor)
    GROUP BY predictor"""
