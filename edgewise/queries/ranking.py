"""PageRank queries over crawled pages and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.ranking import rank_chains, rank_with_history
from edgewise.operators import hubs, scores
from edgewise.operators import pagerank as ranking
from edgewise.operators.convergence import settled_pagerank
from edgewise.operators.degrees import dangling_vertices
from edgewise.operators.edges import drop_self_loops
from edgewise.plans.workspace import new_scratch_path
from edgewise.queries.inputs import (
    DEGREES_SQL,
    PAGE_EDGES_SQL,
    PAGE_SCORES_SQL,
    SIMPLE_FOLLOW_EDGES_SQL,
    TRIANGLES_SQL,
    compute_chain_length,
    read_follow_edges,
    read_page_edges,
    read_page_scores,
    read_watchlist_ids,
)

# Each of the three graphs below defines the CTEs ``edges`` and ``nodes``.
PAGE_GRAPH_SQL = f"""
    edges AS ({PAGE_EDGES_SQL}),
    nodes AS (
        SELECT id, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
            coalesce(stored.score, 1) AS score, stored.score IS NOT NULL AS is_crawled
        FROM ({DEGREES_SQL}) FULL JOIN ({PAGE_SCORES_SQL}) stored USING (id)
    )"""

ACCOUNT_GRAPH_SQL = f"edges AS ({SIMPLE_FOLLOW_EDGES_SQL}), nodes AS ({DEGREES_SQL})"

CHAIN_GRAPH_SQL = """
    nodes AS (
        SELECT id, (id % k <> 0)::BIGINT AS out_degree, 1 AS score
        FROM (SELECT k, unnest(range(1, k * k + 1)) AS id
              FROM (SELECT floor(sqrt(count(*)))::BIGINT AS k FROM crawled_pages))
    ),
    edges AS (SELECT id AS src, id + 1 AS dst FROM nodes WHERE out_degree > 0)"""

# Recursive CTE ``ranks`` over any graph above. ``weight`` is a node's share of the teleport and dangling mass.
RANK_ITERATIONS_SQL = """
    ranks(iteration, id, out_degree, weight, rank) AS (
        SELECT 0, id, out_degree, ({weight})::DOUBLE, ({start})::DOUBLE FROM nodes
        UNION ALL
        SELECT iteration + 1, id, out_degree, weight, 0.15 * weight + 0.85 * (
            coalesce(received, 0) + weight * (SELECT sum(if(out_degree = 0, rank, 0)) / sum(weight) FROM ranks)
        )
        FROM ranks LEFT JOIN (
            SELECT dst AS id, sum(rank / out_degree) AS received FROM ranks JOIN edges ON src = id GROUP BY dst
        ) USING (id)
        WHERE iteration < {iterations}
    )"""

TEN_ITERATIONS_SQL = RANK_ITERATIONS_SQL.format(weight=1, start=1, iterations=10)


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with no outgoing links; ``is_crawled`` separates true sinks from uncrawled link targets."""
    dangling = dangling_vertices(
        read_page_edges(spark, folder).distinct(), read_page_scores(spark, folder)
    )
    return dangling.toDF("page_id", "in_links", "is_crawled")


DANGLING_PAGES_SQL = f"""
    WITH {PAGE_GRAPH_SQL}
    SELECT id AS page_id, in_degree AS in_links, is_crawled FROM nodes WHERE out_degree = 0"""


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each link's rank contribution: the source page's stored score divided by its out-degree."""
    contributions = scores.rank_contributions(
        read_page_edges(spark, folder), read_page_scores(spark, folder)
    )
    return contributions.toDF("from_page", "to_page", "contribution")


RANK_CONTRIBUTIONS_SQL = f"""
    WITH {PAGE_GRAPH_SQL}
    SELECT src AS from_page, dst AS to_page, score / out_degree AS contribution FROM edges JOIN nodes ON id = src"""


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total stored score of dangling pages and the share redistributed to each page."""
    return scores.dangling_mass(
        read_page_edges(spark, folder), read_page_scores(spark, folder)
    )


DANGLING_MASS_SQL = f"""
    WITH {PAGE_GRAPH_SQL}
    SELECT count(*) AS page_count, count(*) FILTER (out_degree = 0) AS dangling_count,
        coalesce(sum(score) FILTER (out_degree = 0), 0) AS mass, 0.85 * mass / nullif(page_count, 0) AS share_per_page
    FROM nodes"""


def rank_head_checksum(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the first pages by id with their score subtotal and the grand total, to spot-check stored scores."""
    head = scores.head_with_totals(read_page_scores(spark, folder), count)
    return head.toDF("page_id", "score", "head_total", "grand_total")


RANK_HEAD_CHECKSUM_SQL = f"""
    SELECT id AS page_id, score, sum(score) OVER () AS head_total, grand_total
    FROM (SELECT *, sum(score) OVER () AS grand_total FROM ({PAGE_SCORES_SQL}) ORDER BY id LIMIT 100)"""


def pagerank(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Run PageRank for a fixed number of iterations; ranks sum to the number of pages."""
    ranks = ranking.pagerank(
        read_page_edges(spark, folder), iterations, read_page_scores(spark, folder)
    )
    return ranks.toDF("page_id", "page_rank")


PAGERANK_SQL = f"""
    WITH RECURSIVE {PAGE_GRAPH_SQL}, {TEN_ITERATIONS_SQL}
    SELECT id AS page_id, rank AS page_rank FROM ranks WHERE iteration = 10"""


def pagerank_history(
    spark: SparkSession, folder: str, iterations: int = 5
) -> DataFrame:
    """Return the ranks after every iteration, writing each iteration to its own directory."""
    history = rank_with_history(
        read_page_edges(spark, folder),
        new_scratch_path(spark, "ranks"),
        iterations,
        read_page_scores(spark, folder),
    )
    return history.toDF("iteration", "page_id", "page_rank")


PAGERANK_HISTORY_SQL = f"""
    WITH RECURSIVE {PAGE_GRAPH_SQL}, {RANK_ITERATIONS_SQL.format(weight=1, start=1, iterations=5)}
    SELECT iteration, id AS page_id, rank AS page_rank FROM ranks WHERE iteration > 0"""


def pagerank_resume(spark: SparkSession, folder: str, iterations: int = 5) -> DataFrame:
    """Warm-start PageRank from the stored scores, using a job that can resume after any iteration."""
    stored_scores = read_page_scores(spark, folder)
    history = rank_with_history(
        read_page_edges(spark, folder),
        new_scratch_path(spark, "ranks"),
        iterations,
        vertices=stored_scores,
        initial=stored_scores,
    )
    return history.filter(f"iteration = {iterations}").selectExpr(
        "id AS page_id", "rank AS page_rank"
    )


PAGERANK_RESUME_SQL = f"""
    WITH RECURSIVE {PAGE_GRAPH_SQL}, {RANK_ITERATIONS_SQL.format(weight=1, start="score", iterations=5)}
    SELECT id AS page_id, rank AS page_rank FROM ranks WHERE iteration = 5"""


def pagerank_converged(
    spark: SparkSession, folder: str, tolerance: float = 1e-3
) -> DataFrame:
    """Run PageRank until it converges to within the relative error ``tolerance``."""
    result = settled_pagerank(
        read_page_edges(spark, folder),
        read_page_scores(spark, folder),
        tolerance=tolerance,
    )
    print(
        f"settled after {result.iterations} iterations; last change in rank: {result.last_change:.3g}"
    )
    return result.ranks.toDF("page_id", "page_rank")


def pagerank_chain_job(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Run PageRank on a synthetic chain graph about the size of the crawl; results are easy to verify by hand."""
    return rank_chains(spark, compute_chain_length(spark, folder), iterations).toDF(
        "page_id", "page_rank"
    )


PAGERANK_CHAIN_JOB_SQL = f"""
    WITH RECURSIVE {CHAIN_GRAPH_SQL}, {TEN_ITERATIONS_SQL}
    SELECT id AS page_id, rank AS page_rank FROM ranks WHERE iteration = 10"""


def pagerank_personalized(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Run personalized PageRank seeded with the watchlist accounts; ranks sum to 1."""
    edges = drop_self_loops(read_follow_edges(spark, folder))
    ranks = ranking.personalized_pagerank(
        edges, read_watchlist_ids(spark, folder), iterations
    )
    return ranks.toDF("account_id", "page_rank")


WATCHED_SHARE_SQL = (
    "if(id IN (SELECT id FROM watched), 1 / (SELECT count(*) FROM watched), 0)"
)

PAGERANK_PERSONALIZED_SQL = f"""
    WITH RECURSIVE {ACCOUNT_GRAPH_SQL},
    watched AS (SELECT id FROM nodes WHERE id IN (SELECT account_id FROM watchlist)),
    {RANK_ITERATIONS_SQL.format(weight=WATCHED_SHARE_SQL, start=WATCHED_SHARE_SQL, iterations=10)}
    SELECT id AS account_id, rank AS page_rank FROM ranks WHERE iteration = 10 AND EXISTS (FROM watched)"""


def rank_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each watchlist account's PageRank in the full follow graph."""
    ranks = ranking.pagerank(drop_self_loops(read_follow_edges(spark, folder)))
    return scores.lookup_ranks(ranks, read_watchlist_ids(spark, folder)).toDF(
        "account_id", "page_rank"
    )


RANK_LOOKUP_SQL = f"""
    WITH RECURSIVE {ACCOUNT_GRAPH_SQL}, {TEN_ITERATIONS_SQL}
    SELECT DISTINCT account_id, rank AS page_rank
    FROM watchlist LEFT JOIN (FROM ranks WHERE iteration = 10) ON id = account_id WHERE account_id IS NOT NULL"""


def influencer_report(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the top accounts by PageRank with their follower count, follower rank and triangle count."""
    report = scores.rank_influencers(read_follow_edges(spark, folder), count)
    return report.withColumnsRenamed({"id": "account_id", "rank": "page_rank"})


INFLUENCER_REPORT_SQL = f"""
    WITH RECURSIVE {ACCOUNT_GRAPH_SQL}, {TEN_ITERATIONS_SQL},
    corners AS (SELECT id, count(*) AS held FROM (SELECT unnest([a, b, c]) AS id FROM ({TRIANGLES_SQL})) GROUP BY id)
    SELECT (row_number() OVER (ORDER BY round(rank, 6) DESC, id))::INT AS place, id AS account_id, rank AS page_rank,
        in_degree AS followers, rank() OVER (ORDER BY in_degree DESC) AS follower_place, coalesce(held, 0) AS triangles
    FROM ranks JOIN nodes USING (id) LEFT JOIN corners USING (id) WHERE iteration = 10 QUALIFY place <= 100"""


def hubs_and_authorities(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Compute HITS hub and authority scores for every page."""
    hits_scores = hubs.hubs_and_authorities(
        read_page_edges(spark, folder), iterations, read_page_scores(spark, folder)
    )
    return hits_scores.withColumnRenamed("id", "page_id")


HUBS_AND_AUTHORITIES_SQL = f"""
    WITH RECURSIVE {PAGE_GRAPH_SQL},
    moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
    sums(step, id, total) AS (
        SELECT 0, id, 1::DOUBLE FROM nodes
        UNION ALL
        SELECT step + 1, dst, sum(total) FROM sums JOIN moves ON src = id AND parity = step % 2
        WHERE step < 20 GROUP BY step, dst
    ),
    shares AS (SELECT step, id, total / sum(total) OVER (PARTITION BY step) AS share FROM sums)
    SELECT id AS page_id, coalesce(max(share) FILTER (step = 20), 0) AS hub_score,
        coalesce(max(share) FILTER (step = 19), 0) AS authority_score
    FROM shares GROUP BY id"""
