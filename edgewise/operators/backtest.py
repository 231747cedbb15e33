"""Backtest follow suggestions against the follows observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_compact, col, desc, expr, lit, row_number

from edgewise.operators.degrees import degrees
from edgewise.operators.edges import join_vertex_attributes, simple_edges
from edgewise.operators.paths import two_hop_paths
from edgewise.plans.frames import add_row_index, cross_join_summaries, total, union_all
from edgewise.plans.joins import many_to_many_join, lookup_join, filter_by_keys
from edgewise.plans.sizing import estimate_task_count
from edgewise.plans.skew import LEFT_TO_SPARK
from edgewise.plans.workspace import materialize, materialize_with_totals

PREDICTORS = ("paths", "cycles", "popular")
PAIR = ["src", "dst"]
# Maximum number of a vertex's followers or targets to shuffle as one array. Vertices with more are treated as hubs.
MAX_LIST = 1_000
# Codes for how the vertices in a candidate list relate to the source vertex.
KINDS = {"paths": 0, "cycles": 1, "followed": 2, "new": 3}


def backtest_predictors(
    edges: DataFrame, future_edges: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return (predictor, suggestions, hits, new_follows, hit_rate, recall), evaluated against ``future_edges``.

    For every vertex a, each predictor suggests the ``top_k`` vertices c that a does not follow yet, breaking ties by
    smaller id. ``paths`` counts the walks a -> m -> c, ``cycles`` the walks c -> m -> a, and ``popular`` the followers
    of c. New follows are future edges that are not in ``edges`` and connect two existing vertices.
    """
    edges = materialize(simple_edges(edges))
    vertices = materialize(degrees(edges))
    future_edges = materialize(
        join_vertex_attributes(
            simple_edges(future_edges), vertices.select("id")
        ).select(*PAIR)
    )
    new_edges, totals = materialize_with_totals(
        future_edges.join(edges, PAIR, "left_anti")
    )

    metrics = cross_join_summaries(
        _evaluate_walk_predictors(edges, vertices, new_edges, top_k),
        *_evaluate_popularity_predictor(edges, vertices, new_edges, top_k),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_suggestions, {name}_hits" for name in PREDICTORS
    )
    return metrics.selectExpr(
        f"stack(3, {stack_args}) AS (predictor, suggestions, hits)"
    ).selectExpr(
        "*",
        f"{totals['rows']}L AS new_follows",
        "try_divide(hits, suggestions) AS hit_rate",
        f"try_divide(hits, {totals['rows']}L) AS recall",
    )


def _evaluate_walk_predictors(
    edges: DataFrame, vertices: DataFrame, new: DataFrame, top_k: int
) -> DataFrame:
    """Return one row of suggestion and hit counts for ``paths`` and ``cycles``, shuffling the two-hop paths once.

    Candidates are scored and ranked within their partition. Only the top candidates of salted vertices are shuffled
    again.
    """
    relations = _candidate_lists(edges, vertices, new).selectExpr(
        "src", "part", "kind", "explode(ids) AS dst"
    )
    candidates = relations.filter("src <> dst").groupBy("src", "part", "dst")
    candidates = candidates.agg(
        *(expr(f"count_if(kind = {kind}) AS {name}") for name, kind in KINDS.items())
    )
    scored = candidates.filter("followed = 0").selectExpr(
        "src",
        "part",
        "dst",
        "new",
        "stack(2, 'paths', paths, 'cycles', cycles) AS (predictor, score)",
    )

    def select_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols, "predictor").orderBy(
            desc("score"), "dst"
        )
        return df.withColumn("place", row_number().over(rank_window)).filter(
            col("place") <= top_k
        )

    # Suggestions for unsalted vertices are already final, so null their keys to aggregate to one row per predictor.
    rerank_keys = [
        expr(f"IF(part IS NULL, NULL, {name}) AS {name}") for name in (*PAIR, "score")
    ]
    partial_top_k = select_top_k(scored.filter("score > 0"), "src", "part").groupBy(
        "predictor", *rerank_keys
    )
    partial_top_k = partial_top_k.agg(
        expr("count(*) AS suggestions"), expr("sum(new) AS hits")
    )
    return select_top_k(partial_top_k, "src").agg(
        *(
            total(f"IF(predictor = '{name}', {metric}, 0)", f"{name}_{metric}")
            for name in ("paths", "cycles")
            for metric in ("suggestions", "hits")
        )
    )


def _candidate_lists(
    edges: DataFrame, vertices: DataFrame, new: DataFrame
) -> DataFrame:
    """List the vertices connected to each vertex by a two-hop walk or a follow.

    Returns (src, part, kind, ids), partitioned by ``src`` and ``part``. Each intermediate vertex emits its target list
    to its followers, and vice versa. Walks through a hub are emitted as individual rows. ``part`` is a salt, which is
    null unless a hub's high degree produces too many candidates for one task.
    """
    paths_kind, cycles_kind, followed_kind, new_kind = KINDS.values()
    hubs = materialize(vertices.filter(f"greatest(in_degree, out_degree) > {MAX_LIST}"))

    def join_hubs(
        df: DataFrame, join_key: str, how: str, hub_filter: str = "true"
    ) -> DataFrame:
        hub_ids = hubs.filter(hub_filter).selectExpr(f"id AS {join_key}")
        return lookup_join(
            df, hub_ids, join_key, how, strategy="broadcast", salt=LEFT_TO_SPARK
        )

    (estimated_rows,) = vertices.agg(
        total("2D * in_degree * out_degree + out_degree", "work")
    ).first()
    num_partitions = estimate_task_count(edges.sparkSession, 2 * estimated_rows)
    neighbors = edges.selectExpr(
        "stack(2, src, true, dst, dst, false, src) AS (mid, outward, id)"
    )
    adjacency = (
        join_hubs(neighbors, "mid", "left_anti")
        .repartition(num_partitions, "mid")
        .groupBy("mid")
    )
    adjacency = adjacency.agg(
        expr("sort_array(collect_list(IF(outward, id, NULL))) AS targets"),
        expr("sort_array(collect_list(IF(outward, NULL, id))) AS followers"),
    )
    adjacency = adjacency.withColumn("itself", array_compact(array("mid")))
    stack_args = f"{paths_kind}, followers, targets, {cycles_kind}, targets, followers, {followed_kind}, itself, targets"
    messages = adjacency.selectExpr(
        f"stack(3, {stack_args}) AS (kind, receivers, ids)"
    ).filter("size(ids) > 0")

    from_hubs, to_hubs = (
        materialize(join_hubs(edges, endpoint, "left_semi")) for endpoint in PAIR
    )
    relations = union_all(
        [
            messages.selectExpr("explode(receivers) AS src", "kind", "ids"),
            two_hop_paths(to_hubs, onward=from_hubs).selectExpr(
                f"stack(2, src, {paths_kind}, array(dst), dst, {cycles_kind}, array(src)) AS (src, kind, ids)"
            ),
            from_hubs.selectExpr(
                "src", f"{followed_kind} AS kind", "array(dst) AS ids"
            ),
            new.selectExpr("src", f"{new_kind} AS kind", "array(dst) AS ids"),
        ]
    )
    skewed_keys = union_all(
        [
            hubs.selectExpr("id AS src"),
            join_hubs(to_hubs, "dst", "left_semi", f"out_degree > {MAX_LIST}").select(
                "src"
            ),
            join_hubs(
                from_hubs, "src", "left_semi", f"in_degree > {MAX_LIST}"
            ).selectExpr("dst AS src"),
            new.groupBy("src").count().filter(f"count > {MAX_LIST}").select("src"),
        ]
    )
    skewed_keys = materialize(skewed_keys.distinct().withColumn("crowded", lit(True)))
    relations = lookup_join(
        relations, skewed_keys, "src", "left", strategy="broadcast", salt=LEFT_TO_SPARK
    )
    relations = relations.selectExpr(
        "*", "explode_outer(IF(crowded, ids, NULL)) AS single"
    )
    salt_expr = (
        f"IF(crowded, pmod(xxhash64(single), {4 * num_partitions}), NULL) AS part"
    )
    relations = relations.selectExpr(
        "src", salt_expr, "kind", "IF(crowded, array(single), ids) AS ids"
    )
    return relations.repartition(num_partitions, "src", "part")


def _evaluate_popularity_predictor(
    edges: DataFrame, vertices: DataFrame, new: DataFrame, top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the suggestion and hit counts for ``popular`` without enumerating the suggestions.

    A candidate's rank for a source vertex is its global rank minus the number of higher-ranked exclusions: the source
    itself and the vertices that it already follows. Candidates ranked beyond the source's out-degree plus ``top_k``
    can therefore be pruned.
    """
    ranking = add_row_index(
        vertices.filter("in_degree > 0"), desc("in_degree"), "id"
    ).selectExpr("id AS dst", "place")
    ranking, totals = materialize_with_totals(ranking)
    suggestion_count_expr = (
        f"least({top_k}, {totals['rows']}L - out_degree - int(in_degree > 0))"
    )

    rank_window = Window.partitionBy("src").orderBy("place")
    candidates = lookup_join(new, ranking, "dst").withColumn(
        "order", row_number().over(rank_window)
    )
    rank_cutoffs = vertices.selectExpr("id AS src", f"out_degree + {top_k} AS reach")
    candidates = candidates.filter(col("order") <= top_k).join(rank_cutoffs, "src")
    candidates = materialize(candidates.filter("place <= reach").select("src", "place"))
    source_ids = candidates.select("src").distinct()
    excluded = materialize(
        union_all(
            [
                filter_by_keys(edges, source_ids, "src"),
                source_ids.selectExpr("src", "src AS dst"),
            ]
        )
    )
    excluded = lookup_join(excluded, ranking, "dst", "left")
    excluded = materialize(excluded.selectExpr("src", "place AS barred_place"))
    by_candidate = many_to_many_join(excluded, candidates, "src").groupBy(
        "src", "place"
    )
    rank_offsets = by_candidate.agg(expr("count_if(barred_place < place) AS skips"))
    hits = rank_offsets.selectExpr(f"count_if(place - skips < {top_k}) AS popular_hits")
    return vertices.agg(total(suggestion_count_expr, "popular_suggestions")), hits
