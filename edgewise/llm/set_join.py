"""An exact size-aware set similarity join (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018) with prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

The first common elements of two similar sets fall within a short prefix of both. Candidates are generated from the
two-element subsets of that prefix for small sets, and from the posting lists of its individual elements for large
sets. The size boundary between small and large is chosen to minimize the estimated cost.

The pairs in a posting list are never materialized. Each set is compared with the list's most representative set, its
leader, which connects a group of near-duplicates in linear time. Only sets that do not match the leader are compared
with all the others, with the work partitioned into a grid of bounded-size cells.

The input is the materialized output of ``shingle_sets.order_shingles_by_frequency``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize

# Comparing against the leader caps the per-set cost of any posting list at about that of scanning this many entries.
LONG_LIST = 8
# Target number of elements per side of a grid cell, and the minimum that each set counts toward that target.
CELL_ELEMENTS, MIN_SET_ELEMENTS = 65_536, 512


def _prefix_length(percent: int) -> str:
    """Return SQL for the length of the ``shared`` prefix that must contain the first match with any similar set."""
    return f"int(size(shared) - ({percent}L * size + 99) div 100 + 1)"


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the size at which sets count as large, minimizing the estimated cost over at most 128 size buckets."""
    prefix = _prefix_length(percent)
    scan_cost = f"aggregate(slice(holders, 1, {prefix}), 0D, (total, entries) -> total + least(entries, {LONG_LIST}))"
    size_buckets = sets.groupBy(expr("ceil(4 * log2(size))")).agg(
        expr("max(size) AS largest"),
        expr(f"sum({prefix} * ({prefix} + 1D) / 2 - {scan_cost}) AS extra_if_small"),
    )
    cost, candidates = 0.0, [(0.0, 0)]
    for max_size, extra_cost in sorted(
        size_buckets.select("largest", "extra_if_small").collect()
    ):
        cost += extra_cost
        candidates.append((cost, max_size + 1))
    return min(candidates)[1]


def find_similar_sets(
    sets: DataFrame, percent: int, every_pair: bool, boundary: int | None = None
) -> DataFrame:
    """Return (src, dst) pairs of sets with a Jaccard similarity of at least ``percent``, lower ID first.

    If ``every_pair`` is false, pairs that are already transitively connected may be omitted.
    """
    boundary = choose_size_boundary(sets, percent) if boundary is None else boundary
    elements = sets.select("set_id", "size", "shared")
    candidates = _build_candidate_groups(
        materialize(_build_postings(sets, percent, boundary)), percent
    )

    leaders = elements.toDF("leader", "leader_size", "leader_shared")
    leader_pairs = lookup_join(
        candidates.join(elements, "set_id"), leaders, "leader", keys_like=candidates
    )
    is_similar = f"{100 + percent}L * size(array_intersect(shared, leader_shared)) >= {percent}L * (size + leader_size)"
    candidates = materialize(
        leader_pairs.selectExpr("leader", "set_id", "size", f"{is_similar} AS linked")
    )

    with_probe_flag = candidates.withColumn(
        "loose", lit(True) if every_pair else ~col("linked")
    )
    scan = partial(_scan_cell, percent=percent, every_pair=every_pair)
    cells = (
        _assign_grid_cells(with_probe_flag)
        .join(elements, "set_id")
        .groupBy("leader", "down", "across")
    )
    edges = candidates.filter("linked").selectExpr("leader AS src", "set_id AS dst")
    edges = edges.union(
        cells.applyInArrow(lambda cell: scan(cell), "src bigint, dst bigint")
    )
    return materialize(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )


def _build_postings(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Build the inverted index, with one (key, set_id, size, typical, reach) row per posting.

    ``reach`` is an upper bound on the overlap with any set whose first common elements are the key. Small sets that
    could match a large set are also indexed by individual element.
    """
    prefix = _prefix_length(percent)
    single_keys = f"transform(slice(shared, 1, {prefix}), (key, at) -> struct(key, size(shared) - at AS reach))"
    pair_keys = f"""flatten(transform(slice(shared, 1, {prefix} + 1), (second, at) ->
        transform(slice(shared, 1, at), first -> struct(xxhash64(first, second), size(shared) - at + 1))))"""
    leader_score = (
        "aggregate(holders, 0D, (total, count) -> total + ln(count)) / size AS typical"
    )
    scored = sets.selectExpr("set_id", "size", "shared", leader_score)

    def index(condition: str, entries: str) -> DataFrame:
        return scored.filter(condition).selectExpr(
            "set_id", "size", "typical", f"inline({entries}) AS (key, reach)"
        )

    return index(f"100L * size >= {percent * boundary}", single_keys).union(
        index(f"size < {boundary}", pair_keys)
    )


def _build_candidate_groups(postings: DataFrame, percent: int) -> DataFrame:
    """Return (leader, set_id) rows pairing each leader with the other sets in its posting lists.

    Sets whose overlap bound is too low to match any set in the list are pruned.
    """
    key_stats = postings.groupBy("key").agg(
        expr("max_by(set_id, typical) AS leader"),
        expr("min(size) AS smallest"),
        expr("count(*) AS entries"),
    )
    joined = lookup_join(
        postings, materialize(key_stats.filter("entries > 1").drop("entries")), "key"
    )
    candidates = joined.filter(
        f"set_id <> leader AND {100 + percent}L * reach >= {percent}L * (size + smallest)"
    )
    return materialize(candidates.select("leader", "set_id").distinct())


def _assign_grid_cells(candidates: DataFrame) -> DataFrame:
    """Partition each candidate group into a grid that compares its probe (``loose``) sets against all of its sets.

    Returns (leader, down, across, set_id, probes) rows.
    """
    weight = f"greatest(size, {MIN_SET_ELEMENTS})"
    grids = candidates.groupBy("leader").agg(
        expr(
            f"least(count_if(loose), ceil(sum(IF(loose, {weight}, 0)) / {CELL_ELEMENTS})) AS height"
        ),
        expr(f"least(count(*), ceil(sum({weight}) / {CELL_ELEMENTS})) AS width"),
        expr("count(*) AS sets"),
    )
    with_grid = lookup_join(
        candidates, materialize(grids.filter("height > 0 AND sets > 1")), "leader"
    )
    with_grid = with_grid.withColumn("draw", xxhash64("set_id"))
    row = "transform(sequence(0, width - 1), across -> struct(pmod(draw, height) AS down, across, true AS probes))"
    column = "transform(sequence(0, height - 1), down -> struct(down, pmod(draw, width) AS across, false AS probes))"
    return with_grid.selectExpr(
        "leader", "set_id", f"inline(IF(loose, concat({row}, {column}), {column}))"
    )


def _scan_cell(cell: pa.Table, percent: int, every_pair: bool) -> pa.Table:
    """Find the similar pairs in a grid cell, computing each probe set's overlaps in one pass over the build side."""
    cell = cell.sort_by([("probes", "ascending"), ("set_id", "ascending")])
    n_build = cell.num_rows - pc.sum(cell["probes"]).as_py()
    ids = cell["set_id"].to_numpy()
    sizes = cell["size"].to_numpy().astype(np.int64)
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(cell["shared"]).to_numpy())]
    )
    vocabulary, elements = np.unique(
        pc.list_flatten(cell["shared"]).to_numpy(), return_inverse=True
    )
    components, sources, targets = ids.copy(), [], []
    for probe in range(n_build, cell.num_rows) if n_build else ():
        probe_mask = np.zeros(len(vocabulary), np.int32)
        probe_mask[elements[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = np.add.reduceat(
            probe_mask[elements[: offsets[n_build]]], offsets[:n_build], dtype=np.int64
        )
        is_similar = (100 + percent) * overlaps >= percent * (
            sizes[:n_build] + sizes[probe]
        )
        matches = np.flatnonzero(
            is_similar & (components[:n_build] != components[probe])
        )
        if len(matches) and not every_pair:
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            matches = matches[first_indices]
            components[np.isin(components, matched_components)] = components[probe]
        sources += [int(ids[probe])] * len(matches)
        targets += ids[matches].tolist()
    return pa.table(
        {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
    )
