"""Distributed suffix array construction and repeat detection over integer sequences.

The input has a bigint ``seq`` column that identifies and orders the sequences, and ``symbols``, an array of
non-negative bigints. It is scanned several times, so it should be materialized. No step collects more than one
sequence in a task.
"""

from __future__ import annotations

import itertools
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lead, lit

from edgewise.plans.frames import add_row_index, materialize_with_sorted_ids, union_all
from edgewise.plans.workspace import materialize, materialize_with_totals

# Suffixes per search block. Intervals that cross block boundaries are resolved by merging this many blocks at a time.
BLOCK_SIZE = 256


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return (place, seq, start, lcp) per suffix, where ``place`` is its 0-based sort position, ties broken by ``seq``.

    ``lcp`` is the length of the longest common prefix with the previous suffix.
    """
    suffixes = add_row_index(_rank_by_doubling(sequences), "ranks", "seq", "start")
    previous = suffixes.selectExpr(
        "place + 1 AS place",
        "seq AS other",
        "start AS other_start",
        "ranks AS other_ranks",
    )
    # If the ranks match only through round k, then 2 ** k <= LCP < 2 ** (k + 1).
    n_equal = "int(array_position(zip_with(ranks, other_ranks, (a, b) -> a <=> b), false)) - 1"
    neighbors = suffixes.join(previous, "place", "left").withColumns(
        {
            "equal": expr("ranks <=> other_ranks"),
            "lcp": expr(
                f"IF(ranks = other_ranks, length, coalesce(shiftright(shiftleft(1, {n_equal}), 1), 0))"
            ),
        }
    )
    neighbors = materialize(neighbors.drop("ranks", "other_ranks", "length"))
    is_exact = expr("equal OR lcp <= 1")
    resolved = neighbors.filter(is_exact).select("place", "seq", "start", "lcp")
    return resolved.unionByName(_refine_lcp(neighbors.filter(~is_exact), sequences))


def _rank_by_doubling(sequences: DataFrame) -> DataFrame:
    """Return (seq, start, length, ranks), where ``ranks[k]`` orders the suffixes by their first 2 ** k symbols.

    Each prefix-doubling round ranks the pairs of a suffix's rank and the rank 2 ** k symbols ahead (Manber and Myers,
    1993). A suffix stops accumulating ranks once it is unique or fully compared, and sequences with no tied suffixes
    are excluded from later rounds (Dementiev et al., "Better external memory suffix array construction", 2008). Pairs
    are deduplicated before sorting, so a frequent pair takes only one row.
    """
    suffixes = sequences.selectExpr(
        "seq", "size(symbols) AS size", "posexplode(symbols) AS (start, rank)"
    ).selectExpr(
        "seq",
        "start",
        "size - start AS length",
        "rank",
        "array(rank) AS ranks",
        "true AS tied",
    )
    seq_window = Window.partitionBy("seq")
    results = []
    for offset in (1 << level for level in itertools.count()):
        next_rank = lead("rank", offset, -1).over(seq_window.orderBy("start"))
        rank_pairs = suffixes.withColumns(
            {"onward": next_rank, "active": F.max("tied").over(seq_window)}
        )
        rank_pairs, totals = materialize_with_totals(rank_pairs, tied=count_if("tied"))
        results.append(
            rank_pairs.filter("NOT active").select("seq", "start", "length", "ranks")
        )
        if not totals["tied"]:
            break
        active = rank_pairs.filter("active")
        new_ranks = materialize_with_sorted_ids(
            active.groupBy("rank", "onward").count(), "name", "rank", "onward"
        )
        suffixes = active.join(new_ranks, ["rank", "onward"]).selectExpr(
            "seq",
            "start",
            "length",
            "name AS rank",
            "IF(tied, concat(ranks, array(name)), ranks) AS ranks",
            f"tied AND count > 1 AND length >= {2 * offset} AS tied",
        )
    return union_all(results)


def _refine_lcp(neighbors: DataFrame, sequences: DataFrame) -> DataFrame:
    """Refine ``lcp`` from a power-of-two lower bound to its exact value.

    Pairs that align the same two sequences at the same offset, and start within that bound of each other, end at the
    same mismatch. Each such group is compared once, which limits symbol comparisons to O(n log n).
    """
    groups = neighbors.groupBy(
        "seq",
        "other",
        "lcp",
        expr("other_start - start AS shift"),
        expr("start div lcp"),
    )
    spans = groups.agg(
        expr("collect_list(struct(place, start)) AS members"),
        expr("max(start) + lcp AS proven"),
    )
    span_cols = ("seq", "other", "lcp", "shift", "members", "proven")
    with_slice = spans.join(sequences.select("seq", "symbols"), "seq")
    with_slice = with_slice.selectExpr(
        *span_cols, "slice(symbols, proven + 1, lcp) AS ours"
    )
    other_slice = "slice(symbols, proven + shift + 1, lcp)"
    matches = f"array_append(zip_with(ours, {other_slice}, (a, b) -> coalesce(a = b, false)), false)"
    mismatches = with_slice.join(
        sequences.selectExpr("seq AS other", "symbols"), "other"
    ).selectExpr(
        "seq",
        "members",
        f"int(proven + array_position({matches}, false) - 1) AS mismatch",
    )
    suffixes = mismatches.selectExpr("seq", "mismatch", "inline(members)")
    return suffixes.selectExpr("place", "seq", "start", "mismatch - start AS lcp")


def longest_earlier_matches(
    suffix_array: DataFrame, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return (seq, start, length) for each suffix's longest prefix that also occurs earlier, omitting empty matches.

    An LCP interval is a range of the suffix array that shares a prefix (Abouelhoda et al., 2004). Intervals are closed
    bottom-up: the earliest suffix of each propagates to the parent interval, and the others get their final match.
    At most two suffixes per depth remain open at block boundaries, and these carry over to a larger block.
    """
    pending, totals = materialize_with_totals(
        suffix_array.withColumn("closed", lit(False))
    )
    matches = []
    for block_size in (block**level for level in itertools.count(1)):
        whole = block_size >= totals["rows"]
        blocks = pending.groupBy(expr(f"place div {block_size} AS block"))
        close_intervals = partial(_close_intervals, whole=whole)
        result = materialize(
            blocks.applyInArrow(lambda table: close_intervals(table), pending.schema)
        )
        matches.append(
            result.filter("closed AND lcp > 0").selectExpr(
                "seq", "start", "lcp AS length"
            )
        )
        if whole:
            return union_all(matches)
        pending = result.filter("NOT closed")


def _close_intervals(block: pa.Table, whole: bool) -> pa.Table:
    """Close LCP intervals in one stack-based pass. In closed rows, ``lcp`` is the length of the earlier match."""
    stack, closed = [], []

    def pop_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1]["lcp"] >= max(next_lcp, stack[-2]["lcp"]):
            right, left = stack.pop(), stack[-1]
            earlier, later = sorted((row["seq"], row["start"]) for row in (left, right))
            left["seq"], left["start"] = earlier
            closed.append(right | {"seq": later[0], "start": later[1], "closed": True})

    for suffix in block.sort_by("place").to_pylist():
        pop_intervals(suffix["lcp"])
        stack.append(suffix)
    if whole:
        pop_intervals(0)
    return pa.Table.from_pylist(stack + closed, block.schema)
