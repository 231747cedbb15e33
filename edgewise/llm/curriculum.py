"""Mix data sources using weights that change over the course of training.

Training runs from position 0 to 1, and each source has a weight schedule over that interval. The integral of the
schedule determines the source's total word count, and its running integral is the cumulative demand for the source.
Each source's documents are put in a seeded random order and repeated for as many epochs as needed. Each document is
placed where the cumulative demand reaches its midpoint, so sorting by position interleaves the sources in the
scheduled proportions.

The prefix sum over a source's n documents is computed in about sqrt(n) buckets, so even the largest source is
distributed across tasks. Buckets skewed by duplicate rows are split into sub-buckets. Only one row per source is
collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    element_at,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from edgewise.llm.text import WORD, bind, count_matches
from edgewise.plans.frames import add_row_index, create_local_df
from edgewise.plans.joins import lookup_join
from edgewise.plans.sizing import get_min_task_rows
from edgewise.plans.workspace import materialize, materialize_with_totals

MAX_SOURCES = 100_000
# A bucket is skewed if its row count exceeds both this multiple of the expected count and the minimum rows per task.
BUCKET_SKEW_FACTOR = 4
BUCKET_KEY = ["queue", "bucket"]
SUB_BUCKET_KEY = [*BUCKET_KEY, "part"]
PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")
SEGMENTS_SCHEMA = (
    "array<struct<start: double, demand: double, rate: double, slope: double>>"
)


@dataclass(frozen=True)
class Schedule:
    """A source's weights at evenly spaced points from the start to the end of training, interpolated linearly."""

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                "a schedule needs two or more weights, each finite and not negative"
            )

    @property
    def integral(self) -> float:
        return sum(left + right for left, right in itertools.pairwise(self.weights)) / (
            2 * (len(self.weights) - 1)
        )

    def demand_pieces(self, total: float) -> list[tuple[float, float, float, float]]:
        """Return (start, cumulative demand, rate, rate slope) per segment of the demand curve, scaled to ``total``."""
        step = 1 / (len(self.weights) - 1)
        scale = total / self.integral if total else 0.0
        segments, demand = [], 0.0
        for i, (left, right) in enumerate(itertools.pairwise(self.weights)):
            segments.append(
                (i * step, demand, scale * left, scale * (right - left) / step)
            )
            demand += scale * step * (left + right) / 2
        return segments


# Returns one schedule per source. Sources are passed in code point order with null last.
Scheduler = Callable[[Sequence[str | None]], Sequence[Schedule]]


def round_robin_scheduler(*schedules: Schedule) -> Scheduler:
    """Return a scheduler that assigns ``schedules`` to sources in round-robin order."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(schedules), len(sources))
    )


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    remaining_weight = math.fsum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def plan_mix(
    docs: DataFrame,
    scheduler: Scheduler,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` and ``positions`` to ``docs``.

    A total of ``budget`` times the corpus word count is allocated across the targets, each capped at ``max_epochs``
    times its source's size. A document is used in full once per position, and ``taken`` counts those words, so a
    source deviates from its target by at most half a document. The result depends on the seed, but not on row order
    or partitioning.

    Returns one row per input row, treating duplicates and rows with null ids as ordinary documents. Null is a
    separate source. Null and empty texts have size 0 and no positions. Existing columns named in ``PLAN_COLUMNS`` are
    overwritten, and empty input returns an empty result. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    docs = docs.drop(*PLAN_COLUMNS)
    # Temporary aliases avoid name collisions, and columns the caller does not select are pruned before the shuffle.
    passthrough_cols = [f"carried_{i}" for i in range(len(docs.columns))]
    sources, bucketed_df = _assign_source_buckets(docs, passthrough_cols, seed)
    bucketed_df, sub_bucket_sizes = _split_skewed_buckets(bucketed_df)
    words_by_source = dict(
        sub_bucket_sizes.groupBy("queue").agg(F.sum("words")).collect()
    )
    sizes = [words_by_source[source_id] for source_id in range(len(sources))]
    schedules = scheduler(sources)
    weights = [schedule.integral for schedule in schedules]
    targets = allocate_capped_shares(
        budget * sum(sizes), weights, [max_epochs * size for size in sizes]
    )
    segments = [
        schedule.demand_pieces(target)
        for schedule, target in zip(schedules, targets, strict=True)
    ]
    demand_df = create_local_df(
        docs.sparkSession,
        zip(range(len(sources)), sizes, targets, segments, strict=True),
        f"queue int, source_size bigint, target double, pieces {SEGMENTS_SCHEMA}",
    )

    midpoints = expr(
        f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + ahead + size / 2)"
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint <= col("target"))
    )
    plan = _with_word_offsets(bucketed_df, sub_bucket_sizes).join(
        broadcast(demand_df), "queue"
    )
    plan = plan.withColumn(
        "positions",
        transform(
            selected_midpoints,
            lambda midpoint: _invert_cumulative_demand(midpoint, col("pieces")),
        ),
    )
    plan = plan.withColumn("taken", col("size") * F.size("positions"))
    return plan.select(*passthrough_cols, *PLAN_COLUMNS).toDF(
        *docs.columns, *PLAN_COLUMNS
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per document occurrence with ``epoch`` and ``position``, range-sorted by position."""
    occurrences = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return occurrences.drop("positions", "taken").orderBy(
        "position", "source", "doc_id"
    )


def _assign_source_buckets(
    docs: DataFrame, passthrough_cols: Sequence[str], seed: int
) -> tuple[list[str | None], DataFrame]:
    """Return the sorted sources and the documents hash-bucketed within each source.

    The input columns are renamed to ``passthrough_cols``. Added columns include ``size`` (word count), ``draw``
    (seeded hash), ``queue`` (source index) and ``bucket``.
    """
    counts = dict(docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect())
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before giving each a schedule"
        )
    sources = sorted(counts, key=lambda source: (source is None, source))
    source_lookup = create_local_df(
        docs.sparkSession,
        [
            (source, source_id, math.isqrt(counts[source]))
            for source_id, source in enumerate(sources)
        ],
        "source string, queue int, buckets int",
    )
    hashed_df = docs.select(
        "*",
        "source",
        count_matches("text", WORD),
        xxhash64(lit(seed), "doc_id", "text"),
    )
    joined_df = hashed_df.toDF(*passthrough_cols, "origin", "size", "draw").join(
        broadcast(source_lookup), expr("origin <=> source")
    )
    return sources, joined_df.withColumn("bucket", pmod("draw", "buckets")).drop(
        "origin", "source"
    )


def _split_skewed_buckets(bucketed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``bucketed_df`` with a sub-bucket id (``part``), and the word count (``words``) of each sub-bucket.

    Duplicate rows have the same hash and can skew a bucket. Only skewed buckets are split, into contiguous ranges of
    their sorted rows, so the result is unaffected.
    """

    def aggregate_sub_buckets(df: DataFrame) -> DataFrame:
        is_skewed = expr(
            f"count(*) > greatest({BUCKET_SKEW_FACTOR}L * max(buckets), {min_task_rows}) AS crowded"
        )
        return df.groupBy(*SUB_BUCKET_KEY).agg(F.sum("size").alias("words"), is_skewed)

    min_task_rows = get_min_task_rows(bucketed_df.sparkSession)
    unsplit_df = bucketed_df.selectExpr("*", "0L AS part")
    bucket_sizes, totals = materialize_with_totals(
        aggregate_sub_buckets(unsplit_df), crowded=count_if("crowded")
    )
    if not totals["crowded"]:
        return unsplit_df, bucket_sizes
    skewed_keys = materialize(bucket_sizes.filter("crowded").select(*BUCKET_KEY))
    skewed_df, balanced_df = (
        lookup_join(unsplit_df, skewed_keys, BUCKET_KEY, how, strategy="broadcast")
        for how in ("left_semi", "left_anti")
    )
    # Materialize the tie-breaker ids before sorting so that they stay the same across task retries.
    skewed_df = add_row_index(
        materialize(skewed_df.withColumn("tie", monotonically_increasing_id())),
        *BUCKET_KEY,
        "draw",
        "tie",
    )
    skewed_df = skewed_df.withColumn(
        "part", expr(f"place div greatest(buckets, {min_task_rows})")
    ).drop("tie", "place")
    return balanced_df.unionByName(skewed_df), materialize(
        bucket_sizes.filter("NOT crowded").unionByName(aggregate_sub_buckets(skewed_df))
    )


def _with_word_offsets(
    bucketed_df: DataFrame, sub_bucket_sizes: DataFrame
) -> DataFrame:
    """Add ``ahead``, the row's word offset in its source: the sub-bucket's offset plus the row's offset within it."""
    preceding_frame = (Window.unboundedPreceding, -1)
    sub_bucket_offset = F.sum("words").over(
        Window.partitionBy("queue")
        .orderBy("bucket", "part")
        .rowsBetween(*preceding_frame)
    )
    row_offset = F.sum("size").over(
        Window.partitionBy(*SUB_BUCKET_KEY)
        .orderBy("draw")
        .rowsBetween(*preceding_frame)
    )
    offsets = sub_bucket_sizes.select(
        *SUB_BUCKET_KEY, zeroifnull(sub_bucket_offset).alias("start")
    )
    return bucketed_df.join(offsets, SUB_BUCKET_KEY).withColumn(
        "ahead", col("start") + zeroifnull(row_offset)
    )


def _invert_cumulative_demand(demand: Column, segments: Column) -> Column:
    """Return the first position where the piecewise quadratic cumulative demand reaches a positive ``demand``."""

    def solve_in_segment(segment: Column) -> Column:
        remaining = demand - segment["demand"]
        final_rate = sqrt(
            greatest(
                segment["rate"] * segment["rate"] + 2 * segment["slope"] * remaining,
                lit(0.0),
            )
        )
        return segment["start"] + zeroifnull(
            try_divide(2 * remaining, segment["rate"] + final_rate)
        )

    started_segments = F.filter(segments, lambda segment: segment["demand"] < demand)
    return least(bind(element_at(started_segments, -1), solve_in_segment), lit(1.0))
