"""Decision tree split thresholds for integer features: quantile candidates and the exact best split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    shiftright,
    struct,
)

from edgewise.plans.sizing import MAX_SKETCH_TASKS
from edgewise.plans.workspace import materialize

# Cumulative counts are computed within blocks of 2^16 values and then across blocks, so for 32-bit features no
# window partition exceeds 65,536 rows.
BLOCK_BITS = 16
# Gains within this tolerance are treated as equal.
GAIN_TOLERANCE = 1e-12


def compute_quantile_boundaries(
    df: DataFrame, features: Sequence[str], num_bins: int = 32, accuracy: int = 2_000
) -> DataFrame:
    """Return equal-frequency bin boundaries as (feature, border, threshold), with relative rank error <= 1/accuracy."""
    quantiles = expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    return (
        df.coalesce(MAX_SKETCH_TASKS)
        .agg(
            *(
                percentile_approx(name, quantiles, accuracy).alias(name)
                for name in features
            )
        )
        .unpivot([], list(features), "feature", "thresholds")
        .selectExpr("feature", "posexplode(thresholds) AS (position, threshold)")
        .selectExpr("feature", "position + 1 AS border", "threshold")
    )


def find_best_gini_splits(
    df: DataFrame, features: Sequence[str], num_classes: int
) -> DataFrame:
    """Return each feature's exact best split for ``label`` as (feature, threshold, gain, left_rows, right_rows).

    Rows at or below the threshold go left. Ties go to the smallest threshold, and constant features are omitted.
    """
    labels = range(num_classes)

    def sum_over_labels(template: str) -> str:
        return "(" + " + ".join(template.format(label) for label in labels) + ")"

    split_counts = _cumulative_label_counts(df, features, labels).selectExpr(
        "*",
        f"{sum_over_labels('left{0}')} AS left_rows",
        f"{sum_over_labels('(all{0} - left{0})')} AS right_rows",
    )
    # With n rows and class counts c, n times the Gini impurity is n - sum(c^2) / n.
    gain_expr = f"""(
        {sum_over_labels("pow(left{0}, 2)")} / left_rows
        + {sum_over_labels("pow(all{0} - left{0}, 2)")} / right_rows
        - {sum_over_labels("pow(all{0}, 2)")} / (left_rows + right_rows)
    ) / (left_rows + right_rows) AS gain"""
    splits = split_counts.filter("right_rows > 0").selectExpr(
        "feature", "value AS threshold", gain_expr, "left_rows", "right_rows"
    )
    splits = materialize(splits)

    # One row per feature name, so it is safe to broadcast.
    max_gains = broadcast(
        splits.groupBy("feature").agg(F.max("gain").alias("top_gain"))
    )
    tied_splits = splits.join(max_gains, "feature").filter(
        col("gain") >= col("top_gain") - GAIN_TOLERANCE
    )
    best_splits = tied_splits.groupBy("feature").agg(
        F.min(struct("threshold", "gain", "left_rows", "right_rows")).alias("cut")
    )
    return best_splits.select("feature", "cut.*")


def _cumulative_label_counts(
    df: DataFrame, features: Sequence[str], labels: range
) -> DataFrame:
    """Count each label's rows at or below each feature value (``left<label>``) and in total (``all<label>``)."""
    histogram = (
        df.unpivot("label", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(*(expr(f"count_if(label = {label}) AS n{label}") for label in labels))
        .withColumn("block", shiftright("value", BLOCK_BITS))
    )
    feature_window = Window.partitionBy("feature")
    preceding_window = feature_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_counts = histogram.groupBy("feature", "block").agg(
        *(F.sum(f"n{n}").alias(f"n{n}") for n in labels)
    )
    offsets = block_counts.select(
        "feature",
        "block",
        *(
            coalesce(F.sum(f"n{n}").over(preceding_window), lit(0)).alias(f"before{n}")
            for n in labels
        ),
        *(F.sum(f"n{n}").over(feature_window).alias(f"all{n}") for n in labels),
    )
    block_window = Window.partitionBy("feature", "block").orderBy("value")
    return histogram.join(offsets, ["feature", "block"]).withColumns(
        {
            f"left{n}": col(f"before{n}") + F.sum(f"n{n}").over(block_window)
            for n in labels
        }
    )
