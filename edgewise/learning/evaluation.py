"""Evaluation metrics and cross-validation for decision trees."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from edgewise.functions import draws
from edgewise.learning.trees import (
    DEFAULT_SETTINGS,
    NoExamplesError,
    Tree,
    TreeSettings,
    nodes_of,
    train_tree,
)
from edgewise.plans.frames import create_local_df, union_all

log = logging.getLogger(__name__)


def classification_error(predictions: DataFrame) -> DataFrame:
    """Return one row (train_rows, test_rows, wrong, test_error) from ``label``, ``prediction`` and ``is_train``.

    Errors are counted on test rows only, and a null prediction counts as an error. ``test_error`` is null if there
    are no test rows.
    """
    counts = predictions.selectExpr(
        "count_if(is_train) AS train_rows",
        "count_if(NOT is_train) AS test_rows",
        "count_if(NOT is_train AND NOT label <=> prediction) AS wrong",
    )
    return counts.selectExpr("*", "try_divide(wrong, test_rows) AS test_error")


def confusion_matrix(predictions: DataFrame, num_classes: int) -> DataFrame:
    """Return (label, prediction, train_rows, test_rows, label_rows) for every class pair, including empty cells."""
    cells = predictions.sparkSession.range(
        num_classes * num_classes, numPartitions=1
    ).selectExpr(
        f"int(id div {num_classes}) AS label", f"int(id % {num_classes}) AS prediction"
    )
    counts = (
        union_all([predictions.select("label", "prediction", "is_train"), cells])
        .groupBy("label", "prediction")
        .agg(
            expr("count_if(is_train) AS train_rows"),
            expr("count_if(NOT is_train) AS test_rows"),
        )
    )
    return counts.withColumn(
        "label_rows",
        expr("sum(train_rows + test_rows)").over(Window.partitionBy("label")),
    )


def cross_validate_depths(
    examples: DataFrame,
    key_cols: Sequence[str],
    depths: Sequence[int] = (2, 3, 5, 8),
    num_folds: int = 3,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate each tree depth and return (max_depth, tested, wrong, cv_error, is_best).

    Ties go to the smaller depth. A shallow greedy tree is a truncation of a deeper one, so each fold trains only the
    deepest tree. If a fold has no training data, a warning is logged and all its rows count as misclassified.
    """
    fold = draws.random_bucket(num_folds, settings.seed, *key_cols)
    max_depth_settings = replace(settings, max_depth=max(depths))

    def evaluate_fold(fold_id: int) -> Counter:
        test_df = examples.filter(fold == fold_id)
        try:
            return _count_outcomes_by_depth(
                train_tree(examples.filter(fold != fold_id), max_depth_settings),
                test_df,
                depths,
            )
        except NoExamplesError:
            log.warning(
                "fold %d is not predicted, because the other folds are empty", fold_id
            )
            return Counter(
                dict.fromkeys(((depth, False) for depth in depths), test_df.count())
            )

    with ThreadPoolExecutor(num_folds) as pool:
        outcomes = sum(
            pool.map(
                inheritable_thread_target(examples.sparkSession)(evaluate_fold),
                range(num_folds),
            ),
            Counter(),
        )
    best_depth = min(depths, key=lambda depth: (outcomes[depth, False], depth))
    rows = [
        (depth, outcomes[depth, True] + outcomes[depth, False], outcomes[depth, False])
        for depth in depths
    ]
    results_df = create_local_df(
        examples.sparkSession, rows, "max_depth int, tested bigint, wrong bigint"
    )
    return results_df.selectExpr(
        "*",
        "try_divide(wrong, tested) AS cv_error",
        f"max_depth = {best_depth} AS is_best",
    )


def _count_outcomes_by_depth(
    tree: Tree, test_df: DataFrame, depths: Sequence[int]
) -> Counter:
    """Count test rows by (depth, is_correct). Only one count per leaf and label is collected to the driver."""
    nodes = {node.number: node for node in nodes_of(tree)}
    leaf_ids = [node_id for node_id, node in nodes.items() if node.feature is None]
    vectors = test_df.select("label", array_to_vector("features").alias("features"))
    leaf_counts = (
        tree.transform(vectors, {tree.leafCol: "leaf"})
        .groupBy("leaf", "label")
        .count()
        .collect()
    )
    outcomes: Counter = Counter()
    for leaf, label, count in leaf_counts:
        node_id = leaf_ids[int(leaf)]
        for depth in depths:
            ancestor_id = node_id >> max(0, node_id.bit_length() - 1 - depth)
            outcomes[depth, nodes[ancestor_id].prediction == label] += count
    return outcomes
