"""Training and scoring jobs for the answer quality decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.answers import answer_examples, grade, split_answers
from edgewise.learning.evaluation import classification_error
from edgewise.learning.examples import TRAIN_SHARE, train_test_split
from edgewise.learning.trees import (
    DEFAULT_SETTINGS,
    TreeSettings,
    load_tree,
    nodes_of,
    predict,
    save_tree,
    train_forest,
    train_tree,
)
from edgewise.plans.frames import preview
from edgewise.plans.workspace import materialize
from edgewise.sources import files, readers, writers
from edgewise.sources.quarantine import QUARANTINE, BadLinePolicy

PREVIEW_ROWS = 15


def learn_answer_quality(
    spark: SparkSession,
    source: str,
    prediction_folder: str,
    model_folder: str,
    train_share: float = TRAIN_SHARE,
    settings: TreeSettings = DEFAULT_SETTINGS,
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Train and evaluate a decision tree on a train/test split of labeled files.

    Writes the test rows as ``(label,prediction)`` lines and saves the tree, each to a new folder. Prints a few
    predictions, the test error and the tree. Returns (id, label, features, is_train, prediction) for all examples.
    """
    files.require_absent(spark, prediction_folder, model_folder)
    labeled = readers.read_labeled(
        spark, source, bad_lines, settings.classes, settings.features
    )
    examples = train_test_split(labeled, train_share=train_share, seed=settings.seed)
    tree = train_tree(examples.filter("is_train"), settings)
    predictions = predict(tree, examples)

    test_predictions = predictions.filter("NOT is_train").selectExpr(
        "double(label) AS label", "double(prediction) AS prediction"
    )
    writers.write_tuples(test_predictions, prediction_folder)
    save_tree(tree, model_folder)

    preview(test_predictions, PREVIEW_ROWS).show(PREVIEW_ROWS)
    print(f"test error: {classification_error(predictions).first().test_error}")
    print(tree.toDebugString)
    return predictions


def predict_ungraded_answers(
    answers: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Train a decision tree on the graded answers, save it, and score the ungraded ones with the reloaded model.

    Writes (answer_id, is_scored, prediction) as Parquet to the new folder ``output`` and returns the result.
    """
    spark = answers.sparkSession
    files.require_absent(spark, model_folder, output)
    trained_tree = train_tree(answer_examples(answers))
    save_tree(trained_tree, model_folder)
    loaded_tree = load_tree(model_folder)
    if nodes_of(loaded_tree) != nodes_of(trained_tree):
        raise RuntimeError(
            f"the tree loaded from {model_folder} differs from the one that was saved"
        )
    predictions = grade(loaded_tree, answers.filter("quality IS NULL").distinct())
    predictions.write.parquet(output)
    return spark.read.schema(predictions.schema).parquet(output)


def compare_forest_with_tree(answers: DataFrame, num_trees: int = 20) -> DataFrame:
    """Train a random forest and a decision tree on the same answers and print their test errors.

    Returns (answer_id, label, is_train, tree_prediction, forest_prediction).
    """
    examples = split_answers(answer_examples(answers))
    train_examples = examples.filter("is_train")
    predictions = predict(train_tree(train_examples), examples, "tree_prediction")
    predictions = predict(
        train_forest(train_examples, num_trees), predictions, "forest_prediction"
    )
    predictions = materialize(
        predictions.select(
            "answer_id", "label", "is_train", "tree_prediction", "forest_prediction"
        )
    )
    for model in ("tree", "forest"):
        error = classification_error(
            predictions.withColumnRenamed(f"{model}_prediction", "prediction")
        )
        print(f"test error of the {model}: {error.first().test_error}")
    return predictions
