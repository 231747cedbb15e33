"""Predict which follows are reciprocated."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from edgewise.learning.examples import TRAIN_SHARE, train_test_split, with_features
from edgewise.learning.trees import TreeSettings, training_set
from edgewise.operators.degrees import neighbor_counts
from edgewise.operators.edges import join_vertex_attributes
from edgewise.operators.triads import TriadIndex
from edgewise.operators.triangles import triangles_per_edge
from edgewise.plans.workspace import materialize, materialize_if_large

FEATURES = ("a_in", "a_out", "b_in", "b_out", "detours")
SETTINGS = TreeSettings(classes=2, features=len(FEATURES))


def build_edge_features(edges: DataFrame) -> DataFrame:
    """Return (src, dst, is_mutual) and ``FEATURES`` for each edge a -> b of the simple graph.

    The degrees exclude the edges between a and b to avoid label leakage.
    """
    index = TriadIndex.of(edges)
    degrees = materialize_if_large(
        neighbor_counts(index.pairs).select("id", "followers", "following")
    )
    return join_vertex_attributes(
        triangles_per_edge(index), degrees, keys_like=index.edges()
    ).selectExpr(
        "src",
        "dst",
        "is_mutual",
        "src_followers - int(is_mutual) AS a_in",
        "src_following - 1 AS a_out",
        "dst_followers - 1 AS b_in",
        "dst_following - int(is_mutual) AS b_out",
        "detours",
    )


def split_edges(
    edges: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SETTINGS.seed
) -> DataFrame:
    """Build the edge features and add ``is_train``. Both directions of a pair are assigned to the same split."""
    return train_test_split(
        build_edge_features(edges),
        [least("src", "dst"), greatest("src", "dst")],
        train_fraction,
        seed,
    )


def score_follow_backs(
    edges: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    settings: TreeSettings = SETTINGS,
) -> DataFrame:
    """Return the ``split_edges`` output with ``mutual_chance``, the fraction of mutual training edges in the leaf.

    Fits a regression tree on 0/1 labels. Variance is then half the Gini impurity, so the splits match a classifier's,
    but Spark does not merge sibling leaves that have the same majority class and different probabilities.
    """
    features_df = materialize(split_edges(edges, train_fraction, settings.seed))
    examples = with_features(features_df, FEATURES).withColumn(
        "label", col("is_mutual").cast("int")
    )
    regressor = DecisionTreeRegressor(
        predictionCol="mutual_chance", **settings.estimator_options()
    )
    tree = regressor.fit(training_set(examples.filter("is_train"), settings))
    scored = tree.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(*features_df.columns, "mutual_chance")
