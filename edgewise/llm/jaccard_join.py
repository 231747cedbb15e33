"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingles.

Two documents match when the intersection of their shingle sets is at least ``percent`` of the union. Words are split
on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words is a single shingle. A null
text, or one without words, has an empty set and matches nothing. Identical sets are deduplicated before the join, so
exact duplicates cannot cause key skew.

Documents are identified by ``document_key``, so rows with null or duplicate ids are handled like any other. Other
columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgewise.llm.scratch import run_with_scratch_cleanup
from edgewise.llm.set_join import find_similar_sets
from edgewise.llm.shingle_sets import (
    deduplicate_shingle_sets,
    order_shingles_by_frequency,
)
from edgewise.llm.text import keyed_rows
from edgewise.operators.components import weak_components
from edgewise.operators.edges import join_vertex_attributes
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize

SET_KEY = ["fingerprint", "size"]


def similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as (left_id, right_id), and (doc_id, representative_id) per row.

    A set is represented by its first document. ``boundary`` overrides the cost-based split into small and large
    sets, and never changes the result.
    """
    members, sets, edges = _run_similarity_join(docs, width, percent, True, boundary)
    pairs = join_vertex_attributes(
        edges, sets.selectExpr("set_id AS id", "first")
    ).selectExpr(
        "least(src_first, dst_first).doc_id AS left_id",
        "greatest(src_first, dst_first).doc_id AS right_id",
    )
    return pairs, lookup_join(members, sets, SET_KEY).selectExpr(
        "doc.doc_id", "IF(size = 0, doc, first).doc_id AS representative_id"
    )


def find_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Group near-duplicates, returning (doc, doc_id, n_shingles, component_id, is_first) for every row.

    ``component_id`` is the smallest id in the document's connected component, and is null only if all its ids are.
    ``is_first`` flags the document with that id.
    """

    def build_groups() -> DataFrame:
        members, sets, edges = _run_similarity_join(
            docs, width, percent, False, boundary
        )
        connected_sets = materialize(
            sets.join(
                weak_components(edges).selectExpr("id AS set_id", "component_id"),
                "set_id",
            )
        )
        representatives = (
            connected_sets.groupBy("component_id")
            .agg({"first": "min"})
            .toDF("component_id", "head")
        )
        representatives = lookup_join(
            connected_sets, representatives, "component_id"
        ).select("set_id", "head")
        sets = materialize(
            sets.join(representatives, "set_id", "left").selectExpr(
                *SET_KEY, "coalesce(head, first) AS head"
            )
        )
        assignments = lookup_join(members, sets, SET_KEY).selectExpr(
            "doc", "size", "IF(size = 0, doc, head) AS head"
        )
        return assignments.selectExpr(
            "doc",
            "doc.doc_id",
            "bigint(size) AS n_shingles",
            "head.doc_id AS component_id",
            "doc = head AS is_first",
        )

    return run_with_scratch_cleanup(docs.sparkSession, build_groups)


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the first document of each group from ``find_duplicate_groups`` unchanged, dropping duplicate rows."""
    representatives = keyed_rows(docs).join(
        groups.filter("is_first").select("doc"), "doc", "left_semi"
    )
    return representatives.dropDuplicates(["doc"]).select("row.*")


def _run_similarity_join(
    docs: DataFrame, width: int, percent: int, every_pair: bool, boundary: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    # At 50% or below, two small sets could match on a single shared shingle, which a join on shingle pairs would miss.
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent between 51 and 100")
    members, sets = deduplicate_shingle_sets(docs, width, percent)
    return (
        members,
        sets,
        find_similar_sets(
            order_shingles_by_frequency(docs, sets, width, percent),
            percent,
            every_pair,
            boundary,
        ),
    )
