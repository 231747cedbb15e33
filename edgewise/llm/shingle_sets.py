"""Convert documents to distinct candidate shingle sets for the similarity join, with the rarest shingles first.

Most documents have no near-duplicate. If the threshold allows k of a set's shingles to be missing from a match, the
set can be pruned once more than k are known to be unique to it. Counting the shingles in one hash range across all
documents prunes most sets, and only the remaining sets are counted in full. Pruning causes no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from edgewise.llm.per_text import map_texts
from edgewise.llm.text import document_key
from edgewise.plans.joins import lookup_join
from edgewise.plans.workspace import materialize

# An odd multiplier with well mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# The first-pass sampling rate, as a multiple of the fraction of shingles that may be missing from a similar set.
SHINGLE_SAMPLE_MARGIN = 1.6


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = (
            hashes * np.uint64(HASH_MULTIPLIER)
            + word_hashes[offset : offset + n_shingles]
        )
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _sketch_text(
    text: str, width: int, witness_percent: float
) -> tuple[int, int, np.ndarray]:
    shingles = shingle_set(text, width)
    fingerprint = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
    return fingerprint, len(shingles), shingles[shingles % 100 < witness_percent]


def deduplicate_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc, fingerprint, size) per input row and (fingerprint, size, set_id, first, alone) per distinct set.

    ``first`` is the lowest key of any document with that set. ``alone`` flags sets guaranteed to have no similar set.
    """
    sketch_fn = partial(
        _sketch_text,
        width=width,
        witness_percent=SHINGLE_SAMPLE_MARGIN * (100 - percent),
    )
    sketch = map_texts(
        "text",
        lambda: sketch_fn,
        "fingerprint bigint, size int, witnesses array<bigint>",
    )
    sketches = materialize(
        docs.select(document_key().alias("doc"), sketch.alias("summary")).select(
            "doc", "summary.*"
        )
    )

    by_shingle = sketches.select(
        "fingerprint", "size", explode("witnesses").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("fingerprint").alias("fingerprint"),
        F.max("fingerprint").alias("last"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        by_shingle.filter("fingerprint = last").groupBy("fingerprint", "size").count()
    )
    sets = sketches.groupBy("fingerprint", "size").agg(F.min("doc").alias("first"))
    sets = sets.join(unshared_counts, ["fingerprint", "size"], "left").selectExpr(
        "fingerprint",
        "size",
        "monotonically_increasing_id() AS set_id",
        "first",
        f"size = 0 OR 100 * coalesce(count, 0) > {100 - percent}L * size AS alone",
    )
    return sketches.drop("witnesses"), materialize(sets)


def order_shingles_by_frequency(
    docs: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (set_id, size, shared, holders) for the candidate sets, excluding those flagged ``alone``.

    ``shared`` lists the shingles that also occur in another candidate set, in a global order of ascending frequency.
    ``holders`` is the number of sets containing each. The other shingles cannot be in any intersection, so they only
    count toward ``size``.
    """
    candidates = sets.filter("NOT alone").selectExpr("first AS doc", "set_id", "size")
    shingles = map_texts(
        "text", lambda: partial(shingle_set, width=width), "array<bigint>"
    )
    texts = docs.select(document_key().alias("doc"), "text").join(candidates, "doc")
    postings = materialize(texts.select("set_id", "size", shingles.alias("shingles")))
    postings = postings.select("set_id", "size", explode("shingles").alias("shingle"))

    counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    ordered = expr("sort_array(collect_set(struct(count, shingle))) AS ordered")
    by_set = (
        lookup_join(postings, counts, "shingle")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(ordered)
    )
    by_set = by_set.filter(f"100L * size(ordered) >= {percent}L * size")
    return materialize(
        by_set.selectExpr(
            "set_id", "size", "ordered.shingle AS shared", "ordered.count AS holders"
        )
    )
