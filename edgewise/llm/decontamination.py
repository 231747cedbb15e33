"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near zero even if the document quotes the whole item, so
this module uses containment: the fraction of the item's shingles that occur in the document.

1. Items are partitioned into power-of-two size classes (Zhu et al., "LSH Ensemble", 2016).
2. Each item gets a bottom-k MinHash sketch, with k tuned to the largest size in its class.
3. Candidates are generated by matching each document's shingle hashes against the sketches (Koslicki and Zabeti,
   "Improving MinHash via the containment index", 2019). A sketch is larger than the number of shingles a match may be
   missing, so there are no false negatives, regardless of document length.
4. Candidates are verified by exact shingle comparison.

Items are deduplicated by their normalized words before the search, and their ids are joined back at the end.

A document can quote a long passage and still fall below the containment threshold, for example after line
deduplication. ``find_passages`` finds such contiguous matches, regardless of how much of the item they cover.

Only SQL functions are used. Sketches and candidate keys are broadcast if they pass a size check and shuffled
otherwise, so normally only the text of candidate documents is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    asc_nulls_first,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from edgewise.llm.scratch import run_with_scratch_cleanup
from edgewise.llm.text import bind, document_key, keyed_rows, sliding_windows, words
from edgewise.plans.joins import lookup_join
from edgewise.plans.skew import LEFT_TO_SPARK
from edgewise.plans.workspace import materialize, materialize_with_totals

# Matching ignores case and punctuation: words are lowercased sequences of letters, marks and digits.
PLAIN_WORD = r"[\p{L}\p{M}\p{N}]+"
# Every match contains at least this many of a sketch's hashes, or all of them if the sketch is smaller.
MIN_SKETCH_HITS = 3
# A shingle in more items than this is treated as question boilerplate. It is only sketched if there are too few others.
TEMPLATE_ITEMS = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    min_item_words: int = 3,
) -> DataFrame:
    """Return (doc, doc_id, item_id, containment) where a document contains at least ``percent`` of an item's shingles.

    ``benchmark`` has item_id and text, and ``doc`` is the ``document_key``. Shingles have ``width`` words; a shorter
    item must occur in full. Items with fewer than ``min_item_words`` words, including null or empty ones, are too
    short to indicate a leak and never match. Null or empty documents never match either. Rows are deduplicated on id
    and text, null ids are preserved, other columns are ignored, and either table may be empty.
    """
    if not 0 < percent <= 100 or min(width, min_item_words) < 1:
        raise ValueError(
            "percent must be between 1 and 100, and width and min_item_words positive"
        )
    texts = docs.select(document_key().alias("doc"), "text")
    fingerprints = _fingerprint_items(benchmark, min_item_words)

    def search() -> DataFrame:
        items, widths = _item_shingles(fingerprints, width)
        candidates = materialize(
            _screen(texts, _build_sketches(items, percent), widths)
        )
        matches = _count_shared_shingles(texts, candidates, items, widths).filter(
            f"100 * shared >= {percent} * size"
        )
        matches_with_ids = matches.join(
            fingerprints.select("wording", "item_id"), "wording"
        )
        return matches_with_ids.selectExpr(
            "doc", "doc.doc_id", "item_id", "shared / size AS containment"
        )

    return run_with_scratch_cleanup(docs.sparkSession, search)


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Return (doc, doc_id) for each document that shares at least ``length`` consecutive words with an item.

    Documents are split into blocks of half that length, rounded up. Every matching passage covers a full block
    regardless of its offset, so prefiltering blocks against the items' n-grams has no false negatives. The n-grams
    around each matching block are then verified exactly. Shorter items never match. Null, empty and duplicate rows
    are handled as in ``find_leaks``.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(document_key().alias("doc"), "text")
    items = _fingerprint_items(benchmark, length).select("words").distinct()
    block_size = (length + 1) // 2

    def build_item_ngrams(
        width: int, combine: Callable[..., Column], output_col: str
    ) -> DataFrame:
        return materialize(
            items.select(
                explode(sliding_windows(col("words"), width, combine)).alias(output_col)
            ).distinct()
        )

    def search() -> DataFrame:
        hits = lookup_join(
            _hash_word_blocks(texts, block_size),
            build_item_ngrams(block_size, _hash_ngram, "hash"),
            "hash",
            strategy="broadcast",
        )
        candidates = materialize(
            hits.groupBy("doc").agg(collect_set("start").alias("starts"))
        )
        candidate_texts = lookup_join(
            texts, candidates, "doc", strategy="broadcast", salt=LEFT_TO_SPARK
        )
        ngrams = _ngrams_covering_blocks(candidate_texts, block_size, length)
        matches = lookup_join(
            ngrams,
            build_item_ngrams(length, _join_words, "run"),
            "run",
            "left_semi",
            strategy="broadcast",
        )
        return matches.select("doc").distinct().select("doc", "doc.doc_id")

    return run_with_scratch_cleanup(docs.sparkSession, search)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_items, containment) for every row, using the maximum containment of its leaks."""
    leak_stats = leaks.groupBy("doc").agg(
        expr("count(*) AS n_items"), expr("max(containment) AS containment")
    )
    flagged = (
        docs.select(document_key().alias("doc"))
        .join(leak_stats, "doc", "left")
        .fillna(0)
    )
    return flagged.selectExpr(
        "doc.doc_id", "n_items > 0 AS contaminated", "n_items", "containment"
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows that have no leaks, with all columns unchanged."""
    return _filter_by_doc_keys(keyed_rows(docs), leaks, "left_anti").select("row.*")


def _filter_by_doc_keys(texts: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        texts,
        keys_df.select("doc").distinct(),
        "doc",
        how,
        strategy="broadcast",
        salt=LEFT_TO_SPARK,
    )


def _join_words(*parts: Column) -> Column:
    return concat_ws(" ", *parts)


def _hash_ngram(*parts: Column) -> Column:
    return xxhash64(_join_words(*parts))


def _normalized_words() -> Column:
    return words(lower("text"), PLAIN_WORD)


def _document_shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    return bind(
        _normalized_words(),
        lambda tokens: concat(
            *(sliding_windows(tokens, width, combine) for width in widths)
        ),
    )


def _fingerprint_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Return (item_id, words, wording), where ``wording`` is the SHA-256 fingerprint of the normalized words."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", _normalized_words().alias("words"))
    )
    return items.filter(size("words") >= min_words).withColumn(
        "wording", sha2(_join_words(col("words")), 256)
    )


def _item_shingles(fingerprints: DataFrame, width: int) -> tuple[DataFrame, list[int]]:
    """Return (item, wording, size, shingles) for each distinct fingerprint, and the shingle widths in use."""
    shingles = when(size("words") < width, array(_join_words(col("words"))))
    items = fingerprints.select("wording", "words").distinct()
    items = items.select(
        monotonically_increasing_id().alias("item"),
        "wording",
        least(size("words"), lit(width)).alias("width"),
        shingles.otherwise(
            array_distinct(sliding_windows(col("words"), width, _join_words))
        ).alias("shingles"),
    )
    items, totals = materialize_with_totals(items, widths=collect_set("width"))
    return items.withColumn("size", size("shingles").cast("bigint")), sorted(
        totals["widths"]
    ) or [width]


def _build_sketches(items: DataFrame, percent: int) -> DataFrame:
    """Return (hash, item, needs) for each hash in an item's sketch, where ``needs`` is the minimum hits for a match."""
    hashes = items.select("item", "size", explode("shingles").alias("shingle"))
    hashes = hashes.select("item", "size", xxhash64("shingle").alias("hash"))
    template_hashes = hashes.groupBy("hash").count().filter(f"count > {TEMPLATE_ITEMS}")
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    ranked = lookup_join(hashes, template_hashes, "hash", "left").withColumn(
        "place", row_number().over(rank_window)
    )

    class_size = "shiftleft(1L, int(ceil(log2(size))))"
    sketch_size = (
        f"least(size, {class_size} * {100 - percent} div 100 + {MIN_SKETCH_HITS})"
    )
    min_hits = f"{sketch_size} - size * {100 - percent} div 100 AS needs"
    return ranked.filter(f"place <= {sketch_size}").selectExpr("hash", "item", min_hits)


def _screen(texts: DataFrame, sketches: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return candidate (doc, item) pairs where the document matches enough hashes in the item's sketch."""
    sketches, totals = materialize_with_totals(sketches, ceiling=F.max("hash"))
    hashes = texts.select(
        "doc", _document_shingles(widths, _hash_ngram).alias("hashes")
    )
    # With a plain explode, the optimizer would add a non-empty filter that computes the hashes a second time.
    probes = hashes.select("doc", explode_outer("hashes").alias("hash"))
    hits = lookup_join(
        probes.filter(col("hash") <= lit(totals["ceiling"])),
        sketches,
        "hash",
        strategy="broadcast",
    )
    hit_counts = hits.groupBy("doc", "item", "needs").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= needs").select("doc", "item")


def _count_shared_shingles(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return (doc, wording, size, shared). Each document is scanned once, however many candidate items it has."""
    candidate_shingles = lookup_join(candidates, items, "item")
    candidate_shingles = candidate_shingles.select(
        "doc", "wording", "size", explode("shingles").alias("shingle")
    )
    shingles_by_doc = materialize(
        candidate_shingles.groupBy("doc").agg(collect_set("shingle").alias("wanted"))
    )
    intersection = explode(
        array_intersect(_document_shingles(widths, _join_words), "wanted")
    )
    candidate_texts = _filter_by_doc_keys(texts, candidates, "left_semi")
    doc_matches = (
        candidate_texts.join(shingles_by_doc, "doc")
        .select("doc", intersection.alias("shingle"))
        .distinct()
    )
    shared_shingles = candidate_shingles.join(
        doc_matches, ["doc", "shingle"], "left_semi"
    )
    return shared_shingles.groupBy("doc", "wording", "size").agg(
        expr("count(*) AS shared")
    )


def _hash_word_blocks(texts: DataFrame, block_size: int) -> DataFrame:
    """Return (doc, start, hash) for each non-overlapping block of ``block_size`` words. ``start`` is 1-based."""

    def hash_blocks(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens), lit(1)), lit(block_size))
        return transform(
            starts, lambda start: _hash_ngram(F.slice(tokens, start, block_size))
        )

    hashes = texts.select("doc", bind(_normalized_words(), hash_blocks).alias("hashes"))
    blocks = hashes.select("doc", posexplode_outer("hashes").alias("place", "hash"))
    return blocks.selectExpr("doc", f"place * {block_size} + 1 AS start", "hash")


def _ngrams_covering_blocks(
    candidate_texts: DataFrame, block_size: int, length: int
) -> DataFrame:
    """Return (doc, run) for every n-gram of ``length`` words covering a block at one of the document's ``starts``."""

    def get_covering_ngrams(tokens: Column, start: Column) -> Column:
        context = F.slice(
            tokens,
            greatest(start - (length - block_size), lit(1)),
            2 * length - block_size,
        )
        return sliding_windows(context, length, _join_words)

    ngrams = bind(
        _normalized_words(),
        lambda tokens: flatten(
            transform("starts", lambda start: get_covering_ngrams(tokens, start))
        ),
    )
    return candidate_texts.select("doc", ngrams.alias("runs")).select(
        "doc", explode_outer("runs").alias("run")
    )
