"""Column expressions for processing document text. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize text into words. Null input gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Return the number of regex matches as a bigint, or 0 for null input."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into a lambda, where it would be recomputed for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive items, in order. Shorter input gives an empty array."""

    def build_windows(arr: Column) -> Column:
        window_ends = F.slice(arr, width, size(arr))
        return transform(
            window_ends,
            lambda end, i: combine(
                *(arr[i + offset] for offset in range(width - 1)), end
            ),
        )

    return bind(items, build_windows)


def document_key() -> Column:
    """Return a sortable document key that handles null and duplicate IDs: by ID, nulls last, then by text hash.

    Rows with the same ``doc_id`` and ``text`` share a key. It is never null, so it is safe to use as a join key.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("digest"),
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return (doc, row): the document key, and all input columns nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))
