"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewise.llm.tables import SCHEMAS
from edgewise.plans.frames import create_local_df

SYLLABLES = "ba ke ri to mu sen dar vo pli gon fa chu ne wis zo".split()
FUNCTION_WORDS = "the of and to in a is that".split()

# Names of the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row size score predicted words lines gone found spans masked host path rule verdict queue bucket draw "
    "target taken positions position epoch n_runs n_words kept component_id count item label a.b"
).split()


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Generate sentences of synthetic words, one per line. Different seeds have almost no phrases in common."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    line_lengths = [
        min(per_line, words - offset) for offset in range(0, words, per_line)
    ]
    return "\n".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in line_lengths
    )


def documents(spark: SparkSession, rows: Iterable[tuple] | Mapping) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    padded_rows = [
        (doc_id, text, None, source[0] if source else None, None)
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, padded_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def conflicting_columns_intact(
    df: DataFrame, overwritten_cols: Iterable[str] = ()
) -> bool:
    preserved_cols = set(CONFLICTING_COLUMN_NAMES) - set(overwritten_cols)
    row = df.first()
    return len(set(df.columns)) == len(df.columns) and all(
        row[name] == f"my {name}" for name in preserved_cols
    )


def run_sql(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.execute(sql).fetchall()


def held_out_recall_by_class(
    predictions: DataFrame, folder: str, label_col: str
) -> tuple[float, float]:
    """Return the recall for labels 0 and 1 on the held-out documents."""
    true_labels = dict(run_sql(folder, f"SELECT doc_id, {label_col} FROM labels"))
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions.filter("held_out").collect()
        if row.doc_id in true_labels
    ]
    return tuple(
        pairs.count((label, label)) / sum(actual == label for actual, _ in pairs)
        for label in (0, 1)
    )
