"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing the labels and
the benchmark. All stages except the last preserve their input columns, including any extra ones. Every stage handles
empty input, nulls in any column and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from edgewise.llm.curriculum import plan_mix, build_training_order
from edgewise.llm.decontamination import drop_contaminated, find_leaks, find_passages
from edgewise.llm.jaccard_join import find_duplicate_groups, keep_one_per_group
from edgewise.llm.line_dedup import find_repeated_runs, deduplicate_lines
from edgewise.llm.queries import CURRICULUM, toxicity_lexicon
from edgewise.llm.tables import read_table
from edgewise.llm.toxicity import drop_toxic
from edgewise.plans.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the learned toxicity lexicon. Documents with null or empty text are kept."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words are dropped. Documents that had no words on input are kept.
    """
    return deduplicate_lines(docs, find_repeated_runs(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and drop duplicate rows. Documents with no words are kept."""
    return keep_one_per_group(docs, find_duplicate_groups(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing most of a benchmark item or a long passage from one. Null and empty texts are kept.

    Passages are checked because line deduplication leaves only fragments of an item quoted by several documents.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    leaks = (
        find_leaks(docs, benchmark)
        .select("doc")
        .union(find_passages(docs, benchmark).select("doc"))
    )
    return drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, in training order. Documents with no words are excluded."""
    return build_training_order(plan_mix(docs, CURRICULUM))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, mix_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return mix_stage(spark, docs, sf_dir)
