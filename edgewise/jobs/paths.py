"""Two-hop walks and paths from raw edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.edges import cap_ids
from edgewise.operators.paths import two_hop_cardinality, two_hop_paths
from edgewise.plans.frames import collect_summary
from edgewise.sources import attempts, files, readers, writers
from edgewise.sources.quarantine import QUARANTINE, BadLinePolicy

# First field of the output line written by ``count_walks``.
WALK_COUNT_LABEL = "path2 count:"


def read_capped_edges(
    spark: SparkSession,
    source: str,
    max_id: int | None,
    bad_lines: BadLinePolicy = QUARANTINE,
    inclusive: bool = True,
) -> DataFrame:
    """Read and materialize edges, optionally filtered by ``max_id``. If set, lines with non-numeric ids are invalid."""
    edges = readers.read_edges(
        spark, source, bad_lines, numeric=max_id is not None, stored=True
    )
    return cap_ids(edges, max_id, inclusive)


def build_path_lineage(edges: DataFrame, max_id: int | None) -> dict:
    """Build the lineage metadata that ties stored two-hop paths to their input edges."""
    return {"max_id": max_id} | attempts.compute_fingerprints(edges=edges)


def count_walks(
    spark: SparkSession, source: str, output: str, bad_lines: BadLinePolicy = QUARANTINE
) -> DataFrame:
    """Write the two-hop walk count as one line to the new folder ``output`` and return (edges, walks).

    Requires a single aggregation and gives an upper bound on the output size of ``list_paths``.
    """
    files.require_absent(spark, output)
    totals, _ = collect_summary(
        two_hop_cardinality(readers.read_edges(spark, source, bad_lines))
    )
    writers.write_delimited(
        totals.selectExpr(f"'{WALK_COUNT_LABEL}' AS label", "walks"), output
    )
    return totals


def list_paths(
    spark: SparkSession,
    source: str,
    output: str,
    max_id: int | None = None,
    strategy: str = "auto",
    bad_lines: BadLinePolicy = QUARANTINE,
) -> DataFrame:
    """Write all two-hop paths among ids up to ``max_id`` to the new folder ``output`` and return them."""
    files.require_absent(spark, output)
    edges = read_capped_edges(spark, source, max_id, bad_lines)
    writers.write_paths(two_hop_paths(edges, strategy=strategy), output)
    attempts.mark_complete(spark, output, build_path_lineage(edges, max_id))
    return readers.read_paths(spark, output)
