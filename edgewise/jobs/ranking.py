"""PageRank jobs that can be inspected, stopped and resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewise.operators.edges import chain_graph
from edgewise.operators.pagerank import (
    DAMPING,
    pagerank,
    rank_graph,
    require_iterations,
)
from edgewise.operators.scores import rank_checksum
from edgewise.sources.attempts import (
    NumberedFolders,
    compute_fingerprints,
    mark_complete,
    require_matching_origin,
)

CHECKSUM_PAGES = 100


def rank_chains(spark: SparkSession, k: int, iterations: int = 10) -> DataFrame:
    """Rank k chains of k pages, print the total rank of the lowest ids as a checksum, and return (id, rank)."""
    vertices, edges = chain_graph(spark, k)
    ranks = pagerank(edges, iterations, vertices)
    print(
        f"rank total of the {CHECKSUM_PAGES} lowest page ids: {rank_checksum(ranks, CHECKSUM_PAGES).first().total}"
    )
    return ranks


def rank_with_history(
    edges: DataFrame,
    folder: str,
    iterations: int,
    vertices: DataFrame | None = None,
    initial: DataFrame | None = None,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank, save each iteration to ``<folder>/<iteration>``, and return them all as (iteration, id, rank).

    A rerun on the same folder resumes after the last completed iteration and ignores partial output.
    Fails if the folder was created with a different graph, damping factor or initial ranks.
    """
    require_iterations(iterations, at_least=1)
    spark = edges.sparkSession
    lineage = {"damping": damping} | compute_fingerprints(
        edges=edges.select("src", "dst"),
        vertices=None if vertices is None else vertices.select("id"),
        initial=None if initial is None else initial.select("id", "rank"),
    )
    history = NumberedFolders(spark, folder, noted=True)
    for path in history.finished().values():
        require_matching_origin(spark, path, lineage)
    iteration_paths = history.unbroken_run(1, iterations)
    if len(iteration_paths) < iterations:
        with rank_graph(edges, vertices, damping) as graph:
            state = graph.start(
                spark.read.parquet(iteration_paths[-1]) if iteration_paths else initial
            )
            for iteration in range(len(iteration_paths) + 1, iterations + 1):
                state = graph.advance(state)
                iteration_paths.append(history.next_attempt(iteration))
                state.ranks.select(
                    lit(iteration).alias("iteration"), "id", "rank"
                ).write.parquet(iteration_paths[-1])
                mark_complete(spark, iteration_paths[-1], lineage)
    id_type = edges.schema["src"].dataType.simpleString()
    return spark.read.schema(f"iteration int, id {id_type}, rank double").parquet(
        *iteration_paths
    )
