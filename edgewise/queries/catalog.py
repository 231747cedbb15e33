"""Registry of named queries, for tools that list them or look one up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgewise.queries import (
    accounts,
    edge_files,
    estimates,
    learning,
    loads,
    paths,
    ranking,
    snapshots,
    streams,
    structure,
    triangles,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    accounts,
    paths,
    triangles,
    structure,
    ranking,
    snapshots,
    edge_files,
    loads,
    upkeep,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
