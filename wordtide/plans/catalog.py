"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import (
    blocklists,
    counts,
    estimates,
    offsets,
    outputs,
    text,
    topics,
    totals,
    upkeep,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    text,
    counts,
    totals,
    blocklists,
    outputs,
    topics,
    offsets,
    upkeep,
    estimates,
    usage,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the query `name`, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
