"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.skew import LookupTable, join_skewed
from wordtide.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another. `edges` must have two columns.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. The
    graph shrinks by a constant factor on average, so even a chain takes O(log n) iterations, and no
    task has to hold a whole component. Each component is labelled with one of its nodes, chosen
    arbitrarily.
    """
    edges, num_edges = _simplify_edges(edges.toDF("node", "other"))
    parent_tables: list[DataFrame] = []
    while num_edges:
        parents = LookupTable(_choose_parents(edges, seed=len(parent_tables)), ["node"])
        parent_tables.append(parents.table)
        for _ in range(2):
            # Replace one endpoint with its parent, then swap so the next pass handles the other.
            edges = parents.join(edges).select("other", "parent").toDF("node", "other")
        edges, num_edges = _simplify_edges(edges)

    components = (parent_tables.pop() if parent_tables else edges).toDF(
        "node", "component"
    )
    for parents in reversed(parent_tables):
        joined = join_skewed(
            parents, components.toDF("parent", "component"), ["parent"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, and return the materialized edges and their count."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    distinct_edges = (
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    materialized, metrics = materialize_with_metrics(distinct_edges, size=F.count("*"))
    return materialized, metrics["size"]


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("parent"),
        )
        for endpoint in ("node", "other")
    )
    return (
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.least(*candidates).alias("low"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("low")["parent"].alias("parent"))
    )
