"""Connected components using hooking, pointer jumping and edge alteration (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.llm.scratch import ScratchDirectory


def connected_components(pairs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root `doc_id` to its `component_id`, the smallest id in its component.

    `pairs` is an undirected edge list with two id columns. Each iteration only aggregates minima and joins
    them back, so no task collects a node's adjacency list. Path lengths halve on every iteration.
    """
    edges = scratch.save(_normalize_edges(pairs))
    while True:
        # Materialize first: Spark can't split a skewed join partition that comes directly from an aggregate.
        parents = scratch.save(_find_parents(edges))
        if parents.filter("degree > 1").isEmpty():
            return edges.toDF("doc_id", "component_id")
        edges = scratch.save(_normalize_edges(_shortcut_edges(edges, parents)))


def merge_components(
    components: DataFrame, edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Update `components` by merging those connected by `edges` between component ids."""
    merged = connected_components(edges, scratch)
    joined = components.join(
        merged.toDF("component_id", "merged"), "component_id", "left"
    )
    return merged.union(joined.select("doc_id", F.coalesce("merged", "component_id")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    return edges.select(*endpoints).filter("high != low").distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the `parent` (smallest neighbour) and `degree` of each node that has a smaller neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg(F.min("low").alias("parent"), F.count("*").alias("degree"))
        .filter("parent < node")
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and replace the endpoints of other edges with their parents."""
    for endpoint in "high", "low":
        edges = edges.join(
            parents.selectExpr(f"node AS {endpoint}", f"parent AS {endpoint}_parent"),
            endpoint,
            "left",
        )
    return edges.selectExpr(
        "IF(low = high_parent, high, high_parent) AS one",
        "coalesce(low_parent, low) AS other",
    )
