"""Connected components of a similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to `component`, the smallest node it can reach. Root nodes are omitted.

    `links` is an edge list with endpoints `a` and `b`. Each iteration points every node at its
    smallest neighbour and contracts the resulting trees to their roots; the edges between trees
    form the next, smaller graph. The node count halves at least every two iterations, and no step
    collects a component in a single task: minima are aggregated map-side, and the joins read
    checkpoints on both sides, which lets Spark split the skewed partition of a high-degree node.
    """
    edges = _canonicalize_edges(links)
    components = None
    while edges.count():
        roots = _compress_paths(edges.groupBy("a").min("b").toDF("node", "component"))
        edges = _canonicalize_edges(relabel(relabel(edges, "a", roots), "b", roots))
        components = (
            roots if components is None else merge_components(components, roots)
        )
    return edges.toDF("node", "component") if components is None else components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component id, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = df.join(labels, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def merge_components(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Compose a graph's component mapping (`inner`) with that of its contraction (`outer`)."""
    return settle(relabel(inner, "component", outer).union(outer))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return settle(edges.filter("a <> b").select(*endpoints).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root, using pointer jumping."""
    parents = settle(parents)
    while True:
        updated = settle(
            relabel(parents.selectExpr("*", "component AS was"), "component", parents)
        )
        parents = updated.drop("was")
        if not updated.filter("component <> was").count():
            return parents
