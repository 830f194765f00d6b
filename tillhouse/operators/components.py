"""Connected components by randomized contraction.

In each iteration every node takes the label of a nearby node, chosen by a reseeded hash, and nodes with
the same label are merged. The graph shrinks by a constant factor each time, so a chain of n nodes takes
about log n iterations and a star of any size takes one. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import label_join
from tillhouse.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``edges`` has two columns of node ids; direction, duplicates and self-loops are ignored. Each component
    is identified by one of its nodes, chosen deterministically.
    """
    graph = _deduplicate_edges(edges.toDF("a", "b"))
    levels = []
    while not graph.isEmpty():
        labels = _assign_local_labels(graph, seed=len(levels))
        levels.append(labels)
        graph = _contract(graph, labels)
    if not levels:
        return graph.toDF("node", "component")

    components = levels.pop()
    for labels in reversed(levels):
        components = materialize(_resolve_labels(labels, components), "components")
    return components.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, and materialize the result."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    distinct_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return materialize(distinct_edges, "graph")


def _assign_local_labels(graph: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes lower."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    adjacency = graph.union(graph.select("b", "a")).toDF("node", "neighbour")
    one_hop = adjacency.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("neighbour")
    )
    two_hop = label_join(
        one_hop, {"neighbour": one_hop.toDF("neighbour", "beyond")}, spread_by="node"
    )
    label = F.when(
        hash_node("neighbour") < hash_node("beyond"), F.col("neighbour")
    ).otherwise(F.col("beyond"))
    return materialize(two_hop.select("node", label.alias("label")), "labels")


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph by merging nodes with the same label."""
    endpoint_labels = {
        "a": labels.toDF("a", "label_a"),
        "b": labels.toDF("b", "label_b"),
    }
    labelled = label_join(
        graph.withColumn("edge", F.xxhash64("a", "b")),
        endpoint_labels,
        spread_by="edge",
    )
    return _deduplicate_edges(labelled.select("label_a", "label_b").toDF("a", "b"))


def _resolve_labels(labels: DataFrame, final_labels: DataFrame) -> DataFrame:
    """Replace each label with its final label from later iterations, if it has one."""
    joined = label_join(
        labels,
        {"label": final_labels.toDF("label", "final")},
        spread_by="node",
        how="left",
    )
    return joined.select("node", F.coalesce("final", "label").alias("label"))
