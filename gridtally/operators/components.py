"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths
contract in a logarithmic number of steps, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.joins import LookupTable
from gridtally.workspace import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``: the smallest node reachable from it.

    ``input_edges`` holds undirected edges in the columns ``node`` and ``neighbour``.
    """
    oriented = input_edges.select(
        F.greatest("node", "neighbour"), F.least("node", "neighbour")
    ).toDF("node", "neighbour")
    edges = checkpoint(oriented.filter(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("links"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("links") > 1)
    ).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("least")
    )
    return LookupTable(min_neighbours, ["node"]).attach(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours.select("neighbour", "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "neighbour")
        .distinct()
    )
