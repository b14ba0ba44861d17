"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes needs about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.joins import with_group_aggregates
from closebell.workspace import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, identified by the component's smallest node.

    ``edges`` has two columns, the endpoints of an undirected edge. Self-loops and edges with a null endpoint
    are ignored.
    """
    src, dst = (F.col(name) for name in edges.columns)
    directed_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    directed_edges = materialize_as_table(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_as_table(_small_star(_large_star(directed_edges)))
    members = directed_edges.select("node", F.col("to").alias("component"))
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("to").alias("node"), F.col("node").alias("to"))
    return edges.select(F.inline(F.array(F.struct("node", "to"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "to", smallest=F.min("to")
    )
    larger_neighbours = neighbours.filter(F.col("to") > F.col("node"))
    return larger_neighbours.select(
        F.col("to").alias("node"), F.least("node", "smallest").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["node"], "to", smallest=F.min("to"))
    new_src = F.when(F.col("to") == F.col("smallest"), F.col("node")).otherwise(
        F.col("to")
    )
    return neighbours.select(
        new_src.alias("node"), F.col("smallest").alias("to")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("n"), F.min("to").alias("smallest"))
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()
