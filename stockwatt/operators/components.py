"""Connected components of a graph of any size and diameter.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014). Iterations grow logarithmically with the longest path, and the edge count never grows.
A node's neighbours are only ever aggregated to their minimum, never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatt.operators.joins import join_large_lookup
from stockwatt.sources.store import Store, Table

EDGES = Table("edges")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type. Nodes that are their own root are omitted.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    # Writing tables truncates the lineage and, unlike checkpoints, gives joins accurate size stats.
    temp_store = Store(edges.sparkSession)
    current_edges = temp_store.replace(EDGES, _drop_self_loops(directed_edges))
    while not _has_converged(current_edges):
        large_star_edges = temp_store.replace(EDGES, _run_large_star(current_edges))
        current_edges = temp_store.replace(EDGES, _run_small_star(large_star_edges))
    return current_edges


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _run_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour (large-star)."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_large_lookup(edges, min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to their minimum (small-star)."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_large_lookup(edges, _find_min_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = edges.unpivot([], ["node", "root"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.bool_or(F.col("role") == "node").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter(F.col("points") & (F.col("links") > 1)).isEmpty()
