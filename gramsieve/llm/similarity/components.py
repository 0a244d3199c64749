"""Connected components via hooking and pointer jumping, implemented as joins and aggregations over an edge list."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gramsieve.plans.staging import stage_table


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for edges ``a, b``, where ``root`` is the smallest node in the node's component.

    Root nodes themselves are omitted. A node's parent is its smallest neighbour. Each iteration replaces both
    endpoints of an edge with their parents, except that a node's edge to its parent is redirected to its grandparent,
    which halves path lengths. Adjacency lists are never collected: parents are computed with a min aggregation, and
    both sides of each join are materialized, which lets Spark split the skewed partitions of high-degree nodes.
    """
    edges, n_changed = _materialize_distinct_edges(
        input_edges, F.col("a"), F.col("b"), F.lit(True)
    )
    while n_changed:
        parents = stage_table(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("lower", "lower_parent"), "lower", "left"
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        edges, n_changed = _materialize_distinct_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("lower_parent", "lower"),
            ~is_parent_edge | F.col("lower_parent").isNotNull(),
        )
    return edges.withColumnRenamed("lower", "root")


def _materialize_distinct_edges(
    df: DataFrame, src: Column, dst: Column, is_changed: Column
) -> tuple[DataFrame, int]:
    """Materialize distinct ``node, lower`` edges, dropping self-loops. Return the edges and how many changed."""
    observation = Observation()
    edges = (
        df.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower"))
        .agg(F.max(is_changed).alias("moved"))
        .observe(observation, F.count_if("moved").alias("n_moved"))
    )
    return stage_table(edges, "edges").drop("moved"), observation.get["n_moved"]
