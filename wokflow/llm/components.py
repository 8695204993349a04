"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from wokflow.operators.joins import lookup_join
from wokflow.session import materialize_parquet


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("lowest").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's minimum parent, if there is one."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (end, parents, has_child)"
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for a two-column undirected edge list, where `root` is the smallest reachable node.

    Root nodes have no row of their own. The iteration count is logarithmic in the length of the longest path.
    Skew from high-degree nodes is handled by partial aggregation and splittable joins.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = materialize_parquet(edges.filter(col("node") != col("parent")).distinct())
    while not _has_converged(edges):
        edges = materialize_parquet(_large_star(_small_star(edges)))
    return edges.withColumnRenamed("parent", "root")
