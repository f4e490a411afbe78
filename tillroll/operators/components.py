"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.session import stage, unstage


def connected_components(
    input_edges_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return ``node`` and ``root`` for every connected non-root node. A root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic in path length. Each step is a min aggregation and
    a many-to-one join: no task holds all neighbours of a high-degree node, and the edge count never grows.
    """
    edges_df = input_edges_df.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    edges_df = stage(_deduplicate_edges(edges_df))
    while not _has_converged(edges_df):
        # Staging gives accurate size statistics. A checkpoint keeps the size estimate, which every join would square.
        previous_df = edges_df
        edges_df = stage(_deduplicate_edges(_small_star(_large_star(edges_df))))
        unstage(previous_df)
    return edges_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("node <> root").distinct()


def _get_min_roots(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    joined_df = join_lookup(edges_df, _get_min_roots(edges_df, "root"), ["root"])
    return joined_df.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined_df = join_lookup(edges_df, _get_min_roots(edges_df, "node"), ["node"])
    return joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    status_df = endpoints_df.groupBy("member").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return status_df.filter("unsettled").isEmpty()
