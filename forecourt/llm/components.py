"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from forecourt.llm.selection import Materializer, materialize_lookup


def connected_components(links_df: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``node, root`` for every non-root node, given a materialized edge list with columns ``a, b``.

    ``root`` is the smallest node in the component. Each step aggregates the minimum neighbour and propagates
    it with a join that Spark can split on skew, so a node's neighbours are never collected in a single task.
    ``keep`` materializes the edges after each pair of steps to truncate the lineage.
    """
    edges_df = links_df.where("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while not _is_star_forest(edges_df):
        edges_df = keep(_small_star(_large_star(edges_df, keep), keep))
    return edges_df


def _large_star(edges_df: DataFrame, keep: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = materialize_lookup(
        edges_df.groupBy(col("node").alias("root")).agg(F.min("root").alias("lowest")),
        keep,
    )
    return edges_df.join(min_neighbour_df, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame, keep: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = materialize_lookup(
        edges_df.groupBy("node").agg(F.min("root").alias("lowest")), keep
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges_df.join(min_neighbour_df, "node")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    return (
        endpoints_df.groupBy("id")
        .agg(expr("max(as_node) = 1 AND count(*) > 1").alias("inner"))
        .where("inner")
        .isEmpty()
    )
