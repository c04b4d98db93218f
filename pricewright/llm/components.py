"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.frames import null_safe_join
from pricewright.workspace import Scratch


def find_component_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` holds edges between `node` and `other`. A chain converges in a logarithmic number of
    passes and a star in one. Neighbours are only aggregated or joined, never collected into a list,
    so nodes may have arbitrarily high degree.
    """
    endpoint_cols = ("node", "other")
    directed_edges = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    edges = scratch.store(directed_edges.filter(F.col("node") != F.col("other")))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def replace_with_roots(df: DataFrame, roots_df: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in `column` with their roots."""
    joined_df = null_safe_join(
        df, roots_df.withColumnRenamed("node", column), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("root"))
    return replace_with_roots(edges, min_neighbours, "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    new_edges = null_safe_join(edges, min_neighbours, ["node"]).select(
        F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")
    )
    return new_edges.filter(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return not degrees.filter("side = 0 AND degree > 1").count()
