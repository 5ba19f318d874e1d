"""Graph algorithms as iterative joins. Steps are staged, so executor loss recomputes only one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    nullif,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.joins import lookup


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), which never
    increase the edge count and flatten a chain in a logarithmic number of iterations.
    """
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    oriented_edges = oriented_edges.filter(col("high") != col("low"))
    while True:
        oriented_edges = stage(_small_star(stage(_large_star(oriented_edges))))
        if _is_star_forest(oriented_edges):
            break
    roots = oriented_edges.select(col("low").alias("high"), "low").distinct()
    return oriented_edges.unionByName(roots).toDF("node", "component")


def ancestors(parents: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each ``node``, itself included, and the minimum ``steps`` to it.

    ``parents`` has one row per ``node``, with a ``parent`` that is null or a node. Cycles are
    allowed. Each iteration doubles the maximum known path length.
    """
    initial_paths = expr("stack(2, node, 0L, parent, 1L) AS (ancestor, steps)")
    paths = stage(
        parents.select("node", initial_paths).filter(all_not_null("ancestor"))
    )
    depth = 1
    while not (frontier := paths.filter(col("steps") == depth)).isEmpty():
        extensions = paths.select(
            col("node").alias("via"), "ancestor", (col("steps") + depth).alias("steps")
        )
        new_paths = lookup(
            frontier.select("node", col("ancestor").alias("via")), extensions, "via"
        )
        paths = stage(
            paths.unionByName(new_paths.drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return paths


def _lowest_neighbors(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy(col("high").alias("node")).agg(F.min("low")).toDF(key, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    with_lowest = lookup(edges, _lowest_neighbors(edges, "low"), "low", "left")
    return with_lowest.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    with_lowest = lookup(edges, _lowest_neighbors(edges, "high"), "high")
    high = coalesce(nullif("low", "lowest"), "high")
    return with_lowest.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        expr("stack(2, high, true, low, false) AS (node, is_high)")
    )
    violates_star = bool_or("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
