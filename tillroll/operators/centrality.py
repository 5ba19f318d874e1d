"""Centrality measures on the item co-occurrence graph, weighted by the number of shared baskets."""

import contextlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillroll.cluster.scratch import stage, stage_all
from tillroll.functions.nulls import all_not_null
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import lookup, repeated_lookup, repartition_for_fanout
from tillroll.operators.ordered import running_totals
from tillroll.operators.pairs import group_equivalent_items
from tillroll.operators.ranking import top_k_per_group

_ITEMS_PER_BLOCK = 1024


@dataclass(frozen=True)
class BasketGraph:
    """The co-occurrence graph as two staged DataFrames, together about the size of the baskets.

    ``links`` holds the edges from small baskets, as ``item``, ``other`` and ``weight``. Large ones
    are never expanded into edges: ``members`` holds their ``basket``, ``item`` and ``size``.
    """

    links: DataFrame
    members: DataFrame


def build_basket_graph(baskets: DataFrame) -> BasketGraph:
    """Build the graph of the integer items from :func:`tillroll.operators.pairs.build_baskets`."""
    items = baskets.withColumn("item", explode("items"))
    edges = (
        items.filter(isnull("size"))
        .select("item", explode(array_remove("items", col("item"))).alias("other"))
        .groupBy("item", "other")
        .agg(count("*").alias("weight"))
    )
    large_members = items.filter(all_not_null("size")).select("basket", "item")
    sizes = (
        large_members.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return BasketGraph(*stage_all(edges, lookup(large_members, sizes, "basket")))


def neighbor_counts(graph: BasketGraph) -> DataFrame:
    """Compute ``n_neighbors``, the number of other items that share a basket with each ``item``.

    Large baskets are unioned once per equivalence class (items in the same large baskets). The
    largest is counted by its size alone. The others are bitmaps of 64-bit words over dense item
    indices, and add only the bits not set in the largest. An edge is counted unless one of those
    baskets already covers it.
    """
    item_classes = group_equivalent_items(graph.members)
    items = stage(
        running_totals(item_classes, ["kind", "item"], {"items": lit(1)}).select(
            "item",
            "kind",
            shiftright("running_items", 6).alias("word"),
            expr("shiftleft(1L, int(running_items & 63)) AS bits"),
        )
    )
    members = stage(lookup(graph.members, items, "item"))
    class_baskets = members.filter(col("item") == col("kind")).select(
        "kind", "basket", "size"
    )
    order_by = [desc("size"), "basket"]
    largest, bitmaps = stage_all(
        top_k_per_group(class_baskets, ["kind"], 1, order_by).withColumnRenamed(
            "basket", "largest"
        ),
        _merge_bitmaps(members, "basket", "size"),
    )
    counted_bits = bitmaps.selectExpr("basket AS largest", "word", "bits AS counted")

    # Hash each basket's bitmap words into blocks, so that no single task merges a large basket.
    n_blocks = ceil(col("size") / _ITEMS_PER_BLOCK)
    blocks = bitmaps.withColumn("block", pmod(xxhash64("word"), n_blocks)).drop("size")
    class_blocks = (
        lookup(class_baskets, largest.drop("size"), "kind")
        .filter(col("basket") != col("largest"))
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    )
    other_bitmaps = repartition_for_fanout(class_blocks, "basket", "block").join(
        blocks, ["basket", "block"]
    )
    added_bits = stage(
        _merge_bitmaps(other_bitmaps, "kind", "largest")
        .join(counted_bits, ["largest", "word"], "left")
        .selectExpr("kind", "word", "bits & ~zeroifnull(counted) AS added")
    )

    items_with_largest = lookup(items.select("item", "kind"), largest, "kind")
    neighbor_bits = items.selectExpr("item AS other", "word", "bits")
    covered_edges = (
        lookup(lookup(graph.links, items_with_largest, "item"), neighbor_bits, "other")
        .join(counted_bits, ["largest", "word"], "left")
        .join(added_bits, ["kind", "word"], "left")
        .filter("(bits & (zeroifnull(counted) | zeroifnull(added))) != 0")
    )
    added_counts = added_bits.groupBy("kind").agg(F.sum(bit_count("added")).alias("n"))
    counts = [
        items_with_largest.selectExpr("item", "size - 1 AS n"),
        lookup(items, added_counts, "kind").select("item", "n"),
        graph.links.selectExpr("item", "1 AS n"),
        covered_edges.selectExpr("item", "-1 AS n"),
    ]
    return union_by_name(counts).groupBy("item").agg(F.sum("n").alias("n_neighbors"))


def pagerank(
    graph: BasketGraph, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``item`` that has an edge.

    The edges are symmetric, so ``rate``, the score per unit of edge weight, solves a positive
    definite system. The conjugate gradient method solves it in far fewer passes than power
    iteration. It stops when no residual exceeds ``tolerance`` times the teleport term, which
    guarantees that the relative error of every score is within ``tolerance``.
    """
    basket_weights = graph.members.selectExpr("item", "basket", "size - 1 AS weight")
    items = stage(
        union_by_name([graph.links, basket_weights])
        .groupBy("item")
        .agg(F.sum("weight").alias("weight"), count("basket").alias("n_baskets"))
    )
    n_items, total_weight = items.agg(count("*"), F.sum("weight")).first()
    if n_items == 0:
        return items.select("item", lit(0.0).alias("score"))

    weight = col("weight")
    rate = col("rate")
    residual = col("residual")
    direction = col("direction")
    matvec = weight * direction - damping * col("inflow")
    inner_products = [
        F.sum(direction * matvec),
        F.sum(residual * residual / weight),
        F.sum(residual * matvec / weight),
        F.sum(matvec * matvec / weight),
    ]
    teleport = (1 - damping) / n_items
    max_residual = tolerance * teleport

    state = (
        items.withColumn("rate", lit(1 / total_weight))
        .withColumn("residual", teleport - (1 - damping) * weight * rate)
        .withColumn("direction", residual / weight)
    )
    with _inflow_operator(graph) as with_inflow:
        for _ in range(
            _max_iterations(damping, max_residual / math.sqrt(total_weight))
        ):
            state = stage(with_inflow(state))
            curvature, error, cross_term, matvec_norm_sq = state.agg(
                *inner_products
            ).first()
            alpha = error / curvature if error else 0.0
            next_error = error - 2 * alpha * cross_term + alpha * alpha * matvec_norm_sq
            state = state.withColumns(
                {
                    "rate": rate + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
            maybe_converged = next_error <= n_items * max_residual**2
            if (
                maybe_converged
                and state.filter(F.abs(residual) > max_residual).isEmpty()
            ):
                return state.select("item", (rate * weight).alias("score"))
            beta = next_error / error
            state = state.withColumn("direction", residual / weight + beta * direction)
    raise RuntimeError(f"a tolerance of {tolerance} is beyond floating-point precision")


def _max_iterations(damping: float, target_residual: float) -> int:
    """Return twice the conjugate gradient iteration bound for a target weighted residual."""
    sqrt_condition = math.sqrt((1 + damping) / (1 - damping))
    return math.ceil(sqrt_condition * math.log(4 * sqrt_condition / target_residual))


@contextlib.contextmanager
def _inflow_operator(graph: BasketGraph) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that adds ``inflow``, the weighted sum of the neighbours' ``direction``.

    Each member of a large basket receives the basket's total minus its own contribution. The graph
    stays partitioned and cached between calls.
    """

    def with_inflow(items: DataFrame) -> DataFrame:
        directions = items.select("item", "direction")
        edge_directions = join_edges(directions.toDF("other", "direction"))
        basket_flows = (
            join_on_item(directions)
            .groupBy("basket")
            .agg(F.sum("direction").alias("flow"))
        )
        flows = (
            union_by_name(
                [
                    edge_directions.selectExpr("item", "weight * direction AS flow"),
                    join_on_basket(basket_flows),
                ]
            )
            .groupBy("item")
            .agg(F.sum("flow").alias("flow"))
        )
        inflow = col("flow") - col("n_baskets") * col("direction")
        return (
            items.hint("merge")
            .join(flows, "item")
            .withColumn("inflow", inflow)
            .drop("flow")
        )

    with (
        repeated_lookup(graph.links, "other") as join_edges,
        repeated_lookup(graph.members.select("item", "basket"), "item") as join_on_item,
        repeated_lookup(
            graph.members.select("item", "basket"), "basket"
        ) as join_on_basket,
    ):
        yield with_inflow


def _merge_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))
