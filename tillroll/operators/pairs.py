"""Exact item co-occurrence counts that avoid expanding large baskets into pairs."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.cluster.scratch import stage, stage_all
from tillroll.functions.nulls import all_not_null
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import (
    HotKeys,
    partitioned_aggregate,
    lookup,
    repartition_for_fanout,
)
from tillroll.operators.portions import estimate_partition_count, repartition_by_keys
from tillroll.operators.ranking import top_k_per_group

# A basket of up to this many lines yields under 16 pairs per line, and is not worth filtering.
_SMALL_BASKET_LIMIT = 32
_ITEMS_PER_BLOCK = 256
# Caps each item's deferred basket list. Further baskets are expanded as usual, so no pair is lost.
_MAX_DEFERRED_BASKETS = 32
_PAIR_COLUMNS = ("item_a", "item_b", "n_a", "n_b")


@dataclass(frozen=True)
class PairThreshold:
    """Minimum co-occurrence count and Jaccard similarity for an item pair."""

    min_together: int
    min_jaccard: Fraction = Fraction(0)

    def passes(self, n_together: Column, n_a: str = "n_a", n_b: str = "n_b") -> Column:
        """Build the threshold predicate for two items with basket counts in ``n_a`` and ``n_b``."""
        n_union = col(n_a) + col(n_b) - n_together
        is_similar = (
            n_together * self.min_jaccard.denominator
            >= n_union * self.min_jaccard.numerator
        )
        return (n_together >= self.min_together) & is_similar


def build_baskets(lines: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Aggregate each ``basket``'s lines into arrays of distinct ``items``.

    ``catalog`` maps each ``key`` to an ``item``; unmatched lines are dropped. A small basket is one
    row. A large one is split into rows of bounded length, each with its line count as ``size``.
    """
    hot_keys = HotKeys(lines, "basket", key)
    n_partitions = estimate_partition_count(lines)
    sizes = partitioned_aggregate(
        lines, "basket", n_partitions, _basket_sizes, hot_keys
    )
    large_baskets = stage(sizes.filter(col("size") > _SMALL_BASKET_LIMIT))
    members = lookup(lines, catalog, key, "inner", hot_keys, n_partitions).select(
        "basket", "item"
    )
    members_with_size = lookup(
        members, large_baskets, "basket", "left", hot_keys, n_partitions
    )
    return stage(
        partitioned_aggregate(
            members_with_size, "basket", n_partitions, _basket_rows, hot_keys
        )
    )


def group_equivalent_items(members: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same baskets into equivalence classes.

    Returns each ``item`` with its ``n_baskets``, its class ``kind``, identified by the smallest
    item in the class, and the class size ``kind_size``.
    """
    checksums = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
    aggregates = [count("*").alias("n_baskets"), array(checksums).alias("sums")]
    items = stage(members.groupBy("item").agg(*aggregates))
    classes = items.groupBy("sums").agg(
        F.min("item").alias("kind"), count("*").alias("kind_size")
    )
    return lookup(items, classes, "sums").drop("sums")


def filter_basket_items(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the given ``item`` values in the output of :func:`build_baskets`."""
    members = baskets.withColumn("row", array_min("items")).withColumn(
        "item", explode("items")
    )
    return stage(
        lookup(members, items.select("item"), "item", "left_semi")
        .groupBy("basket", "size", "row")
        .agg(collect_list("item").alias("items"))
        .drop("row")
    )


def frequent_pairs(baskets: DataFrame, threshold: PairThreshold) -> DataFrame:
    """Find all item pairs in the output of :func:`build_baskets` that meet the threshold.

    Returns ``item_a`` < ``item_b``, ``n_together``, and their basket counts ``n_a`` and ``n_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If an item needs ``k`` shared
    baskets to qualify, its ``k - 1`` largest are deferred. The smallest basket that a qualifying
    pair shares is never deferred, so it still generates the pair as a candidate. Candidates are
    then checked against the deferred baskets. The cost of a very large basket is therefore roughly
    linear in its size instead of quadratic.
    """
    members = baskets.select("basket", "size", explode("items").alias("item"))
    counts = [count("*").alias("n"), count("size").alias("n_large")]
    support, large_members = stage_all(
        members.groupBy("item").agg(*counts), members.filter(all_not_null("size"))
    )
    deferred = stage(_select_deferred_baskets(large_members, support, threshold))
    small_baskets = baskets.filter(isnull("size")).select("items")
    n_partitions = estimate_partition_count(baskets, growth=2)
    pairs = _count_cooccurrences(
        small_baskets,
        _tiles(large_members.join(deferred, deferred.columns, "left_anti")),
        n_partitions,
    )

    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    items = support.join(deferred_by_item, "item", "left").withColumn(
        "aside", nvl("aside", array())
    )
    hot_items = HotKeys(members, "item")
    for side in "ab":
        pairs = pairs.withColumnRenamed(f"item_{side}", "item")
        pairs = lookup(pairs, items, "item", "inner", hot_items, n_partitions)
        # Only large baskets can raise the count, so one item's upper bound prunes most pairs.
        pairs = pairs.withColumn("most", least(col("n_met") + col("n_large"), "n"))
        pairs = pairs.filter(threshold.passes(col("most"), n_a="n", n_b="most")).drop(
            "most"
        )
        pairs = pairs.withColumnsRenamed(
            {name: f"{name}_{side}" for name in items.columns}
        )
    unchecked_baskets = when(
        least("n_large_a", "n_large_b") > 0, array_union("aside_a", "aside_b")
    )
    pairs = pairs.select(
        *_PAIR_COLUMNS, "n_met", unchecked_baskets.otherwise(array()).alias("unseen")
    )
    candidates = stage(
        pairs.filter(threshold.passes(col("n_met") + array_size("unseen")))
    )
    return _add_deferred_counts(candidates, large_members).filter(
        threshold.passes(col("n_together"))
    )


def _basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("basket").agg(count("*").alias("size"))


def _basket_rows(members: DataFrame) -> DataFrame:
    return (
        members.groupBy(
            "basket", "size", _block_id(ceil(col("size") / _ITEMS_PER_BLOCK))
        )
        .agg(collect_set("item").alias("items"))
        .select("basket", "size", "items")
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("item"), n_blocks)


def _select_deferred_baskets(
    large_members: DataFrame, support: DataFrame, threshold: PairThreshold
) -> DataFrame:
    """Select each item's largest baskets, stopping before they alone could meet the threshold."""
    order_by = [desc("size"), "basket"]
    largest = top_k_per_group(
        large_members, ["item"], _MAX_DEFERRED_BASKETS, order_by, rank_as="place"
    )
    below_threshold = ~threshold.passes(col("place"), n_a="n", n_b="place")
    return (
        largest.join(support, "item").filter(below_threshold).select("basket", "item")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Split baskets into blocks, and return one row per block and one per pair of blocks."""
    block_counts = members.groupBy("basket").agg(
        ceil(count("*") / _ITEMS_PER_BLOCK).alias("n")
    )
    own_block = _block_id(col("n"))
    other_block = col("other_block")
    other_items = collect_list(when(own_block > other_block, col("item")))
    replicated = (
        lookup(members, block_counts, "basket")
        .withColumn("other_block", explode(sequence(lit(0), col("n") - 1)))
        .withColumns(
            {
                "low": least(own_block, other_block),
                "high": greatest(own_block, other_block),
            }
        )
    )
    tile_key = ("basket", "low", "high")
    return (
        repartition_for_fanout(replicated, *tile_key)
        .groupBy(*tile_key)
        .agg(
            collect_list(when(own_block <= other_block, col("item"))).alias("items"),
            when(col("low") < col("high"), other_items).alias("others"),
        )
    )


def _count_cooccurrences(
    small_baskets: DataFrame, tiles: DataFrame, n_partitions: int | None
) -> DataFrame:
    """Count each pair's co-occurrences (``n_met``) in small baskets and the tiles of large ones."""
    pair_key = ["item_a", "item_b"]

    def sum_counts(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(pair_key).agg(F.sum("n_met").alias("n_met"))

    basket_pairs = _explode_pairs(small_baskets.withColumn("others", lit(None)))
    # Tiles can repeat the same pairs any number of times, so pre-aggregate before the shuffle.
    tile_pairs = (
        sum_counts(_explode_pairs(tiles)) if n_partitions else _explode_pairs(tiles)
    )
    pairs = union_by_name([basket_pairs, tile_pairs])
    return partitioned_aggregate(
        pairs, pair_key, n_partitions, sum_counts, HotKeys(basket_pairs, pair_key)
    )


def _explode_pairs(tiles: DataFrame) -> DataFrame:
    """Explode into pairs of ``items`` and ``others``, or within ``items`` if ``others`` is null."""
    return (
        tiles.withColumn("x", explode("items"))
        .withColumn("y", explode(coalesce("others", "items")))
        .filter(isnotnull("others") | (col("x") < col("y")))
        .selectExpr("least(x, y) AS item_a", "greatest(x, y) AS item_b", "1L AS n_met")
    )


def _add_deferred_counts(candidates: DataFrame, large_members: DataFrame) -> DataFrame:
    """Compute ``n_together`` as ``n_met`` plus the deferred baskets that contain both items."""
    shared = candidates.select(
        *_PAIR_COLUMNS, explode("unseen").alias("basket"), lit(1).alias("n_met")
    )
    hot_keys = HotKeys(shared, ["basket", "item_a"], ["basket", "item_b"])
    n_partitions = estimate_partition_count(
        union_by_name([candidates, large_members]), growth=2
    )
    for item_col in ("item_a", "item_b"):
        members = large_members.select("basket", col("item").alias(item_col))
        shared = lookup(
            shared, members, ["basket", item_col], "left_semi", hot_keys, n_partitions
        )
    # There are no hot keys here: each pair has one row, plus at most one per deferred basket.
    counts = repartition_by_keys(
        union_by_name([candidates, shared]), n_partitions, "item_a", "item_b"
    )
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("n_met").alias("n_together"))
