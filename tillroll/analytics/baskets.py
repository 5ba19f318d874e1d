"""Market basket analysis.

A basket is the set of catalog tracks, or artists, on the lines that share an invoice id. A matching
invoice record is not required, and prices, quantities and duplicate lines have no effect. Baskets
are never truncated or dropped because of their size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    when,
)

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.centrality import build_basket_graph, neighbor_counts, pagerank
from tillroll.operators.combine import union_by_name
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import HotKeys, lookup
from tillroll.operators.pairs import (
    PairThreshold,
    frequent_pairs,
    build_baskets,
    group_equivalent_items,
    filter_basket_items,
)
from tillroll.plans.catalog import track_artists
from tillroll.plans.sales import sum_columns
from tillroll.sources.store import Source, Store


def track_pair_affinity(
    spark: SparkSession, source: Source, min_support_count: int = 3
) -> DataFrame:
    """Compute lift and two-way confidence for track pairs in at least ``min_support_count`` baskets."""
    baskets = _build_track_baskets(Store.of(spark, source))
    # Each small basket is a single row, so only large baskets need a distinct count of their ids.
    n_large_baskets = count_distinct(when(all_not_null("size"), col("basket")))
    n_baskets = baskets.agg(count_if(isnull("size")) + n_large_baskets).scalar()
    support_count = col("n_together")
    return frequent_pairs(baskets, PairThreshold(min_support_count)).select(
        col("item_a").alias("track_a"),
        col("item_b").alias("track_b"),
        support_count,
        (support_count / col("n_a")).alias("confidence_a_to_b"),
        (support_count / col("n_b")).alias("confidence_b_to_a"),
        (support_count / col("n_a") * n_baskets / col("n_b")).alias("lift"),
    )


def track_bundle_groups(
    spark: SparkSession,
    source: Source,
    min_support_count: int = 2,
    min_jaccard: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Group tracks that are frequently bought together into candidate bundles.

    Two tracks share an edge if they co-occur in at least ``min_support_count`` baskets with a
    Jaccard similarity of at least ``min_jaccard``. Each group is a connected component, identified
    by its smallest track id. Tracks that appear in exactly the same baskets, such as a box set, are
    collapsed into one node to avoid generating all of their pairs for large baskets.
    """
    baskets = _build_track_baskets(Store.of(spark, source))
    tracks = group_equivalent_items(
        baskets.select("basket", explode("items").alias("item"))
    )
    tracks = stage(tracks.filter(col("n_baskets") >= min_support_count))
    representatives = tracks.filter(col("item") == col("kind"))
    threshold = PairThreshold(min_support_count, min_jaccard)
    # Exploding small baskets costs more than the few pairs it saves, so filter their pairs later.
    large_baskets = filter_basket_items(
        baskets.filter(all_not_null("size")), representatives
    )
    edges = stage(
        frequent_pairs(
            union_by_name([baskets.filter(isnull("size")), large_baskets]), threshold
        )
    )
    hot_keys = HotKeys(edges, "item_a", "item_b")
    for join_key in ("item_a", "item_b"):
        edges = lookup(
            edges,
            representatives.select(col("item").alias(join_key)),
            join_key,
            "left_semi",
            hot_keys,
        )
    edges = stage(edges)

    directed_edges = edges.select(
        expr("stack(2, item_a, item_b, item_b, item_a) AS (kind, item)")
    )
    neighbor_sizes = lookup(
        directed_edges,
        representatives.selectExpr("item", "kind_size AS n_links"),
        "item",
    )
    components = connected_components(edges, "item_a", "item_b").toDF(
        "kind", "group_id"
    )
    connected_nodes = stage(
        union_by_name(
            [
                representatives.withColumn("n_links", col("kind_size") - 1),
                neighbor_sizes,
                components,
            ]
        )
        .groupBy("kind")
        .agg(
            coalesce(F.min("group_id"), "kind").alias("group_id"),
            *sum_columns("kind_size", "n_links")
        )
        .filter(col("n_links") > 0)
    )
    group_sizes = connected_nodes.groupBy("group_id").agg(
        F.sum("kind_size").alias("group_size")
    )
    grouped_tracks = lookup(
        tracks.select("item", "kind"),
        lookup(connected_nodes, group_sizes, "group_id"),
        "kind",
    )
    return grouped_tracks.selectExpr(
        "item AS track_id", "group_id", "group_size", "n_links"
    )


def artist_copurchase_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each artist's PageRank in the co-purchase graph, accurate to within 0.1%.

    Edges are weighted by the number of baskets that contain both artists. Artists with no edges
    are excluded.
    """
    store = Store.of(spark, source)
    artists = track_artists(store).withColumnRenamed("artist_id", "item")
    graph = build_basket_graph(_build_baskets(store, artists))
    degrees, scores = run_concurrently(
        spark, lambda metric_fn: stage(metric_fn(graph)), [neighbor_counts, pagerank]
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "artist_id")


def _build_track_baskets(store: Store) -> DataFrame:
    return _build_baskets(
        store, store.tracks.selectExpr("track_id", "track_id AS item")
    )


def _build_baskets(store: Store, item_lookup: DataFrame) -> DataFrame:
    lines = store.invoice_lines.selectExpr("invoice_id AS basket", "track_id")
    return build_baskets(lines.filter(all_not_null("basket")), item_lookup, "track_id")
