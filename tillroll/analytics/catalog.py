"""Track- and album-level catalog analytics. Null line amounts are treated as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import cents_to_money, percent, revenue_column, summed
from tillroll.functions.nulls import all_not_null
from tillroll.functions.text import normalize_name
from tillroll.operators.classify import ABC_BOUNDS, abc_class
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import running_totals, value_runs
from tillroll.operators.portions import repartition_by_keys
from tillroll.plans.catalog import with_artist
from tillroll.plans.sales import line_totals, sold_tracks, sum_columns
from tillroll.sources.store import Source, Store


def duplicate_track_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate tracks by artist and name, with the combined revenue of each group.

    Names are normalized for case and whitespace. Tracks without a name or an artist are excluded.
    """
    store = Store.of(spark, source)
    normalized_tracks = store.tracks.select(
        "track_id", "album_id", normalize_name("track_name").alias("name")
    )
    tracks = stage(
        with_artist(store, normalized_tracks.filter(col("name") != ""), "inner")
        .join(line_totals(store.invoice_lines, "track_id"), "track_id", "left")
        .select("track_id", "artist_id", "name", "cents")
    )
    duplicate_groups = (
        tracks.groupBy("artist_id", "name")
        .agg(
            F.min("track_id").alias("first_track_id"),
            count("*").alias("group_size"),
            cents_to_money(zeroifnull(summed("cents"))).alias("group_revenue"),
        )
        .filter(col("group_size") > 1)
    )
    return lookup(tracks, duplicate_groups, ["artist_id", "name"]).select(
        "track_id", "artist_id", "first_track_id", "group_size", "group_revenue"
    )


def track_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each track's constant-price periods from its dated invoice lines.

    Lines are ordered by invoice date, then line id. Reverting to an earlier price starts a new
    period. Tracks missing from the catalog are included.
    """
    store = Store.of(spark, source)
    lines = store.invoice_lines.filter(all_not_null("track_id", "unit_price"))
    invoice_dates = store.invoices.select("invoice_id", "invoice_date").filter(
        all_not_null("invoice_date")
    )
    dated_lines = lookup(lines, invoice_dates, "invoice_id")
    periods = value_runs(
        dated_lines, "track_id", "invoice_date", "invoice_line_id", "unit_price"
    )
    return periods.withColumnsRenamed(
        {
            "run_no": "period_no",
            "previous_value": "previous_price",
            "run_start": "first_sold",
            "run_end": "last_sold",
            "run_length": "n_lines",
        }
    )


def track_abc_classes(
    spark: SparkSession, source: Source, bounds: tuple[int, int] = ABC_BOUNDS
) -> DataFrame:
    """Compute row number, rank, dense rank, cumulative revenue share and ABC class per sold track."""
    track_revenue = (
        sold_tracks(Store.of(spark, source))
        .select("track_id", "cents")
        .fillna({"cents": 0})
    )
    measures = {"tracks": lit(1), "cents": col("cents")}
    tracks = running_totals(track_revenue, [desc("cents"), "track_id"], measures)
    revenue_ranks = running_totals(
        tracks.groupBy("cents").count(),
        [desc("cents")],
        {"levels": lit(1), "tracks": col("count")},
    ).select(
        "cents",
        (col("running_tracks") - col("count") + 1).alias("rank_with_gaps"),
        col("running_levels").alias("dense_rank"),
    )
    return lookup(tracks, revenue_ranks, "cents").select(
        "track_id",
        revenue_column(),
        col("running_tracks").alias("row_num"),
        "rank_with_gaps",
        "dense_rank",
        percent("running_cents", "total_cents").alias("cumulative_share_percent"),
        abc_class("running_cents", "total_cents", bounds).alias("class"),
    )


def album_sell_through(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each album's sell-through rate and the number of invoices containing all its tracks.

    Every album gets a row, but only albums with at least two tracks count as full-album purchases.
    Lines do not need a matching invoice record.
    """
    store = Store.of(spark, source)
    tracks = store.tracks.select("track_id", "album_id").filter(
        all_not_null("album_id")
    )
    album_totals = (
        tracks.join(line_totals(store.invoice_lines, "track_id"), "track_id", "left")
        .groupBy("album_id")
        .agg(
            count("*").alias("n_tracks"),
            count("n_lines").alias("tracks_sold"),
            *sum_columns("cents")
        )
    )
    lines = store.invoice_lines.select("invoice_id", "track_id").filter(
        all_not_null("invoice_id")
    )
    album_lines = lookup(lines, tracks, "track_id", portions=store.portions())
    # The grouping key is nearly unique per line, and a distinct count aggregates twice.
    purchases = (
        repartition_by_keys(
            album_lines, store.portions(growth=2), "album_id", "invoice_id"
        )
        .groupBy("album_id", "invoice_id")
        .agg(count_distinct("track_id").alias("tracks_bought"))
        .groupBy("album_id", "tracks_bought")
        .count()
        .groupBy("album_id")
        .agg(
            F.sum("count").alias("n_invoices"),
            F.max("tracks_bought").alias("most_bought"),
            max_by("count", "tracks_bought").alias("fullest_invoices"),
        )
    )
    has_full_purchase = (col("n_tracks") > 1) & (col("most_bought") == col("n_tracks"))
    whole_album_invoices = when(has_full_purchase, col("fullest_invoices")).otherwise(0)
    return (
        store.albums.select("album_id")
        .join(album_totals, "album_id", "left")
        .join(purchases, "album_id", "left")
        .fillna(0)
        .select(
            "album_id",
            "n_tracks",
            "tracks_sold",
            percent("tracks_sold", "n_tracks").alias("sold_percent"),
            "n_invoices",
            whole_album_invoices.alias("whole_album_invoices"),
            revenue_column(),
        )
    )
