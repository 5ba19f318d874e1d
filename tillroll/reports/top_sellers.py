"""Topic 2: top-selling products. Lines are included even if they have no matching invoice."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, dense_rank, desc

from tillroll.functions.money import percent, revenue_column, summed
from tillroll.functions.nulls import all_not_null
from tillroll.operators.ranking import top_k
from tillroll.plans.catalog import (
    albums_with_artist,
    genre_names,
    top_tracks_with_artist,
    sold_artists,
    with_genre,
)
from tillroll.plans.sales import (
    best_selling_order,
    catalog_sales,
    sales_by,
    sold_tracks,
    sum_columns,
)
from tillroll.sources.store import Source, Store


def top_tracks(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Report 2.1: the top ``n`` tracks by revenue, with a dense rank on revenue alone."""
    store = Store.of(spark, source)
    top_n_tracks = top_tracks_with_artist(
        store, top_k(sold_tracks(store), n, best_selling_order())
    )
    rank = dense_rank().over(Window.orderBy(desc("cents")))
    return (
        top_n_tracks.withColumn("revenue_rank", rank.cast("bigint"))
        .orderBy(*best_selling_order())
        .select(
            "revenue_rank",
            "track_id",
            "track_name",
            "artist_name",
            "units_sold",
            revenue_column(),
        )
    )


def top_albums(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Report 2.2: the top ``n`` albums by revenue, among those with a matching artist."""
    store = Store.of(spark, source)
    album_sales = (
        sold_tracks(store)
        .groupBy("album_id")
        .agg(
            count("*").alias("distinct_tracks_sold"),
            *sum_columns("units_sold", "cents")
        )
        .join(albums_with_artist(store), "album_id")
    )
    return top_k(album_sales, n, [desc("cents"), "album_id"]).select(
        "album_id",
        "album_title",
        "artist_name",
        "units_sold",
        "distinct_tracks_sold",
        revenue_column(),
    )


def top_artists(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Report 2.3: the top ``n`` artists by revenue. Artists with the same name are not merged."""
    store = Store.of(spark, source)
    top_n_artists = top_k(sold_artists(store), n, [desc("cents"), "artist_id"])
    return top_n_artists.select(
        "artist_id", "artist_name", "units_sold", revenue_column()
    )


def genre_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report 2.4: revenue per genre and its share of total line revenue.

    Lines without a matching track or genre count toward the total, so shares can sum to less than
    100%. They are kept as one extra group until the shares are computed, avoiding a second scan.
    """
    store = Store.of(spark, source)
    track_sales = catalog_sales(store).filter("sold")
    genres = genre_names(store).withColumn("known_id", col("genre_id"))
    genre_sales = sales_by(track_sales, "genre_id").join(genres, "genre_id", "left")
    share = percent("cents", summed("cents", Window.partitionBy()))
    return (
        sales_by(genre_sales, "known_id", "genre")
        .withColumn("revenue_share_percent", share)
        .filter(all_not_null("known_id"))
        .orderBy(desc("cents"), "known_id")
        .select("genre", "units_sold", revenue_column(), "revenue_share_percent")
    )


def media_type_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report 2.5: units and revenue per media type. Types with the same name are not merged."""
    store = Store.of(spark, source)
    return (
        sales_by(sold_tracks(store), "media_type_id")
        .join(store.media_types, "media_type_id")
        .orderBy(desc("cents"), "media_type_id")
        .select(
            col("media_type_name").alias("media_type"), "units_sold", revenue_column()
        )
    )


def unsold_tracks(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Report 2.6: the first ``n`` tracks with no invoice lines, by genre and name, nulls first."""
    store = Store.of(spark, source)
    tracks = catalog_sales(store).filter("listed AND sold IS NULL")
    unsold = with_genre(store, tracks.select("track_id", "track_name", "genre_id"))
    return top_k(unsold.drop("genre_id"), n, ["genre", "track_name", "track_id"])
