"""Topic 5: rankings within groups, ABC classification and revenue reconciliation across views."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    lit,
    rank,
    row_number,
    when,
)

from tillroll.functions.money import cents_to_money, revenue_column, summed
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import year_of
from tillroll.operators.classify import ABC_BOUNDS, abc_class
from tillroll.operators.combine import combine_single_rows
from tillroll.operators.joins import partitioned_join
from tillroll.operators.ordered import running_totals
from tillroll.operators.ranking import top_k, top_k_per_group
from tillroll.plans.catalog import (
    artist_sales,
    top_tracks_with_artist,
    sold_artists,
    track_artists,
    with_genre,
    with_track,
)
from tillroll.plans.sales import (
    best_selling_order,
    country_track_sales,
    invoice_sales,
    invoice_summary,
    invoiced_lines,
    sales_by,
    sold_tracks,
)
from tillroll.plans.views import product_view
from tillroll.sources.store import Source, Store


def track_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report 5.1: units and revenue of every sold track, with its artist and genre, unordered."""
    return product_view(Store.of(spark, source))


def track_rank_comparison(
    spark: SparkSession, source: Source, n: int = 15
) -> DataFrame:
    """Report 5.2: the top ``n`` tracks, showing how row number, rank and dense rank handle ties."""
    store = Store.of(spark, source)
    sort_cols = [desc("cents"), "track_name", "track_id"]
    revenue_window = Window.orderBy(desc("cents"))
    return (
        top_tracks_with_artist(store, top_k(sold_tracks(store), n, sort_cols))
        .select(
            "track_name",
            "artist_name",
            revenue_column(),
            row_number()
            .over(Window.orderBy(*sort_cols))
            .cast("bigint")
            .alias("row_num"),
            rank().over(revenue_window).cast("bigint").alias("rank_with_gaps"),
            dense_rank().over(revenue_window).cast("bigint").alias("dense_rank"),
        )
        .orderBy("row_num")
    )


def top_tracks_per_genre(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Report 5.3: the top ``n`` tracks per named genre. Genres with the same name are merged."""
    store = Store.of(spark, source)
    top_n_tracks = top_k_per_group(
        _tracks_in_named_genres(store),
        ["genre"],
        n,
        best_selling_order(),
        rank_as="genre_rank",
    )
    return (
        top_tracks_with_artist(store, top_n_tracks)
        .select(
            "genre",
            "genre_rank",
            "track_name",
            "artist_name",
            "units_sold",
            revenue_column(),
        )
        .orderBy("genre", "genre_rank")
    )


def best_track_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Report 5.4: the top track by revenue per customer country, with null as its own group."""
    store = Store.of(spark, source)
    sales = partitioned_join(
        country_track_sales(store), store.tracks, "track_id", store.portions()
    )
    return (
        top_k_per_group(sales, ["country"], 1, best_selling_order())
        .orderBy(desc("cents"), "country")
        .select("country", "track_name", "units_sold", revenue_column())
    )


def top_artists_per_genre(spark: SparkSession, source: Source, n: int = 2) -> DataFrame:
    """Report 5.5: the top ``n`` artist names by revenue per named genre, including ties."""
    store = Store.of(spark, source)
    sales = _sales_by_artist_name(
        artist_sales(store, _tracks_in_named_genres(store), "genre"), "genre"
    )
    return (
        top_k_per_group(
            sales, ["genre"], n, [desc("cents")], "artist_rank", keep_ties=True
        )
        .select("genre", "artist_name", revenue_column(), "artist_rank")
        .orderBy("genre", "artist_rank", "artist_name")
    )


def artist_abc_classes(
    spark: SparkSession, source: Source, bounds: tuple[int, int] = ABC_BOUNDS
) -> DataFrame:
    """Report 5.6: the number of artist names and their revenue per ABC class.

    By default the classes cover the first 50% of revenue, the next 30% and the rest. A name's
    cumulative share includes its own revenue, so a top artist with over 50% is not in class A.
    """
    store = Store.of(spark, source)
    sales = _sales_by_artist_name(sold_artists(store)).select("artist_name", "cents")
    return (
        running_totals(sales, [desc("cents"), "artist_name"], {"cents": col("cents")})
        .groupBy(abc_class("running_cents", "total_cents", bounds).alias("class"))
        .agg(
            count("*").alias("n_artists"),
            cents_to_money(summed("cents")).alias("class_revenue"),
        )
        .orderBy("class")
    )


def top_artist_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Report 5.7: the top artist by revenue per year (null for undated invoices)."""
    store = Store.of(spark, source)
    lines = invoiced_lines(store, year_of("invoice_date").alias("year"))
    sales = sales_by(
        with_track(store, lines, track_artists(store)), "artist_id", "year"
    )
    sort_cols = [desc("cents"), "artist_name", "artist_id"]
    return (
        top_k_per_group(sales.join(store.artists, "artist_id"), ["year"], 1, sort_cols)
        .select("year", "artist_name", revenue_column())
        .orderBy("year")
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report 5.8: total revenue computed five ways. Differences show what each join path drops.

    The country total uses a subset of the month total's lines, and the genre total a subset of the
    product total's, so two scans of the invoice lines produce all four.
    """
    store = Store.of(spark, source)
    billed = invoice_summary(store).select(
        cents_to_money("billed_cents").alias("invoice_total")
    )
    by_customer = _matched_revenue(invoice_sales(store), store.customers, "customer_id")
    by_genre = _matched_revenue(sold_tracks(store), store.genres, "genre_id")
    return combine_single_rows(
        billed,
        by_customer.agg(
            _sum_as_money("linked_cents", "by_country"),
            _sum_as_money("cents", "by_month"),
        ),
        by_genre.agg(
            _sum_as_money("cents", "by_product"),
            _sum_as_money("linked_cents", "by_genre"),
        ),
    )


def _tracks_in_named_genres(store: Store) -> DataFrame:
    return with_genre(store, sold_tracks(store), "inner").filter(all_not_null("genre"))


def _sales_by_artist_name(sales: DataFrame, *keys: str) -> DataFrame:
    return sales_by(sales.filter(all_not_null("artist_name")), *keys, "artist_name")


def _matched_revenue(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Sum cents by ``key``, copying the sum to ``linked_cents`` for keys found in ``dimension``."""
    dimension_keys = dimension.select(key, lit(True).alias("known"))
    totals = sales_by(sales, key).join(dimension_keys, key, "left")
    return totals.withColumn("linked_cents", when(col("known"), col("cents")))


def _sum_as_money(cents_col: str, output_col: str) -> Column:
    return cents_to_money(summed(cents_col)).alias(output_col)
