"""Topic 3: revenue by country.

Only lines with a matching invoice and customer are included. Countries are grouped by exact
spelling, with null as its own group. Window functions here run over one row per country, or per
country and genre.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, desc

from tillroll.functions.money import divide_money, percent, revenue_column, summed
from tillroll.functions.nulls import all_not_null
from tillroll.operators.classify import map_to_group
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.series import cumulative
from tillroll.plans.catalog import track_genres, with_track
from tillroll.plans.sales import (
    country_totals,
    country_track_sales,
    customer_lines,
    sales_by,
    sum_columns,
)
from tillroll.plans.views import country_view
from tillroll.sources.store import Source, Store

# The store's sales regions and the countries in each.
REGIONS = {
    "North America": ("USA", "Canada"),
    "South America": ("Brazil", "Argentina", "Chile"),
    "Asia-Pacific": ("Australia", "India"),
    "Europe": (
        "Austria",
        "Belgium",
        "Czech Republic",
        "Denmark",
        "Finland",
        "France",
        "Germany",
        "Hungary",
        "Ireland",
        "Italy",
        "Netherlands",
        "Norway",
        "Poland",
        "Portugal",
        "Spain",
        "Sweden",
        "United Kingdom",
    ),
}
UNMAPPED_REGION = "Unmapped"


def country_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report 3.1: purchasing customers, invoices with lines and revenue per country."""
    return country_view(Store.of(spark, source)).orderBy(desc("revenue"), "country")


def country_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Report 3.2: each country's line revenue per purchasing customer and per invoice."""
    return (
        country_totals(Store.of(spark, source))
        .select(
            "country",
            "n_customers",
            "n_invoices",
            revenue_column(),
            divide_money("cents", "n_customers").alias("revenue_per_customer"),
            divide_money("cents", "n_invoices").alias("avg_invoice_value"),
        )
        .orderBy(desc("revenue_per_customer"), "country")
    )


def country_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Report 3.3: each country's share and cumulative share of revenue across all countries."""
    sort_cols = [desc("cents"), "country"]
    total = summed("cents", Window.partitionBy())
    running_total = cumulative("cents", Window.orderBy(*sort_cols))
    return (
        country_totals(Store.of(spark, source))
        .withColumns(
            {
                "share_percent": percent("cents", total),
                "cumulative_share_percent": percent(running_total, total),
            }
        )
        .orderBy(*sort_cols)
        .select(
            "country", revenue_column(), "share_percent", "cumulative_share_percent"
        )
    )


def region_rollup(
    spark: SparkSession,
    source: Source,
    regions: Mapping[str, Collection[str]] = REGIONS,
) -> DataFrame:
    """Report 3.4: report 3.1 rolled up by region, with ``Unmapped`` as the default region."""
    return (
        country_totals(Store.of(spark, source))
        .groupBy(map_to_group("country", regions, UNMAPPED_REGION).alias("region"))
        .agg(*sum_columns("n_customers", "n_invoices", "cents"))
        .orderBy(desc("cents"), "region")
        .select("region", "n_customers", "n_invoices", revenue_column())
    )


def top_genres_in_top_countries(
    spark: SparkSession, source: Source, n_countries: int = 3, n_genres: int = 3
) -> DataFrame:
    """Report 3.5: the top genres in each of the top countries by revenue.

    Countries are ranked on all their lines, with or without a genre. The null country can occupy
    one of the top ranks, but is excluded from the output.
    """
    store = Store.of(spark, source)
    # Pre-aggregating by track adds a shuffle, so do it only if another report reuses the result.
    is_shared = store.shares(country_track_sales)
    sales = (
        country_track_sales(store) if is_shared else customer_lines(store, "country")
    )
    sales = with_track(store, sales, track_genres(store), "left")
    genre_sales = sales_by(sales, "country", "genre_id", "genre")
    country_rank = dense_rank().over(Window.orderBy(desc("country_cents"), "country"))
    candidates = (
        genre_sales.withColumn(
            "country_cents", summed("cents", Window.partitionBy("country"))
        )
        .withColumn("place", country_rank)
        .filter(col("place") <= n_countries)
        .filter(all_not_null("country", "genre_id"))
    )
    sort_cols = [desc("cents"), "genre", "genre_id"]
    return (
        top_k_per_group(
            candidates, ["country"], n_genres, sort_cols, rank_as="genre_rank"
        )
        .select("country", "genre_rank", "genre", revenue_column())
        .orderBy("country", "genre_rank")
    )
