"""Revenue bridges, year-over-year growth and gross-to-net analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from tillroll.functions.money import (
    to_cents,
    to_decimal,
    checked_subtract,
    cents_to_money,
    percent,
    revenue_column,
    summed,
    checked_multiply,
)
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import month_start_date, format_month, year_of
from tillroll.operators.portions import repartition_by_keys
from tillroll.operators.series import cumulative, fill_gaps, growth_percent
from tillroll.plans.catalog import genre_names
from tillroll.plans.sales import (
    customer_periods,
    invoiced_lines,
    month_totals,
    sales_by,
)
from tillroll.sources.store import Source, Store


def yearly_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split yearly revenue change into customer acquisition, churn, expansion and contraction.

    ``previous_revenue`` plus the four components equals ``revenue``. Only lines whose invoice has a
    date and a matching customer are included.
    """
    store = Store.of(spark, source)
    customer_years = customer_periods(store, "year", year_of)
    current = col("cents")
    previous = col("cents_before")
    components = {
        "gained": when(previous.isNull(), current),
        "lost": when(current.isNull(), -previous),
        "grown": when(current > previous, checked_subtract(current, previous)),
        "shrunk": when(current < previous, checked_subtract(current, previous)),
    }
    yearly_sales = customer_years.select("customer_id", "year", "cents")
    return _build_revenue_bridge(
        yearly_sales, "customer_id", components, store.portions()
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split yearly revenue change into volume, price and product range effects.

    For a track with positive units in both years, ``volume_effect`` is the change in units at the
    prior year's average price, truncated to whole cents, and ``price_effect`` is the remainder. All
    other change is ``range_effect``. Only lines whose invoice has a date are included.
    """
    store = Store.of(spark, source)
    lines = invoiced_lines(store, year_of("invoice_date").alias("year"))
    yearly_sales = sales_by(lines.filter(all_not_null("year")), "track_id", "year")
    units = col("units_sold")
    previous_units = col("units_sold_before")
    is_comparable = isnotnull("track_id") & (units > 0) & (previous_units > 0)
    revenue_change = checked_subtract(zeroifnull("cents"), zeroifnull("cents_before"))
    volume_numerator = to_decimal(units - previous_units) * zeroifnull("cents_before")
    volume_effect = call_function("div", volume_numerator, nullifzero(previous_units))
    components = {
        "volume_effect": when(is_comparable, volume_effect),
        "price_effect": when(
            is_comparable, checked_subtract(revenue_change, volume_effect)
        ),
        "range_effect": when(is_comparable, 0).otherwise(revenue_change),
    }
    return _build_revenue_bridge(yearly_sales, "track_id", components, store.portions())


def same_month_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute year-over-year growth in monthly and year-to-date revenue.

    Comparing equivalent periods avoids the seasonality of report 4.2 and the partial-year bias of
    report 4.3. Only lines whose invoice has a date are included. Months without lines have zero
    revenue.
    """
    monthly_revenue = (
        month_totals(Store.of(spark, source))
        .select("month", "cents")
        .filter(all_not_null("month"))
    )
    month_window = Window.orderBy("month")
    ytd_window = Window.partitionBy(year_of(month_start_date("month"))).orderBy("month")
    return (
        fill_gaps(monthly_revenue.fillna(0), [], "month")
        .withColumn("year_cents", cumulative("cents", ytd_window))
        .select(
            format_month("month").alias("year_month"),
            revenue_column(),
            growth_percent("cents", month_window, rows_back=12).alias(
                "yoy_growth_percent"
            ),
            cents_to_money("year_cents").alias("year_to_date"),
            growth_percent("year_cents", month_window, rows_back=12).alias(
                "ytd_growth_percent"
            ),
        )
        .orderBy("year_month")
    )


def gross_to_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue per genre at current list prices, less ``discounts`` and ``refunds``.

    Net revenue matches report 2.4. A refund is a line with a negative quantity. A missing list
    price falls back to the price charged, and historical prices above the list price produce
    negative discounts.
    """
    store = Store.of(spark, source)
    quantity = col("quantity")
    tracks = store.tracks.select(
        "track_id", "genre_id", to_cents("unit_price").alias("listed")
    )
    list_revenue = col("listed")
    sales = col("sales")
    refunds = col("refunds")
    return (
        store.invoice_lines.filter(all_not_null("unit_price", "quantity"))
        .groupBy("track_id", to_cents("unit_price").alias("charged"))
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold"),
            F.abs(F.sum(least(quantity, lit(0)))).alias("returned"),
        )
        .join(tracks, "track_id")
        .groupBy("genre_id")
        .agg(
            summed(checked_multiply(coalesce("listed", "charged"), "sold")).alias(
                "listed"
            ),
            summed(checked_multiply("charged", "sold")).alias("sales"),
            summed(checked_multiply("charged", "returned")).alias("refunds"),
        )
        .join(genre_names(store), "genre_id")
        .select(
            "genre_id",
            "genre",
            cents_to_money(list_revenue).alias("list_revenue"),
            cents_to_money(checked_subtract(list_revenue, sales)).alias("discounts"),
            cents_to_money(refunds).alias("refunds"),
            cents_to_money(checked_subtract(sales, refunds)).alias("revenue"),
            percent(refunds, sales).alias("refund_percent"),
        )
    )


def _build_revenue_bridge(
    yearly_sales: DataFrame,
    key: str,
    components: Mapping[str, Column],
    n_partitions: int | None,
) -> DataFrame:
    """Sum ``components`` for every year after the first, including years without sales.

    ``yearly_sales`` has one row per ``key`` and year. Components can reference its other columns as
    ``<name>`` for the current year and ``<name>_before`` for the prior year. Values are null when
    the key has no row for that year.
    """
    measures = [name for name in yearly_sales.columns if name not in (key, "year")]
    pivot_exprs = [
        F.sum(when(col("years_later") == year_offset, col(name))).alias(name + suffix)
        for name in measures
        for year_offset, suffix in enumerate(["", "_before"])
    ]
    columns = {
        "previous_revenue": col("cents_before"),
        **components,
        "revenue": col("cents"),
    }
    bridge_totals = (
        repartition_by_keys(yearly_sales, n_partitions, key)
        .withColumn("years_later", explode(lit([0, 1])))
        .groupBy(key, (col("year") + col("years_later")).alias("year"))
        .agg(*pivot_exprs)
        .groupBy("year")
        .agg(*[zeroifnull(summed(expr)).alias(name) for name, expr in columns.items()])
    )
    # Drop the first row (no prior year) and the last row (the year after the last sale).
    year_window = Window.orderBy("year")
    is_in_range = (
        lag("year").over(year_window).isNotNull()
        & lead("year").over(year_window).isNotNull()
    )
    return (
        fill_gaps(bridge_totals, [], "year")
        .withColumn("inside", is_in_range)
        .filter("inside")
        .select("year", *[cents_to_money(name).alias(name) for name in columns])
        .orderBy("year")
    )
