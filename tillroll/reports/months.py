"""Topic 4: monthly sales analysis.

Only lines with a matching invoice are included. Undated invoices are grouped under a null month,
which sorts first. Months without lines have no row, so "previous" means the previous month with
sales. Window functions here run over one row per month or year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    date_format,
    desc,
    explode,
    lag,
    month,
    row_number,
    when,
)

from tillroll.functions.money import (
    checked_subtract,
    cents_to_money,
    divide_money,
    revenue_column,
    summed,
)
from tillroll.functions.periods import month_start_date, format_month, year_of
from tillroll.operators.series import cumulative, growth_percent, trailing_mean
from tillroll.plans.sales import month_totals, sum_columns
from tillroll.plans.views import monthly_view
from tillroll.sources.store import Source, Store


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.1: invoices with lines, units and revenue per month."""
    return (
        monthly_view(Store.of(spark, source))
        .drop("year", "month")
        .orderBy("year_month")
    )


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.2: month-over-month revenue change, as an amount and as a percentage."""
    window = Window.orderBy("year_month")
    previous_cents = lag("cents").over(window)
    return (
        _monthly_totals(spark, source)
        .select(
            "year_month",
            revenue_column(),
            cents_to_money(previous_cents).alias("previous_month_revenue"),
            cents_to_money(checked_subtract("cents", previous_cents)).alias(
                "change_amount"
            ),
            growth_percent("cents", window).alias("mom_growth_percent"),
        )
        .orderBy("year_month")
    )


def yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.3: revenue, invoices and growth per year. Partial years are not annualized."""
    yoy_growth = growth_percent("cents", Window.orderBy("year"))
    return (
        _monthly_totals(spark, source)
        .groupBy(year_of(month_start_date("month")).alias("year"))
        .agg(*sum_columns("cents", "n_invoices"))
        .select(
            "year",
            revenue_column(),
            "n_invoices",
            yoy_growth.alias("yoy_growth_percent"),
        )
        .orderBy("year")
    )


def running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.4: cumulative revenue by month. The running total never resets."""
    running_total = cumulative("cents", Window.orderBy("year_month"))
    return (
        _monthly_totals(spark, source)
        .select(
            "year_month",
            revenue_column(),
            cents_to_money(running_total).alias("cumulative_revenue"),
        )
        .orderBy("year_month")
    )


def moving_average(spark: SparkSession, source: Source, months: int = 3) -> DataFrame:
    """Report 4.5: moving average revenue over the last ``months`` rows, or fewer at the start."""
    moving_avg = trailing_mean("cents", Window.orderBy("year_month"), months)
    return (
        _monthly_totals(spark, source)
        .select(
            "year_month", revenue_column(), moving_avg.alias(f"moving_avg_{months}m")
        )
        .orderBy("year_month")
    )


def seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.6: average revenue per calendar month, over the years in which it has sales."""
    return (
        _monthly_totals(spark, source)
        .groupBy(
            month(month_start_date("month")).cast("bigint").alias("month"),
            date_format(month_start_date("month"), "MMMM").alias("month_name"),
        )
        .agg(
            count("*").alias("months_observed"),
            divide_money(summed("cents"), count("cents")).alias("avg_monthly_revenue"),
        )
        .orderBy("month")
    )


def best_worst_months(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4.7: each year's best and worst month by revenue. Ties go to the earlier month."""
    year_window = Window.partitionBy("year")
    is_best = row_number().over(year_window.orderBy(desc("cents"), "year_month")) == 1
    is_worst = row_number().over(year_window.orderBy("cents", "year_month")) == 1
    labels = array(when(is_best, "best month"), when(is_worst, "worst month"))
    return (
        _monthly_totals(spark, source)
        .withColumn("year", year_of(month_start_date("month")))
        .withColumn("labels", array_compact(labels))
        .select(
            "year", "year_month", revenue_column(), explode("labels").alias("label")
        )
        .orderBy("year", "label")
    )


def _monthly_totals(spark: SparkSession, source: Source) -> DataFrame:
    totals = month_totals(Store.of(spark, source))
    return totals.withColumn("year_month", format_month("month"))
