"""Monthly revenue forecasting with a twelve-month horizon."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    median,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import cents_to_money
from tillroll.functions.periods import format_month, month_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.series import fill_gaps
from tillroll.plans.sales import country_periods, sum_columns
from tillroll.sources.store import Source, Store

_MONTHS_PER_YEAR = 12
# Lower bound on the trend, as a fraction of median monthly revenue.
_TREND_FLOOR = 0.1


def revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each country's revenue for the next twelve months and backtest the last twelve.

    Most countries have too few sales to estimate their own seasonality, so trend and seasonality
    are fitted store-wide and the forecast is allocated by each country's recent revenue share. The
    ``backtest`` phase trains only on the months before it, and ``future`` trains on all months.
    """
    sales = stage(country_periods(Store.of(spark, source), "month", month_of))
    latest_month = lit(sales.agg(F.max("month")).first()[0])

    # In each phase, ``step`` is the offset in months from the last training month.
    sales_by_phase = sales.withColumn(
        "held_out", explode(lit([_MONTHS_PER_YEAR, 0]))
    ).withColumn("step", col("month") - latest_month + col("held_out"))
    forecasts = (
        _country_shares(sales_by_phase)
        .join(_forecast_store_revenue(sales_by_phase), "held_out")
        .withColumn("forecast", col("share") * col("store_cents") / 100)
    )
    is_backtest = col("held_out") > 0
    return (
        union_by_name([forecasts, sales_by_phase.filter(col("step") > 0)])
        .groupBy("country", "held_out", "step")
        .agg(*sum_columns("cents", "forecast"))
        .select(
            "country",
            format_month(latest_month + col("step") - col("held_out")).alias(
                "year_month"
            ),
            when(is_backtest, "backtest").otherwise("future").alias("phase"),
            when(is_backtest, cents_to_money(zeroifnull("cents"))).alias(
                "actual_revenue"
            ),
            greatest("forecast", lit(0.0)).alias("forecast_revenue"),
        )
    )


def _forecast_store_revenue(sales_by_phase: DataFrame) -> DataFrame:
    """Forecast store-wide revenue per phase and month as trend * seasonality * level.

    All three use medians for robustness to outliers, such as a very large invoice or a month of
    missing data. The slope comes from year-over-year differences, and the level from the latest
    year. A seasonal factor requires at least two observations of its calendar month.
    """
    step = col("step")
    revenue = _if_observed(col("cents"))
    # Holdout months add no revenue to step 0, but ensure that the series starts there even for a
    # store with little history.
    monthly_totals = sales_by_phase.groupBy(
        "held_out", least(step, lit(0)).alias("step")
    ).agg(zeroifnull(F.sum(revenue)).alias("cents"))
    phase_window = Window.partitionBy("held_out")
    season_window = Window.partitionBy("held_out", pmod(step, _MONTHS_PER_YEAR))

    slope = zeroifnull(median("yearly_rise").over(phase_window)) / _MONTHS_PER_YEAR
    linear_trend = median(revenue - col("rise")).over(phase_window) + col("rise")
    median_ratio = median(try_divide(revenue, "trend")).over(season_window)
    seasonal_factor = when(
        count(revenue).over(season_window) >= 2, median_ratio
    ).otherwise(1)
    level = median(
        when(step > -_MONTHS_PER_YEAR, try_divide(revenue, "expected"))
    ).over(phase_window)
    return (
        fill_gaps(monthly_totals, ["held_out"], "step", through=lit(_MONTHS_PER_YEAR))
        .withColumn(
            "yearly_rise",
            revenue - lag(revenue, _MONTHS_PER_YEAR).over(phase_window.orderBy(step)),
        )
        .withColumn("rise", slope * step)
        .withColumn(
            "trend",
            greatest(linear_trend, median(revenue).over(phase_window) * _TREND_FLOOR),
        )
        .withColumn("expected", col("trend") * seasonal_factor)
        .select("held_out", "step", (col("expected") * level).alias("store_cents"))
        .filter(step > 0)
    )


def _country_shares(sales_by_phase: DataFrame) -> DataFrame:
    """Compute each country's mean monthly share per phase, weighted with a one-year half-life."""
    revenue = _if_observed(greatest("cents", lit(0)))
    monthly_share = try_divide(
        revenue, F.sum(revenue).over(Window.partitionBy("held_out", "step"))
    )
    share = try_divide("weight", F.sum("weight").over(Window.partitionBy("held_out")))
    return (
        sales_by_phase.withColumn(
            "weight", monthly_share * F.pow(2, col("step") / _MONTHS_PER_YEAR)
        )
        .groupBy("country", "held_out")
        .agg(*sum_columns("weight"))
        .select("country", "held_out", share.alias("share"))
    )


def _if_observed(amount: Column) -> Column:
    return when(col("step") <= 0, amount)
