"""Customer analytics: RFM scores, cohort retention and rolling activity.

Only lines whose invoice has a date and a matching customer are included. Null amounts count as 0.
Data is aggregated by day, month or year before windowing by customer, so window partitions stay
small even for a skewed key such as a guest account with a large share of all invoices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import divide_money, percent, revenue_column, summed
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of, format_month, month_of
from tillroll.operators.joins import HotKeys, lookup
from tillroll.operators.ordered import running_totals
from tillroll.operators.series import cumulative
from tillroll.plans.sales import customer_periods, invoices_with_sales, sum_columns
from tillroll.sources.store import Source, Store

# Maps each score column to its source measure. Higher is better for every measure.
_RFM_SCORE_COLUMNS = {
    "recency_score": "last_day",
    "frequency_score": "n_invoices",
    "monetary_score": "cents",
}


def customer_rfm_scores(
    spark: SparkSession, source: Source, n_buckets: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``n_buckets`` on recency, frequency and monetary value (RFM).

    Scores are based on the share of buyers with a strictly lower value, so ties get the same score.
    """
    store = Store.of(spark, source)
    buyers = stage(
        invoices_with_sales(store)
        .filter(all_not_null("invoice_date"))
        .groupBy("customer_id")
        .agg(
            unix_date(F.max(day_of("invoice_date"))).cast("bigint").alias("last_day"),
            count("*").alias("n_invoices"),
            zeroifnull(summed("cents")).alias("cents"),
        )
        .join(store.customers, "customer_id", "left_semi")
    )
    measure_values = buyers.unpivot(
        [], list(_RFM_SCORE_COLUMNS.values()), "measure", "value"
    )
    value_scores = running_totals(
        measure_values.groupBy("measure", "value").count(),
        ["value"],
        {"n": col("count")},
        ["measure"],
    ).withColumn("score", expr(f"1 + {n_buckets:d} * (running_n - count) div total_n"))

    scored_buyers = buyers
    hot_keys = HotKeys(buyers, *_RFM_SCORE_COLUMNS.values())
    for score_col, measure_col in _RFM_SCORE_COLUMNS.items():
        score_lookup = value_scores.filter(col("measure") == measure_col).select(
            "value", "score"
        )
        scored_buyers = lookup(
            scored_buyers,
            score_lookup.toDF(measure_col, score_col),
            measure_col,
            hot=hot_keys,
        )
    recency = buyers.agg(F.max("last_day")).scalar() - col("last_day")
    return scored_buyers.select(
        "customer_id",
        recency.alias("recency_days"),
        "n_invoices",
        revenue_column(),
        *_RFM_SCORE_COLUMNS,
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, by month of first purchase."""
    customer_months = customer_periods(Store.of(spark, source), "month", month_of)
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            (col("month") - col("cohort")).cast("bigint").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), *sum_columns("cents"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            format_month("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_percent"),
            revenue_column(),
            divide_money(cumulative("cents", cohort_window), "cohort_size").alias(
                "cumulative_per_customer"
            ),
        )
    )


def rolling_active_customers(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compute exact rolling distinct buyers, invoice counts and revenue per country and day.

    Each window covers the last ``days`` days. To avoid duplicating purchases across windows, each
    customer-day emits a delta that is reversed ``days`` later. The buyer count changes only when
    the customer has no other purchase day in the window. Cumulative sums of these deltas give the
    totals for every window.
    """
    day = col("day")
    customer_window = Window.partitionBy("customer_id").orderBy(day)

    def flag_activity_gap(later: Column, earlier: Column) -> Column:
        return when(date_diff(later, earlier) < days, 0).otherwise(1)

    delta_expr = expr(
        "stack(2, day, arrives, n_invoices, cents, expiry, -departs, -n_invoices, -cents)"
        " AS (day, active_customers, n_invoices, cents)"
    )
    measures = ("active_customers", "n_invoices", "cents")
    daily_deltas = stage(
        customer_periods(Store.of(spark, source), "day", day_of)
        .withColumns(
            {
                "arrives": flag_activity_gap(day, lag(day).over(customer_window)),
                "departs": flag_activity_gap(lead(day).over(customer_window), day),
                "expiry": day + days,
            }
        )
        .select("country", delta_expr)
        .groupBy("country", "day")
        .agg(*sum_columns(*measures))
    )

    country_window = Window.partitionBy("country").orderBy(day)
    last_sale_date = daily_deltas.agg(F.max(day) - days).scalar()
    return (
        daily_deltas.withColumns(
            {name: cumulative(name, country_window) for name in measures}
        )
        .withColumn("until", least(lead(day).over(country_window) - 1, last_sale_date))
        .filter((col("n_invoices") > 0) & (day <= col("until")))
        .select(
            "country",
            explode(sequence(day, "until")).alias("sales_day"),
            "active_customers",
            "n_invoices",
            revenue_column(),
        )
    )
