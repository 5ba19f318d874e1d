"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tillroll.cluster.scratch import new_scratch_path
from tillroll.functions.money import cents_to_money
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import format_month, month_of
from tillroll.plans.catalog import track_genres, with_track
from tillroll.plans.sales import customer_invoices, customer_lines
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-merge frequent-item sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_best_sellers(
    spark: SparkSession, source: Source, inverse_support: int = 5000
) -> DataFrame:
    """Find heavy-hitter tracks using a frequent-items sketch instead of exact per-track counts.

    Returns every track on more than ``1 / inverse_support`` of lines, and none below half that
    frequency. The error in ``approx_lines`` is at most ``total_lines / (2 * inverse_support)``.
    """
    # With m items tracked, the error is below 2.7 / m of the total: a quarter of the threshold.
    max_items_tracked = 11 * inverse_support
    merge_exprs = [
        expr(f"approx_top_k_combine(sketch, {max_items_tracked:d}) AS sketch"),
        F.sum("n").alias("n"),
    ]
    return (
        Store.of(spark, source)
        .invoice_lines.filter(all_not_null("track_id"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(track_id, {max_items_tracked:d}) AS sketch"),
            count("*").alias("n"),
        )
        # Without a grouping key, approx_top_k_combine fails on partitions that have no sketch.
        .groupBy(lit("all"))
        .agg(*merge_exprs)
        .select(
            expr(f"inline(approx_top_k_estimate(sketch, {2 * inverse_support:d}))"), "n"
        )
        .toDF("track_id", "approx_lines", "total_lines")
        .filter(col("approx_lines") / col("total_lines") >= 0.75 / inverse_support)
    )


def approx_invoice_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line revenue per invoice, by country.

    Each estimate is an actual invoice value, with a rank error of at most 0.05%.
    """
    quantiles = percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        customer_invoices(Store.of(spark, source), "cents")
        .filter(all_not_null("cents"))
        .groupBy("country")
        .agg(
            count("*").alias("n_invoices"),
            *[
                cents_to_money(quantiles[index]).alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def approx_buyer_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by genre and month, by genre, by month and overall, within 5%.

    One sketch per genre and month is written to :func:`get_buyer_sketches_table`. All four grouping
    sets are estimated from these sketches, which can be reused for any set of genres and months.
    """
    store = Store.of(spark, source)
    lines = customer_lines(
        store, "customer_id", month_of("invoice_date").alias("month")
    )
    sketch_table = get_buyer_sketches_table(
        spark, output or new_scratch_path(spark, "buyers")
    )
    sketch_table.replace(
        with_track(
            store,
            lines.filter(all_not_null("month")),
            track_genres(store).drop("genre"),
        )
        .groupBy("genre_id", "month")
        .agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"))
        .withColumn("year_month", format_month("month"))
    )
    grouping_labels = lit(["genre_month", "genre", "month", "total"])
    return (
        sketch_table.read()
        .cube("genre_id", "year_month")
        .agg(
            grouping_labels[grouping_id()].alias("grouped_by"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("grouped_by", "genre_id", "year_month", "approx_customers")
    )


def get_buyer_sketches_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of HyperLogLog buyer sketches per genre and month, for ``hll_union_agg``."""
    schema = "genre_id bigint, year_month string, buyers binary"
    return VersionedTable(spark, f"{output}/buyer_sketches", schema)
