"""Running totals by month, country and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode, lit, sequence

from tillroll.cluster.scratch import new_scratch_path, temporary_stage, temporary_stages
from tillroll.functions.money import MONEY_TYPE, to_cents, cents_to_money, summed
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of, format_month, month_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.pruning import key_range_filter
from tillroll.plans.sales import line_amounts, sum_columns
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable
from tillroll.streaming.runner import CATCH_UP, Pace, deduplicate_stream


def stream_monthly_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain report 4.1 as invoice lines arrive. Invoices are read as a static table."""
    store = Store.of(spark, source).check(["invoices"])
    table = live_monthly_sales(spark, output or new_scratch_path(spark, "stream"))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with temporary_stage(_aggregate_by_invoice(lines)) as invoice_totals:
            monthly_totals = (
                _join_with_pruning(store.invoices, invoice_totals, "invoice_id")
                .groupBy(month_of("invoice_date").alias("month"))
                .agg(*sum_columns("n_invoices", "units_sold", "cents"))
                .withColumns(
                    {
                        "year_month": format_month("month"),
                        "revenue": cents_to_money("cents"),
                    }
                )
            )
            _upsert_increments(table, monthly_totals, batch_id)

    return pace.run(_lines_with_new_invoice_markers(store, pace), table, process_batch)


def stream_country_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain report 3.1 as invoice lines arrive. Invoices and customers are static tables."""
    store = Store.of(spark, source).check(["invoices", "customers"])
    table = live_country_sales(spark, output or new_scratch_path(spark, "stream"))
    # A line's customer is known only after a join, so track seen customers outside the state store.
    seen = VersionedTable(
        spark,
        f"{table.path}/_seen_customers",
        "customer_id bigint",
        sort_by=["customer_id"],
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark) as stage:
            invoices = _join_with_pruning(
                store.invoices, stage(_aggregate_by_invoice(lines)), "invoice_id"
            )
            customer_totals = stage(
                invoices.groupBy("customer_id").agg(*sum_columns("n_invoices", "cents"))
            )
            key_filter = key_range_filter(customer_totals, "customer_id")
            unseen = customer_totals.filter(key_filter).join(
                seen.read(batch_id, key_filter), "customer_id", "left_anti"
            )
            new_customers = seen.append(unseen, batch_id).withColumn(
                "n_customers", lit(1)
            )
            country_totals = (
                union_by_name(
                    [customer_totals.withColumn("n_customers", lit(0)), new_customers]
                )
                .join(store.customers.filter(key_filter), "customer_id")
                .groupBy("country")
                .agg(*sum_columns("n_customers", "n_invoices", "cents"))
                .withColumn("revenue", cents_to_money("cents"))
            )
            _upsert_increments(table, country_totals, batch_id)

    return pace.run(_lines_with_new_invoice_markers(store, pace), table, process_batch)


def stream_weekly_billing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain invoice counts and billed totals per country over 7-day windows that slide daily.

    Only invoices with a date and a matching customer count. Customers are read as a static table.
    """
    store = Store.of(spark, source).check(["customers"])
    table = live_weekly_billing(spark, output or new_scratch_path(spark, "stream"))

    def process_batch(invoices: DataFrame, batch_id: int) -> None:
        window_increments = (
            invoices.groupBy("customer_id", day_of("invoice_date").alias("day"))
            .agg(
                count("*").alias("n_invoices"), summed(to_cents("total")).alias("cents")
            )
            .join(store.customers, "customer_id")
            .groupBy("country", "day")
            .agg(
                *sum_columns("n_invoices"),
                cents_to_money(summed("cents")).alias("billed"),
            )
            .withColumn("window_start", explode(sequence(col("day") - 6, "day")))
        )
        _upsert_increments(table, window_increments, batch_id)

    dated_invoices = (
        pace.read(store, "invoices")
        .drop("invoice_id")
        .filter(all_not_null("invoice_date"))
    )
    return pace.run(dated_invoices, table, process_batch)


def live_monthly_sales(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_monthly_sales`."""
    schema = (
        f"year_month string, n_invoices bigint, units_sold bigint, revenue {MONEY_TYPE}"
    )
    return VersionedTable(spark, f"{output}/monthly_sales", schema, key=["year_month"])


def live_country_sales(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_country_sales`."""
    schema = (
        f"country string, n_customers bigint, n_invoices bigint, revenue {MONEY_TYPE}"
    )
    return VersionedTable(spark, f"{output}/country_sales", schema, key=["country"])


def live_weekly_billing(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_weekly_billing`."""
    schema = (
        f"country string, window_start date, n_invoices bigint, billed {MONEY_TYPE}"
    )
    key = ["country", "window_start"]
    return VersionedTable(spark, f"{output}/weekly_billing", schema, key=key)


def _upsert_increments(
    table: VersionedTable, increments: DataFrame, batch_id: int
) -> None:
    """Add ``increments`` to the table's running totals, upserting only the affected keys."""
    measures = [name for name in table.schema.names if name not in table.key]
    totals = (
        union_by_name(
            [table.read(before=batch_id), increments.withColumn("touched", lit(True))]
        )
        .groupBy(*table.key)
        .agg(bool_or("touched").alias("touched"), *sum_columns(*measures))
    )
    table.upsert(totals.filter("touched"), batch_id)


def _lines_with_new_invoice_markers(store: Store, pace: Pace) -> DataFrame:
    """Stream invoice lines, plus a marker row with ``n_invoices`` 1 when an invoice first appears.

    The markers make distinct counts additive. Seen invoice ids are tracked in Spark's state store,
    so each batch looks up only its own ids.
    """
    lines = (
        line_amounts(pace.read(store, "invoice_lines"))
        .filter(all_not_null("invoice_id"))
        .drop("track_id")
    )
    new_invoice_ids = deduplicate_stream(lines.select("invoice_id"), "invoice_id")
    return union_by_name([lines, new_invoice_ids.withColumn("n_invoices", lit(1))])


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_id").agg(
        *sum_columns("n_invoices", "units_sold", "cents")
    )


def _join_with_pruning(
    static_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    return batch_df.join(static_df.filter(key_range_filter(batch_df, key)), key)
