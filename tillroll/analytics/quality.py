"""Data quality checks and the revenue impact of the issues they find."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    desc,
    first,
    ifnull,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions.money import MONEY_TYPE, revenue_column
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of
from tillroll.functions.text import normalize_name
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import lookup
from tillroll.operators.series import cumulative
from tillroll.plans.reconciliation import invoice_statuses
from tillroll.plans.sales import (
    line_amounts,
    sales_by,
    invoices_with_sales,
    sum_columns,
)
from tillroll.sources.schemas import FOREIGN_KEYS, STORE_TABLES
from tillroll.sources.store import Source, Store


def invoice_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice ids whose total does not match their lines, with the difference.

    ``status`` is ``no_invoice``, ``no_lines``, ``unknown`` or ``differs``. ``difference`` treats a
    null on either side as 0.
    """
    store = Store.of(spark, source)
    difference = zeroifnull("invoice_total") - zeroifnull("line_revenue")
    return (
        invoice_statuses(store.invoices, store.invoice_lines)
        .filter(col("status") != "matched")
        .withColumn("difference", difference.cast(MONEY_TYPE))
    )


def revenue_gap_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Group lines and revenue by the first unmatched key on the customer and genre join paths.

    Every line is counted in exactly one row, so the result shows what each view's joins drop.
    """
    store = Store.of(spark, source)
    invoices = _check_foreign_key(
        store.invoices, "invoice_id", store.customers, "customer_id", "no_customer"
    )
    tracks = _check_foreign_key(
        store.tracks, "track_id", store.genres, "genre_id", "no_genre"
    )
    return (
        lookup(line_amounts(store.invoice_lines), invoices, "invoice_id", "left")
        .groupBy(ifnull("link", lit("no_invoice")).alias("buyer_link"), "track_id")
        .agg(F.count("*").alias("n_lines"), *sum_columns("cents"))
        .join(tracks, "track_id", "left")
        .groupBy("buyer_link", ifnull("link", lit("no_track")).alias("catalog_link"))
        .agg(*sum_columns("n_lines", "cents"))
        .select("buyer_link", "catalog_link", "n_lines", revenue_column())
    )


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check for orphaned foreign keys and for duplicate primary keys, which cause join fan-out.

    Returns one row per key column. ``n_broken`` counts the rows that duplicate a primary key after
    its first occurrence, or whose non-null foreign key is missing from the ``refers_to`` table.
    """
    store = Store.of(spark, source)
    primary_keys = [
        (table, schema.names[0], None) for table, schema in STORE_TABLES.items()
    ]
    return union_by_name(
        _audit_key(store, *key) for key in [*primary_keys, *FOREIGN_KEYS]
    )


def country_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find country names that differ only in case or whitespace and so are reported separately.

    Returns the customer count and revenue for each spelling. ``suggested_country`` is the spelling
    with the most customers.
    """
    store = Store.of(spark, source)
    variant_window = Window.partitionBy(normalize_name("country"))
    most_common = first("country").over(
        variant_window.orderBy(desc("n_customers"), "country")
    )
    return (
        store.customers.join(
            sales_by(invoices_with_sales(store), "customer_id"), "customer_id", "left"
        )
        .groupBy("country")
        .agg(F.count("*").alias("n_customers"), *sum_columns("cents"))
        .withColumns(
            {
                "suggested_country": most_common,
                "spellings": F.count("*").over(variant_window),
            }
        )
        .filter(col("spellings") > 1)
        .select("country", "suggested_country", "n_customers", revenue_column())
    )


def sales_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find store-wide date ranges with no invoice lines between two days with sales.

    The monthly reports silently skip these gaps. ``n_invoices`` counts the invoices dated within
    a gap, which distinguishes missing lines from a store closure.
    """
    store = Store.of(spark, source)
    invoices_with_lines = store.invoice_lines.groupBy("invoice_id").agg(
        lit(1).alias("sold")
    )
    last_sale = col("last_sale")
    gap_end = lead(last_sale).over(Window.orderBy("sales_days")) - 1
    return (
        store.invoices.filter(all_not_null("invoice_date"))
        .join(invoices_with_lines, "invoice_id", "left")
        .groupBy(day_of("invoice_date").alias("day"))
        .agg(F.max("sold").alias("sold"), F.count("*").alias("n_invoices"))
        .withColumn("sales_days", cumulative("sold", Window.orderBy("day")))
        .filter(all_not_null("sales_days"))
        .groupBy("sales_days")
        .agg(
            F.min("day").alias("last_sale"),
            F.sum(when(isnull("sold"), col("n_invoices")).otherwise(0)).alias(
                "n_invoices"
            ),
        )
        .select(
            (last_sale + 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            date_diff(gap_end, last_sale).cast("bigint").alias("n_days"),
            "n_invoices",
        )
        .filter(col("n_days") > 0)
        .orderBy("gap_start")
    )


def _audit_key(
    store: Store, table: str, column: str, referenced_table: str | None
) -> DataFrame:
    value_counts = store.table(table).groupBy(col(column).alias("value")).count()
    if referenced_table is None:
        n_violations = col("count") - 1
    else:
        referenced_df = store.table(referenced_table)
        valid_keys = referenced_df.groupBy(referenced_df[0].alias("value")).agg(
            lit(True).alias("known")
        )
        value_counts = value_counts.join(valid_keys, "value", "left")
        n_violations = when(isnull("known"), col("count"))

    def sum_counts(count: Column, name: str) -> Column:
        return zeroifnull(F.sum(count)).alias(name)

    return value_counts.agg(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(referenced_table).cast("string").alias("refers_to"),
        sum_counts(col("count"), "n_rows"),
        sum_counts(when(isnull("value"), col("count")), "n_null"),
        sum_counts(when(isnotnull("value"), n_violations), "n_broken"),
    )


def _check_foreign_key(
    df: DataFrame,
    id_column: str,
    referenced_df: DataFrame,
    key: str,
    missing_label: str,
) -> DataFrame:
    """Set ``link`` to ``complete`` if a row's ``key`` is in ``referenced_df``, else ``missing_label``."""
    valid_keys = referenced_df.select(key, lit("complete").alias("link"))
    return (
        lookup(df.select(id_column, key), valid_keys, key, "left")
        .drop(key)
        .fillna({"link": missing_label})
    )
