"""Topic 1: data profiling and quality checks. Issues are counted, never raised as errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lpad,
    year,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import line_cents, cents_to_money
from tillroll.operators.combine import combine_single_rows, union_by_name
from tillroll.operators.joins import HotKeys, lookup
from tillroll.operators.ranking import top_k
from tillroll.plans.catalog import genre_names, top_tracks_with_artist
from tillroll.plans.sales import (
    catalog_sales,
    invoice_sales,
    invoice_summary,
    month_totals,
    totals_by,
)
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.1: the number of rows in each of the nine store tables."""
    store = Store.of(spark, source)
    counts = union_by_name(
        _row_count(store, name).select(
            lit(position).alias("position"), lit(name).alias("table_name"), "row_count"
        )
        for position, name in enumerate(STORE_TABLES)
    )
    return counts.orderBy("position").drop("position")


def sales_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.2: the number of invoices, and the first and last invoice date."""
    return invoice_summary(Store.of(spark, source)).drop("billed_cents")


def sales_line_preview(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Report 1.3: ``n`` lines with their invoice, country and catalog details.

    Among lines with a matching invoice, customer and track, those with the lowest ids are
    returned, so the preview is deterministic.
    """
    store = Store.of(spark, source)
    # Orphans are rare, so try the lowest ids first. Fall back to all lines if too few match.
    candidates = stage(top_k(store.invoice_lines, n * 100, ["invoice_line_id"]))
    matched = stage(_join_line_dimensions(store, candidates))
    if matched.count() < n:
        matched = _join_line_dimensions(store, store.invoice_lines)
    preview = top_tracks_with_artist(store, top_k(matched, n, ["invoice_line_id"]))
    preview = preview.join(genre_names(store), "genre_id", "left")
    return preview.orderBy("invoice_line_id").select(
        "invoice_id",
        "invoice_date",
        "country",
        "track_name",
        "album_title",
        "artist_name",
        "genre",
        "unit_price",
        "quantity",
    )


def line_vs_invoice_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.4: total line revenue compared with the sum of all invoice totals."""
    store = Store.of(spark, source)
    return combine_single_rows(
        totals_by(store).select(cents_to_money("cents").alias("line_revenue")),
        invoice_summary(store).select(
            cents_to_money("billed_cents").alias("invoice_revenue")
        ),
    )


def null_orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.5: counts of null albums, genres and countries, and of lines without a track."""
    store = Store.of(spark, source)
    orphans = catalog_sales(store).filter("sold AND listed IS NULL")
    return combine_single_rows(
        store.tracks.agg(
            _count_nulls("album_id").alias("tracks_without_album"),
            _count_nulls("genre_id").alias("tracks_without_genre"),
        ),
        store.customers.agg(_count_nulls("country").alias("customers_without_country")),
        orphans.agg(zeroifnull(F.sum("n_lines")).alias("orphan_invoice_lines")),
    )


def catalog_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.6: the number of catalog tracks, split into sold and never sold."""
    tracks = catalog_sales(Store.of(spark, source)).filter("listed")
    return tracks.agg(
        count("*").alias("tracks_in_catalog"),
        count("sold").alias("tracks_sold"),
        _count_nulls("sold").alias("tracks_never_sold"),
    )


def price_quantity_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.7: line count and revenue by unit price and quantity, with nulls sorted first."""
    return (
        totals_by(Store.of(spark, source), "unit_price", "quantity")
        .select("unit_price", "quantity", "n_lines")
        .withColumn("revenue", cents_to_money(line_cents() * col("n_lines")))
        .orderBy("unit_price", "quantity")
    )


def join_safety_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.8: counts of price mismatches, empty invoices, inactive customers, duplicate names.

    Null prices are not mismatches. Inactive customers are those without invoices. Each duplicate
    track name counts once, however many tracks share it, and null is treated as a name.
    """
    store = Store.of(spark, source)
    catalog_prices = store.tracks.select(
        "track_id", col("unit_price").alias("catalog_price")
    )
    price_mismatches = (
        totals_by(store, "track_id", "unit_price")
        .join(catalog_prices, "track_id")
        .filter(col("unit_price") != col("catalog_price"))
    )
    inactive_customers = _find_unreferenced(
        store.customers, store.invoices, "customer_id"
    )
    duplicate_names = (
        store.tracks.groupBy("track_name").count().filter(col("count") > 1)
    )
    return combine_single_rows(
        price_mismatches.agg(
            zeroifnull(F.sum("n_lines")).alias("invoice_lines_price_mismatch")
        ),
        _count_empty_invoices(store).toDF("invoices_without_lines"),
        inactive_customers.agg(count("*").alias("customers_without_invoices")),
        duplicate_names.agg(count("*").alias("duplicate_track_names")),
    )


def month_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1.9: the number of months with invoices per year (null for undated invoices)."""
    month_bitmask = bit_or(expr("shiftleft(1, month(invoice_date))"))
    return (
        Store.of(spark, source)
        .invoices.groupBy(year("invoice_date").alias("year"))
        .agg(
            zeroifnull(bit_count(month_bitmask))
            .cast("bigint")
            .alias("months_with_sales")
        )
        .orderBy("year")
        .withColumn("year", lpad(col("year").cast("string"), 4, "0"))
    )


def _row_count(store: Store, table_name: str) -> DataFrame:
    """Count a table's rows. The two largest tables use aggregations other reports can reuse."""
    if table_name == "invoice_lines":
        return totals_by(store).selectExpr("n_lines AS row_count")
    if table_name == "invoices":
        return invoice_summary(store).selectExpr("total_invoices AS row_count")
    return store.table(table_name).agg(count("*").alias("row_count"))


def _count_empty_invoices(store: Store) -> DataFrame:
    """Count invoices without lines, avoiding the anti join if :func:`invoice_sales` is shared."""
    if not store.shares(invoice_sales):
        return _find_unreferenced(
            store.invoices, store.invoice_lines, "invoice_id"
        ).agg(count("*"))
    nonempty_count = month_totals(store).agg(
        zeroifnull(F.sum("n_invoices")).alias("with_lines")
    )
    return combine_single_rows(invoice_summary(store), nonempty_count).selectExpr(
        "total_invoices - with_lines"
    )


def _join_line_dimensions(store: Store, lines: DataFrame) -> DataFrame:
    with_invoice = lookup(lines, store.invoices.drop("total"), "invoice_id")
    with_customer = lookup(
        with_invoice, store.customers.select("customer_id", "country"), "customer_id"
    )
    tracks = store.tracks.select("track_id", "track_name", "album_id", "genre_id")
    return lookup(with_customer, tracks, "track_id", hot=HotKeys(lines, "track_id"))


def _count_nulls(column: str) -> Column:
    return count_if(isnull(column))


def _find_unreferenced(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    return parent.join(child.select(key).distinct(), key, "left_anti")
