"""Base sales plans at each grain used by the reports.

Sums of ``units_sold`` and ``cents`` ignore nulls and are null if there are no non-null values.

Where possible, plans pre-aggregate on the join key, so a hot key such as a best-selling track or
a guest account is one row before the join shuffle. Otherwise they use a skew-resistant lookup.
They join only the tables they need, because each inner join drops lines with orphaned foreign keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from tillroll.functions.money import to_cents, line_cents, summed, checked_multiply
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import month_of
from tillroll.operators.joins import lookup
from tillroll.sources.store import Store, shareable, shared


def line_amounts(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return units sold and revenue in cents for each batch or streaming invoice line."""
    measures = [col("quantity").alias("units_sold"), line_cents().alias("cents")]
    return lines.select("invoice_id", "track_id", *measures, *extra_cols)


def sum_columns(*measures: str) -> list[Column]:
    """Build a sum expression for each measure, aliased to its original column name."""
    return [
        (summed if name == "cents" else F.sum)(name).alias(name) for name in measures
    ]


def sales_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum units and cents by ``keys``, from sales at any finer grain."""
    return sales.groupBy(*keys).agg(*sum_columns("units_sold", "cents"))


def line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``n_lines``, units and cents by any of invoice id, track id, price and quantity."""
    measures = [count("*").alias("n_lines"), *sum_columns("units_sold", "cents")]
    return line_amounts(lines, "unit_price", "quantity").groupBy(*keys).agg(*measures)


@shareable
def line_counts(store: Store) -> DataFrame:
    """Return ``n_lines`` per track id, price and quantity."""
    totals = line_totals(store.invoice_lines, "track_id", "unit_price", "quantity")
    return totals.drop("units_sold", "cents")


def totals_by(store: Store, *keys: str) -> DataFrame:
    """Compute :func:`line_totals` by any keys of :func:`line_counts`, reusing it when shared."""
    if not store.shares(line_counts):
        return line_totals(store.invoice_lines, *keys)
    measures = [
        zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.sum(col("quantity") * col("n_lines")).alias("units_sold"),
        summed(checked_multiply(line_cents(), "n_lines")).alias("cents"),
    ]
    return line_counts(store).groupBy(*keys).agg(*measures)


@shareable
def invoice_summary(store: Store) -> DataFrame:
    """Return one row with the invoice count, first and last invoice dates, and cents billed."""
    return store.invoices.agg(
        count("*").alias("total_invoices"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
        summed(to_cents("total")).alias("billed_cents"),
    )


def best_selling_order(amount_col: str = "cents") -> list[Column | str]:
    """Return the sort order for track rankings, with ``track_id`` as the final tiebreaker."""
    return [desc(amount_col), desc("units_sold"), "track_name", "track_id"]


@shareable
def catalog_sales(store: Store) -> DataFrame:
    """Full outer join tracks (flagged ``listed``) with per-track line totals (flagged ``sold``).

    Each flag is true or null. Filtering on the flags lets Spark simplify the join to a left,
    right or inner join.
    """
    tracks = store.tracks.select(
        "track_id", "track_name", "album_id", "genre_id", "media_type_id"
    )
    totals = totals_by(store, "track_id").withColumnRenamed("track_id", "sold_id")
    sold = totals.withColumn("sold", lit(True))
    listed = tracks.withColumn("listed", lit(True))
    return sold.join(listed, col("sold_id") == col("track_id"), "full").drop("sold_id")


@shared
def sold_tracks(store: Store) -> DataFrame:
    """Return sales per catalog track with lines, including lines with no matching invoice."""
    return (
        catalog_sales(store)
        .filter(all_not_null("sold", "listed"))
        .drop("sold", "listed")
    )


def invoices_with_sales(store: Store) -> DataFrame:
    """Inner join invoices to their line totals, including lines with no matching track."""
    return line_totals(store.invoice_lines, "invoice_id").join(
        store.invoices, "invoice_id"
    )


@shareable
def invoice_sales(store: Store) -> DataFrame:
    """Select ``customer_id``, ``month`` index, units and cents from :func:`invoices_with_sales`."""
    month = month_of("invoice_date").alias("month")
    return invoices_with_sales(store).select(
        "customer_id", month, "units_sold", "cents"
    )


def customer_sales(store: Store, invoices: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate sales and ``n_invoices`` by matching customer and ``keys``, adding ``country``."""
    return (
        invoices.groupBy("customer_id", *keys)
        .agg(count("*").alias("n_invoices"), *sum_columns("units_sold", "cents"))
        .join(store.customers.select("customer_id", "country"), "customer_id")
    )


def customer_periods(
    store: Store, period_col: str, period_fn: Callable[[str], Column]
) -> DataFrame:
    """Return :func:`customer_sales` of dated invoices by day, month or year. Null cents are 0."""
    sales = customer_sales(
        store, invoices_with_sales(store), period_fn("invoice_date").alias(period_col)
    )
    return sales.filter(all_not_null(period_col)).fillna({"cents": 0})


def country_periods(
    store: Store, period_col: str, period_fn: Callable[[str], Column]
) -> DataFrame:
    """Sum cents of dated invoices by customer country and day, month or year. Null sums are 0."""
    return (
        customer_invoices(store, "invoice_date", "cents")
        .filter(all_not_null("invoice_date"))
        .groupBy("country", period_fn("invoice_date").alias(period_col))
        .agg(zeroifnull(summed("cents")).alias("cents"))
    )


@shared
def country_totals(store: Store) -> DataFrame:
    """Aggregate purchasing customers, invoices and cents by country, with null as its own group.

    Each invoice has one customer and each customer one country, so no distinct count is needed.
    """
    return (
        customer_sales(store, invoice_sales(store))
        .groupBy("country")
        .agg(count("*").alias("n_customers"), *sum_columns("n_invoices", "cents"))
    )


@shared
def month_totals(store: Store) -> DataFrame:
    """Aggregate invoices, units and cents by ``month`` index (null for undated invoices)."""
    return (
        invoice_sales(store)
        .groupBy("month")
        .agg(count("*").alias("n_invoices"), *sum_columns("units_sold", "cents"))
    )


def with_invoice(
    store: Store, lines: DataFrame, invoices: DataFrame, join_type: str = "inner"
) -> DataFrame:
    """Join invoice-level columns onto a line-level DataFrame."""
    hot_keys = store.hot_keys("invoice_lines")
    return lookup(lines, invoices, "invoice_id", join_type, hot_keys, store.portions())


def with_country(
    store: Store, invoices: DataFrame, join_type: str = "inner"
) -> DataFrame:
    """Add the customer's ``country`` to an invoice-level DataFrame."""
    customers = store.customers.select("customer_id", "country")
    return lookup(
        invoices, customers, "customer_id", join_type, store.hot_keys("invoices")
    )


def invoices_with_country(store: Store, join_type: str = "inner") -> DataFrame:
    """Return invoices with the customer's ``country``. A left join keeps unmatched invoices."""
    return with_country(store, store.invoices.drop("total"), join_type)


def customer_invoices(store: Store, *columns: str) -> DataFrame:
    """Return ``columns`` and ``country`` for :func:`invoices_with_sales` that match a customer."""
    return with_country(
        store, invoices_with_sales(store).select("customer_id", *columns)
    )


def invoiced_lines(store: Store, *invoice_cols: Column | str) -> DataFrame:
    """Return lines that match an invoice, adding ``invoice_cols`` such as the invoice month."""
    invoices = store.invoices.select("invoice_id", *invoice_cols)
    return with_invoice(store, line_amounts(store.invoice_lines), invoices)


def customer_lines(store: Store, *invoice_cols: Column | str) -> DataFrame:
    """Return lines that match an invoice and customer, adding ``invoice_cols`` such as country."""
    invoices = invoices_with_country(store).select("invoice_id", *invoice_cols)
    return with_invoice(store, line_amounts(store.invoice_lines), invoices)


@shareable
def country_track_sales(store: Store) -> DataFrame:
    """Sum units and cents of :func:`customer_lines` by country and track id."""
    return sales_by(customer_lines(store, "country"), "country", "track_id")
