"""Matching refunds to their original purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, struct, when

from tillroll.cluster.scratch import stage
from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import running_by_key
from tillroll.plans.sales import with_invoice
from tillroll.sources.store import Source, Store


def refund_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each refund to the customer's latest purchase of that track as of the refund time.

    Refunds have a negative quantity and purchases a positive one. Timestamp ties resolve to the
    highest line id, and several refunds can match the same purchase. A refund with a null
    customer, track or date is left unmatched.
    """
    store = Store.of(spark, source)
    lines = store.invoice_lines.filter(col("quantity") != 0)
    lines = stage(
        with_invoice(store, lines, store.invoices.drop("total"), "left")
    ).withColumns(
        {"pair": struct("customer_id", "track_id"), "is_refund": col("quantity") < 0}
    )
    refunds = lines.filter("is_refund")
    is_purchase = ~col("is_refund") & all_not_null(
        "customer_id", "track_id", "invoice_date"
    )
    purchases = lines.filter(is_purchase)
    candidates = lookup(
        purchases, stage(refunds.select("pair").distinct()), "pair", "left_semi"
    )

    # As-of join: a running max in time order avoids joining each refund to all of its purchases.
    purchase = when(
        is_purchase, struct("invoice_date", "invoice_line_id", "unit_price")
    )
    sort_keys = ["invoice_date", "is_refund", "invoice_line_id"]
    days_since_purchase = date_diff(
        day_of("invoice_date"), day_of("match.invoice_date")
    )
    return (
        running_by_key(
            refunds.unionByName(candidates),
            "pair",
            sort_keys,
            {"match": (F.max, purchase)},
        )
        .filter("is_refund")
        .select(
            "invoice_line_id",
            "customer_id",
            "track_id",
            col("invoice_date").alias("refunded_at"),
            col("match.invoice_line_id").alias("purchase_line_id"),
            col("match.invoice_date").alias("purchased_at"),
            days_since_purchase.cast("bigint").alias("days_after"),
            (col("unit_price") - col("match.unit_price"))
            .cast(MONEY_TYPE)
            .alias("price_difference"),
        )
    )
