"""Reconciliation of invoice totals against invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from tillroll.functions.money import to_cents, line_cents, cents_to_money, summed
from tillroll.functions.nulls import all_not_null
from tillroll.operators.combine import union_by_name


def invoice_statuses(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the invoice total, line revenue and status for each invoice id in either input.

    ``status`` is the first that applies of ``no_invoice``, ``no_lines``, ``unknown`` (an amount is
    null), ``differs`` and ``matched``. The inputs are unioned and aggregated instead of joined.
    This needs a single shuffle of partial sums and, when streaming, keeps one state row per
    invoice however late either input arrives.
    """
    combined = union_by_name(
        [
            invoices.select(
                "invoice_id", lit(1).alias("header"), to_cents("total").alias("billed")
            ),
            lines.select(
                "invoice_id", lit(1).alias("line"), line_cents().alias("earned")
            ),
        ]
    )
    billed_cents = summed("billed")
    revenue_cents = summed("earned")
    status = (
        when(count("header") == 0, "no_invoice")
        .when(count("line") == 0, "no_lines")
        .when(billed_cents == revenue_cents, "matched")
        .when(billed_cents != revenue_cents, "differs")
        .otherwise("unknown")
    )
    return (
        combined.filter(all_not_null("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            status.alias("status"),
            count("line").alias("n_lines"),
            cents_to_money(billed_cents).alias("invoice_total"),
            cents_to_money(revenue_cents).alias("line_revenue"),
        )
    )
