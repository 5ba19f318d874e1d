"""Data quality audit that separates flagged invoice lines from clean ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    ifnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.joins import HotKeys, lookup
from tillroll.plans.changes import LINE_VALUES
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

FAULTS = ("no_invoice", "no_track", "no_amount", "price_mismatch", "repeated")


def invoice_line_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each invoice line to the audit table as flagged or clean, and return the failed checks.

    A line is flagged if its invoice or track is missing, its price or quantity is null, its price
    differs from the catalog price, or it duplicates a line with a lower id on the same invoice.
    Zero and negative amounts are valid. See :func:`get_audited_lines_table` for the output table.
    """
    store = Store.of(spark, source)
    # Wrap the values in a struct to make the join on them null-safe.
    dedup_key = struct(*LINE_VALUES).alias("content")
    lines = store.invoice_lines.select("*", dedup_key)
    duplicate_groups = stage(
        lines.filter(all_not_null("invoice_id"))
        .groupBy(*LINE_VALUES)
        .agg(F.min("invoice_line_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(dedup_key, "original_id")
    )
    invoices = store.invoices.select("invoice_id", lit(True).alias("invoice_found"))
    tracks = store.tracks.select(
        "track_id",
        lit(True).alias("track_found"),
        col("unit_price").alias("catalog_price"),
    )
    enriched_lines = lines
    hot_keys = HotKeys(lines, "content", "invoice_id", "track_id")
    for lookup_df, join_key in [
        (duplicate_groups, "content"),
        (invoices, "invoice_id"),
        (tracks, "track_id"),
    ]:
        enriched_lines = lookup(
            enriched_lines, lookup_df, join_key, "left", hot_keys
        ).drop("content")

    flag_columns = {
        "no_invoice": isnull("invoice_found"),
        "no_track": isnull("track_found"),
        "no_amount": isnull("unit_price") | isnull("quantity"),
        "price_mismatch": ifnull(col("unit_price") != col("catalog_price"), lit(False)),
        "repeated": ifnull(col("invoice_line_id") > col("original_id"), lit(False)),
    }
    outcome = when(greatest(*FAULTS), "flagged").otherwise("clean")
    audit_table = get_audited_lines_table(
        spark, output or new_scratch_path(spark, "audit")
    )
    audit_table.replace(
        enriched_lines.withColumns(flag_columns).withColumn("outcome", outcome)
    )
    return (
        audit_table.read()
        .filter(col("outcome") == "flagged")
        .select("invoice_line_id", *FAULTS)
    )


def get_audited_lines_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of all lines and their audit flags, partitioned by ``outcome``.

    One write commits both ``outcome=flagged`` and ``outcome=clean``, so they are always consistent.
    """
    flag_fields = [StructField(name, BooleanType()) for name in FAULTS]
    schema = StructType([*STORE_TABLES["invoice_lines"], *flag_fields]).add(
        "outcome", "string"
    )
    return VersionedTable(
        spark, f"{output}/audited_lines", schema, partition_by=["outcome"]
    )
