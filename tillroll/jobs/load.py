"""Ingestion jobs: load the store tables and parse invoices uploaded as text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    split,
    trim,
    when,
)

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import lookup
from tillroll.plans.views import define_tables
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

# Validation patterns for the fields of an uploaded invoice, in field order.
_ID_PATTERN = r"[0-9]{1,18}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FIELD_PATTERNS = {
    "invoice_id": _ID_PATTERN,
    "customer_id": _ID_PATTERN,
    "invoice_date": rf"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?",
    "total": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
}


def dataset_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the nine store tables, register them as SQL views, and count each column's nulls.

    A missing location, table or column raises ``StoreError`` before any data is read.
    """
    store = Store.of(spark, source).check()
    define_tables(spark, store)
    return union_by_name(
        _profile_nulls(name, store.table(name)) for name in STORE_TABLES
    )


def invoice_text_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load ``invoice_uploads`` into the loaded invoices table and quarantine invalid lines.

    Returns every upload with its parsed values and a status: ``loaded``, ``superseded`` by a later
    valid upload of the same invoice, or the first error among ``bad_shape``, ``bad_id``,
    ``bad_date`` and ``bad_total``. Invalid lines never fail the load, and a rerun overwrites both
    tables (see :func:`get_loaded_invoices_table` and :func:`get_quarantine_table`).
    """
    output = output or new_scratch_path(spark, "uploads")
    parsed = stage(_parse_uploads(Store.of(spark, source).invoice_uploads))
    duplicate_invoices = (
        parsed.filter(col("fault").isNull())
        .groupBy("invoice_id")
        .agg(F.max("upload_id").alias("latest_upload"), count("*").alias("n_uploads"))
        .filter(col("n_uploads") > 1)
    )
    superseded_status = when(col("upload_id") < col("latest_upload"), "superseded")
    uploads = lookup(
        parsed, stage(duplicate_invoices), "invoice_id", "left"
    ).withColumn("status", coalesce("fault", superseded_status, lit("loaded")))
    invalid_uploads = parsed.filter(all_not_null("fault")).withColumnRenamed(
        "fault", "status"
    )
    df_by_table = {
        get_loaded_invoices_table(spark, output): uploads.filter(
            col("status") == "loaded"
        ),
        get_quarantine_table(spark, output): invalid_uploads,
    }
    run_concurrently(
        spark, lambda table: table.replace(df_by_table[table]), df_by_table
    )
    return uploads.select("upload_id", "status", *_FIELD_PATTERNS)


def get_loaded_invoices_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of each invoice's latest valid upload, with the ``invoices`` schema."""
    return VersionedTable(spark, f"{output}/loaded_invoices", STORE_TABLES["invoices"])


def get_quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of rejected uploads, with their raw text and rejection reason."""
    schema = "upload_id bigint, csv_line string, status string"
    return VersionedTable(spark, f"{output}/quarantined_uploads", schema)


def _profile_nulls(name: str, df: DataFrame) -> DataFrame:
    null_counts = [count_if(isnull(column)).alias(column) for column in df.columns]
    return (
        df.agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", None, "column_name", "null_count")
        .select(lit(name).alias("table_name"), "column_name", "row_count", "null_count")
    )


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns. Invalid lines get a ``fault`` and keep the raw text."""
    fields = col("fields")
    raw_values = {
        name: trim(get(fields, index)) for index, name in enumerate(_FIELD_PATTERNS)
    }
    typed_values = {
        name: when(
            raw_values[name].rlike(rf"\A{pattern}\z"), raw_values[name]
        ).try_cast(STORE_TABLES["invoices"][name].dataType)
        for name, pattern in _FIELD_PATTERNS.items()
    }

    def is_malformed(name: str) -> Column:
        return isnull(name) & (raw_values[name] != "")

    error_code = (
        when(
            fields.isNull() | (array_size(fields) != len(_FIELD_PATTERNS)), "bad_shape"
        )
        .when(isnull("invoice_id") | is_malformed("customer_id"), "bad_id")
        .when(is_malformed("invoice_date"), "bad_date")
        .when(is_malformed("total"), "bad_total")
    )
    is_valid = isnull("fault")
    return (
        uploads.withColumn("fields", split("csv_line", ","))
        .withColumns(typed_values)
        .withColumn("fault", error_code)
        .select(
            "upload_id",
            "fault",
            when(~is_valid, col("csv_line")).alias("csv_line"),
            *[when(is_valid, col(name)).alias(name) for name in _FIELD_PATTERNS],
        )
    )
