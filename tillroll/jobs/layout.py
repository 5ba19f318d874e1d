"""Bucket a large store's tables for repeated reporting."""

from pyspark.sql import SparkSession

from tillroll.cluster.concurrency import run_concurrently
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store

# The join key that each large table is bucketed by.
_BUCKET_KEYS = {
    "invoice_lines": "invoice_id",
    "invoices": "invoice_id",
    "customers": "customer_id",
    "tracks": "track_id",
}


def bucket_store(
    spark: SparkSession, source: Source, database: str, num_buckets: int
) -> Store:
    """Copy the nine tables into a catalog database, bucketing the large ones, and return the copy.

    Lines and invoices are co-bucketed, so the country and month reports shuffle neither. Each
    bucket is read by one task: choose ``num_buckets`` to give a few gigabytes per bucket, and skip
    bucketing if individual invoices are larger than that. Fails if a table already exists.
    """
    store = Store.of(spark, source).check()

    def copy_table(name: str) -> None:
        df = store.table(name)
        key = _BUCKET_KEYS.get(name)
        writer = df.write
        if key is not None:
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    run_concurrently(spark, copy_table, STORE_TABLES)
    return Store.from_catalog(spark, database)
