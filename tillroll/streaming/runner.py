"""Run streaming queries that write to versioned tables."""

import contextlib
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillroll.sources.store import Store
from tillroll.sources.tables import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEDUP_SALT_BUCKETS = 256
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    If ``every`` is set, for example to ``"1 minute"``, the job polls for new files at that interval
    until it is stopped. ``files_per_batch`` overrides ``bytes_per_batch``.
    """

    every: str | None = None
    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None

    def read(self, store: Store, table: str) -> DataFrame:
        """Read a store table as a stream with the configured batch size limit."""
        if self.files_per_batch is not None:
            return store.stream(table, maxFilesPerTrigger=self.files_per_batch)
        return store.stream(table, maxBytesPerTrigger=self.bytes_per_batch)

    def run(
        self,
        stream: DataFrame,
        table: VersionedTable,
        on_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Pass each batch's new or updated rows to ``on_batch``, then return ``table``'s contents.

        After a failure, the last batch is replayed with the same id and the same rows.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .trigger(**trigger)
        )
        with _temporary_state_settings(table.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return table.read()


CATCH_UP = Pace()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row to arrive.

    Rows are deduplicated within salt buckets first, so a hot key does not overload a single task.
    """
    salted = stream.withColumn("lane", spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return salted.dropDuplicates([key, "lane"]).dropDuplicates([key]).drop("lane")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for a streaming query.

    State that never expires outgrows the heap, so use RocksDB unless the session overrides it.
    Every state partition is committed in every batch, so fixed-size clusters are capped at two
    partitions per core. The checkpoint pins the partition count from the first run.
    """
    settings = {
        name: spark.conf.get(name, value) for name, value in _ROCKSDB_SETTINGS.items()
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        max_partitions = 2 * spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions)
        )
    return settings


@contextlib.contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store settings while a query starts.

    A query copies the session's settings on startup, so they can be restored right afterwards.
    """
    with _query_start_lock:
        settings = _state_settings(spark)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
