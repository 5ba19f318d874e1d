"""SparkSession defaults tuned for this library. Any other session also works."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Most joins here are one-to-one, so prefer a shuffled hash join to avoid the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parallelize small tables and shuffles across all cores. Large ones are not affected.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One sketch per genre and month fits in memory, so avoid the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Reports share most of their stages, so cache the generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextlib.contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
