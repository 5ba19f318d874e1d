"""Shuffle partition counts that scale with the input size.

Adaptive execution sizes tasks by compressed bytes, and never exceeds the shuffle partition count.
Narrow rows need many times their compressed size in a sort or a hash table, so such tasks spill.
"""

import math

from pyspark.sql import DataFrame, SparkSession

# Parquet bytes per task, as a share of the advisory partition size: about a million invoice lines.
_STORED_SHARE = 1 / 8


def estimate_partition_count(df: DataFrame, growth: int = 1) -> int | None:
    """Estimate a partition count from the input size, if each row expands to ``growth`` rows.

    Returns ``None`` to defer to Spark when the size is unknown or one task per core is enough.
    """
    spark, sizes = df.sparkSession, input_sizes(df)
    if max(sizes) >= _get_conf_bytes(spark, "spark.sql.defaultSizeInBytes"):
        return None
    target_bytes = max(
        _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        * _STORED_SHARE,
        _get_conf_bytes(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        ),
    )
    n_partitions = math.ceil(sum(sizes) * growth / target_bytes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        n_partitions
        if n_partitions > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    df: DataFrame, n_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if ``n_partitions`` is set.

    Subsequent joins and aggregations on those keys reuse the partitioning.
    """
    return df.repartition(n_partitions, *keys) if n_partitions else df


def input_sizes(df: DataFrame) -> list[int]:
    """Return Spark's size estimate, in bytes, for each input table of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    parse = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse(spark.conf.get(conf_key))
