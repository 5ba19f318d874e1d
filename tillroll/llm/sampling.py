"""Deterministic, size-bounded sampling for classifier training and initial estimates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import top_k_per_group

_HASH_RANGE = 2**52


def sample_per_group(
    df: DataFrame, group_col: str, key: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null group, by the hash of ``key``.

    The sample is independent of partitioning and row order. ``weight`` is the number of input rows
    that each sampled row represents.
    """
    non_null_df = df.filter(all_not_null(group_col))
    aggs = count("*").alias("weight"), approx_count_distinct(key).alias("n_keys")
    group_counts = stage(non_null_df.groupBy(group_col).agg(*aggs))
    hash_fraction = pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE
    # Prefilter to likely top-k rows to bound the shuffle for any group size. Duplicate keys share a
    # hash, so the cutoff uses the distinct key count, with a margin for its approximation error.
    is_candidate = (
        hash_fraction * col("n_keys") < 1.3 * sample_size + 10 * sample_size**0.5
    )
    candidates = (
        lookup(non_null_df, group_counts, group_col)
        .filter(is_candidate)
        .drop("n_keys")
        .distinct()
    )
    weight = greatest(col("weight") / sample_size, lit(1.0))
    return top_k_per_group(
        candidates, [group_col], sample_size, [hash_fraction, key]
    ).withColumn("weight", weight)


def sort_into_single_partition(sample: DataFrame, key: str) -> DataFrame:
    """Sort a bounded sample into one partition so that model fitting is reproducible."""
    return sample.repartition(1).sortWithinPartitions(key, "label")
