"""Running totals, ranks and consecutive runs over ordered data too large for one task.

A window function processes each window partition in a single task. These operators instead
range-partition the data into roughly equal ranges, compute within each range, and carry only
aggregates forward to later ranges. There is about one aggregate row per shuffle partition,
regardless of the input size, so the aggregates are broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.money import checked_add, summed
from tillroll.functions.nulls import all_not_null
from tillroll.operators.ranking import Order

RANGE_ID = "_slice"

_START = Window.unboundedPreceding
_ROWS_PER_PARTITION_ID = 2**33


def index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _ROWS_PER_PARTITION_ID


def running_totals(
    df: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` columns for each amount, treating null as 0.

    ``order`` must have no ties. ``group`` is intended for a few large groups with non-null keys;
    for many small groups, a regular window is sufficient.
    """
    return running_totals_across_ranges(
        stage(_partition_by_range(df, [*group, *order])), order, amounts, group
    )


def running_totals_across_ranges(
    partitioned_df: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_totals` on materialized rows whose ``RANGE_ID`` follows ``order``."""
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    group_window = Window.partitionBy(*group)
    prior_ranges_window = group_window.orderBy(RANGE_ID).rowsBetween(_START, -1)
    in_range_window = (
        Window.partitionBy(*group, RANGE_ID).orderBy(*order).rowsBetween(_START, 0)
    )

    carryover_df = (
        partitioned_df.groupBy(*group, RANGE_ID)
        .agg(*[summed(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *group,
            RANGE_ID,
            *[
                summed(name, prior_ranges_window).alias(f"running_{name}")
                for name in amounts
            ],
            *[summed(name, group_window).alias(f"total_{name}") for name in amounts],
        )
    )
    running_cols = {
        f"running_{name}": checked_add(
            zeroifnull(f"running_{name}"), summed(amount, in_range_window)
        )
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(broadcast(carryover_df), [*group, RANGE_ID])
        .withColumns(running_cols)
        .drop(RANGE_ID)
    )


def running_by_key(
    df: DataFrame,
    key: str,
    order: Order,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add a cumulative aggregate (sum, minimum or maximum) per key for each measure.

    Supports any number of non-null keys. ``order`` must have no ties within a key.
    """
    partitioned_df = stage(_partition_by_range(df, [key, *order]))
    prior_ranges_window = (
        Window.partitionBy(key).orderBy(RANGE_ID).rowsBetween(_START, -1)
    )
    # Only a key that spans a range boundary needs a carryover row, so each range has at most one.
    carryover_df = (
        partitioned_df.groupBy(key, RANGE_ID)
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()])
        .withColumns(
            {
                name: agg_fn(name).over(prior_ranges_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .withColumn("goes_on", count("*").over(prior_ranges_window) > 0)
        .filter("goes_on")
        .drop("goes_on")
    )
    in_range_window = (
        Window.partitionBy(key, RANGE_ID)
        .orderBy("_is_row", *order)
        .rowsBetween(_START, 0)
    )
    value_cols = {name: value for name, (_, value) in measures.items()}
    return (
        partitioned_df.withColumns(value_cols | {"_is_row": lit(True)})
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(in_range_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter("_is_row")
        .drop(RANGE_ID, "_is_row")
    )


def value_runs(
    df: DataFrame, key: str, time: str, tie_break: str, value: str
) -> DataFrame:
    """Collapse each key's time-ordered rows into runs of equal values. Inputs must be non-null.

    Returns ``key``, ``run_no`` (starting at 1), ``value``, ``previous_value``, ``run_start``,
    ``run_end`` and ``run_length``.
    """
    in_range_window = Window.partitionBy(key, RANGE_ID).orderBy(time, tie_break)
    change_count = count_if(col(value) != col("previous_value"))
    partial_runs_df = stage(
        _partition_by_range(
            df.select(key, time, tie_break, value), [key, time, tie_break]
        )
        .withColumn("previous_value", lag(value).over(in_range_window))
        .withColumn(
            "changes", change_count.over(in_range_window.rowsBetween(_START, 0))
        )
        .groupBy(key, RANGE_ID, "changes", value)
        .agg(
            F.max(nullif("previous_value", value)).alias("previous_value"),
            F.min(time).alias("run_start"),
            F.max(time).alias("run_end"),
            count("*").alias("run_length"),
        )
    )

    # At most one key spans each range boundary.
    cross_range_window = Window.partitionBy(key).orderBy(RANGE_ID)
    prior_change_count = F.sum("changes").over(
        cross_range_window.rowsBetween(_START, -1)
    )
    boundary_change_count = count_if(col("opening") != col("carried")).over(
        cross_range_window
    )
    boundaries_df = (
        partial_runs_df.groupBy(key, RANGE_ID)
        .agg(
            F.max("changes").alias("changes"),
            min_by(value, "changes").alias("opening"),
            max_by(value, "changes").alias("closing"),
        )
        .withColumn("carried", lag("closing").over(cross_range_window))
        .select(
            key,
            RANGE_ID,
            "carried",
            (prior_change_count + boundary_change_count).alias("offset"),
        )
        .filter(all_not_null("carried"))
    )

    previous_run_value = coalesce("previous_value", nullif("carried", value))
    return (
        partial_runs_df.join(broadcast(boundaries_df), [key, RANGE_ID], "left")
        .groupBy(
            key, (zeroifnull("offset") + col("changes") + 1).alias("run_no"), value
        )
        .agg(
            F.max(previous_run_value).alias("previous_value"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
        )
    )


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``RANGE_ID``.

    Range boundaries are sampled, so the result must be materialized before it is read twice.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())
