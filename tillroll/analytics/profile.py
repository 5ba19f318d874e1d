"""Column profiling for exploring an unfamiliar store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tillroll.cluster.concurrency import run_concurrently
from tillroll.functions.nulls import all_not_null
from tillroll.functions.text import format_value
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import partitioned_aggregate
from tillroll.operators.portions import estimate_partition_count
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import Source, Store

_COLUMN_TYPES = dict.fromkeys(
    field.dataType for schema in STORE_TABLES.values() for field in schema
)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's distinct count, minimum, maximum and most frequent value.

    Nulls are ignored. Values are compared in their native type and then formatted as strings.
    Ties for ``top_value`` resolve to the lowest value.
    """
    store = Store.of(spark, source).check()
    return union_by_name(
        run_concurrently(
            spark,
            lambda dtype: _profile_columns_of_type(store, dtype),
            list(_COLUMN_TYPES),
        )
    )


def _profile_columns_of_type(store: Store, dtype: DataType) -> DataFrame:
    """Profile all columns of one data type in a shared shuffle of (column index, value) pairs."""
    columns, dfs = [], []
    for table, schema in STORE_TABLES.items():
        if names := [field.name for field in schema if field.dataType == dtype]:
            values = store.table(table).select(posexplode(array(*names)))
            dfs.append(
                values.selectExpr(f"pos + {len(columns)} AS column_no", "col AS value")
            )
            columns += [(table, name) for name in names]
    unpivoted = union_by_name(dfs).filter(all_not_null("value"))
    group_keys = ["column_no", "value"]
    value_counts = partitioned_aggregate(
        unpivoted,
        group_keys,
        estimate_partition_count(unpivoted),
        lambda df: df.groupBy(group_keys).count(),
    )
    # There are few distinct frequencies, so grouping by them leaves little to sort for the top value.
    by_frequency = value_counts.groupBy("column_no", "count").agg(
        count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # Null placeholder rows keep empty columns in the result without affecting the aggregates.
    placeholders = store.spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    table_name, column_name = (
        lit(list(names))[col("column_no")] for names in zip(*columns)
    )
    most_frequent = F.min(
        when(all_not_null("count"), struct((-col("count")).alias("rank"), "low"))
    )
    return (
        union_by_name([by_frequency, placeholders])
        .groupBy(table_name.alias("table_name"), column_name.alias("column_name"))
        .agg(
            zeroifnull(F.sum("n_values")).alias("n_distinct"),
            format_value(F.min("low"), dtype).alias("min_value"),
            format_value(F.max("high"), dtype).alias("max_value"),
            format_value(most_frequent["low"], dtype).alias("top_value"),
            zeroifnull(F.max("count")).alias("top_count"),
        )
    )
