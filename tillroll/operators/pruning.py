"""Range filters that prune the scan of a large table to the keys of a small batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint

from tillroll.functions.nulls import all_not_null

_RANGE_BUCKETS = 32


def covering_ranges(df: DataFrame, value_col: str) -> list[tuple[int, int]]:
    """Return a few ranges that cover all values of an integer column. Scans ``df`` twice.

    Each range spans only the values in its bucket, so outliers do not widen the other ranges.
    """
    values = df.filter(all_not_null(value_col)).select(col(value_col).alias("value"))
    width = values.agg(
        (F.max("value").cast("double") - F.min("value")) / _RANGE_BUCKETS + 1
    ).scalar()
    buckets = values.withColumn("part", rint(col("value") / width)).groupBy("part")
    return sorted(
        row[1:] for row in buckets.agg(F.min("value"), F.max("value")).collect()
    )


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all keys in ``df``.

    The predicate is pushed down to the scan, so only a few files or pages are read from a table
    roughly sorted by ``key``. Any other table is scanned in full, as it would be without it.
    """
    predicates = [
        f"{key} BETWEEN {low}L AND {high}L" for low, high in covering_ranges(df, key)
    ]
    return expr(" OR ".join(predicates) or "false")
