"""Helpers for combining independent DataFrames without cross joins."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(single_row_dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])
