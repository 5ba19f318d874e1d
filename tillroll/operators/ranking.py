"""Global and per-group top-k operators that avoid a full sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps ``k`` candidates, and only those are merged.

    A row's rank depends only on the preceding rows, so ranks can be computed on this small result.
    """
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order_by: Order,
    rank_as: str | None = None,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group or, with ``keep_ties``, all rows ranked at most ``k``.

    Filtering directly on the rank lets Spark apply the group limit within each task before the
    shuffle. A very large group therefore sends only ``k`` rows per task to its final ranking.
    """
    rank = F.rank() if keep_ties else row_number()
    ranked = df.withColumn(
        "_rank", rank.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("_rank") <= k)
    if rank_as is not None:
        top_rows = top_rows.withColumn(rank_as, col("_rank").cast("bigint"))
    return top_rows.drop("_rank")
