"""Growth rates, moving averages and gap filling for time series with one row per period.

The number of calendar periods bounds each series, so a plain window is safe at any data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from tillroll.functions.money import checked_subtract, divide_money, percent, summed


def growth_percent(amount_col: str, window: WindowSpec, rows_back: int = 1) -> Column:
    """Return the percent change from the lagged value, or null if that is missing or zero."""
    previous = lag(amount_col, rows_back).over(window)
    return percent(checked_subtract(amount_col, previous), previous)


def cumulative(amount_col: str, window: WindowSpec) -> Column:
    """Return the running total up to and including the current row."""
    return summed(amount_col, window.rowsBetween(Window.unboundedPreceding, 0))


def trailing_mean(cents_col: str, window: WindowSpec, window_size: int) -> Column:
    """Return the moving average of the last ``window_size`` rows as money, ignoring nulls."""
    frame = window.rowsBetween(1 - window_size, 0)
    return divide_money(summed(cents_col, frame), count(cents_col).over(frame))


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    through: Column | None = None,
) -> DataFrame:
    """Fill in each group's missing periods, from its first period to its last or to ``through``.

    Periods are dates or integers. All other non-grouping columns must be numeric and are 0 in the
    added rows. Each row is exploded up to the next row's period, avoiding a calendar table join.
    """
    start = col(period_col)
    next_period = lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    end = coalesce(next_period - 1, start if through is None else through)
    measures = [name for name in df.columns if name not in (*group_cols, period_col)]
    return (
        df.withColumn("_end", end)
        .withColumn("_period", explode(sequence(start, "_end")))
        .select(
            *group_cols,
            col("_period").alias(period_col),
            *[
                when(col("_period") == start, col(c)).otherwise(0).alias(c)
                for c in measures
            ],
        )
    )
