"""Column expressions for classifying rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullifzero, signum, when

from tillroll.functions.money import to_decimal

ABC_BOUNDS = (50, 80)


def abc_class(
    running_col: str, total_col: str, bounds: tuple[int, int] = ABC_BOUNDS
) -> Column:
    """Return ``A`` or ``B`` if the cumulative percentage is within that class's bound, else ``C``.

    Shares are compared by cross-multiplication to avoid rounding. A zero total gives ``C``.
    """
    sign = signum(total_col).cast("int")
    scaled_running = to_decimal(running_col) * 100 * sign
    abs_total = to_decimal(nullifzero(F.abs(total_col)))
    a_bound, b_bound = bounds
    return (
        when(scaled_running <= abs_total * a_bound, "A")
        .when(scaled_running <= abs_total * b_bound, "B")
        .otherwise("C")
    )


def map_to_group(
    value_col: str, groups: Mapping[str, Collection], default: str
) -> Column:
    """Return the name of the first group that contains the value, or ``default``."""
    matches = [
        when(col(value_col).isin(*members), name) for name, members in groups.items()
    ]
    return coalesce(*matches, lit(default))
