"""Calendar periods for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_date,
    pmod,
    substring_index,
    to_date,
    year,
)


def day_of(moment: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(moment)


def month_of(moment: Column | str) -> Column:
    """Convert a timestamp to a sequential month index, so that months can be added and subtracted."""
    return year(moment) * 12 + F.month(moment) - 1


def year_of(moment: Column | str) -> Column:
    """Return the calendar year of a date or timestamp."""
    return year(moment).cast("bigint")


def month_start_date(month: Column | str) -> Column:
    """Convert a month index to the first day of that month."""
    month_index = col(month) if isinstance(month, str) else month
    return make_date(floor(month_index / 12), pmod(month_index, 12) + 1, lit(1))


def format_month(month: Column | str) -> Column:
    """Format a month index as ``YYYY-MM``."""
    return substring_index(month_start_date(month).cast("string"), "-", 2)
