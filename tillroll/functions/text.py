"""Name normalization and string formatting of report values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    lower,
    regexp_replace,
    substring_index,
    trim,
)
from pyspark.sql.types import DataType, TimestampNTZType


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and normalize its whitespace. Accents and Unicode form are preserved."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n]+", " "))


def format_value(value: Column, dtype: DataType) -> Column:
    """Format a value for display, truncating ``timestamp_ntz`` values to the second."""
    text = value.cast("string")
    return (
        substring_index(text, ".", 1) if isinstance(dtype, TimestampNTZType) else text
    )


def format_listing_line(df: DataFrame) -> Column:
    """Format each row as a ``|``-delimited line, applying :func:`format_value` to every column."""
    values = [format_value(df[field.name], field.dataType) for field in df.schema]
    return array_join(array(*values), "|", null_replacement="")
