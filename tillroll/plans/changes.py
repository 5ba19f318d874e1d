"""Change data capture (CDC) processing for invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

LINE_VALUES = ["invoice_id", "track_id", "unit_price", "quantity"]

# Output schema of :func:`latest_changes`.
LINE_STATE = """
    invoice_line_id bigint, last_change_id bigint, changed_at timestamp_ntz, is_deleted boolean,
    invoice_id bigint, track_id bigint, unit_price decimal(12,2), quantity int, n_changes bigint
"""


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each invoice line in a batch or streaming change log.

    The highest ``change_id`` takes precedence regardless of row order. Deleted lines have null
    value columns. ``n_changes`` is the number of change records for the line.
    """
    is_delete = col("change_type") == "delete"
    return changes.groupBy("invoice_line_id").agg(
        F.max("change_id").alias("last_change_id"),
        max_by("changed_at", "change_id").alias("changed_at"),
        max_by(is_delete, "change_id").alias("is_deleted"),
        *[max_by(when(~is_delete, col(c)), "change_id").alias(c) for c in LINE_VALUES],
        count("*").alias("n_changes"),
    )


def apply_line_changes(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`latest_changes` to invoice lines."""
    unchanged = lines.join(states, "invoice_line_id", "left_anti")
    return unchanged.unionByName(
        states.filter(~col("is_deleted")).select(lines.columns)
    )
