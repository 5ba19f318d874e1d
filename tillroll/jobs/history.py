"""Build an SCD Type 2 history of invoice lines for reproducible point-in-time reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.operators.combine import union_by_name
from tillroll.operators.ordered import running_by_key
from tillroll.plans.changes import LINE_VALUES
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

_LINE_KEY = "invoice_line_id"


def invoice_line_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each line's versions with their validity intervals, and return them.

    An existing line is version 1, with no start time. Each change, in ``change_id`` order, closes
    the current version and opens a new one unless it is a delete. ``valid_from`` is the running
    maximum of ``changed_at``, so it never decreases within a line. A rerun overwrites the history.
    """
    store = Store.of(spark, source)
    lines = store.invoice_lines
    changes = stage(store.invoice_line_changes.distinct())
    changed_keys = changes.select(_LINE_KEY).distinct()
    starts_version = ~col("change_type").eqNullSafe("delete")
    running_aggregates = {
        "event_no": (F.sum, lit(1)),
        "version_no": (F.sum, starts_version.cast("int")),
        "valid_from": (F.max, col("changed_at")),
    }
    events = union_by_name([lines.join(changed_keys, _LINE_KEY, "left_semi"), changes])
    events = stage(running_by_key(events, _LINE_KEY, ["change_id"], running_aggregates))
    end_times = events.selectExpr(
        _LINE_KEY, "event_no - 1 AS event_no", "valid_from AS valid_to"
    )
    versions = events.filter(starts_version).join(
        end_times, [_LINE_KEY, "event_no"], "left"
    )
    unchanged_lines = lines.join(changed_keys, _LINE_KEY, "left_anti").withColumn(
        "version_no", lit(1)
    )

    history = get_line_history_table(
        spark, output or new_scratch_path(spark, "history")
    )
    history.replace(union_by_name([unchanged_lines, versions]))
    return history.read()


def get_line_history_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the line history table. A null ``valid_from`` or ``valid_to`` means unbounded."""
    schema = """
        invoice_line_id bigint, version_no bigint, change_id bigint, invoice_id bigint,
        track_id bigint, unit_price decimal(12,2), quantity int,
        valid_from timestamp_ntz, valid_to timestamp_ntz
    """
    return VersionedTable(spark, f"{output}/line_history", schema)


def read_lines_as_of(
    spark: SparkSession, output: str, timestamp: datetime
) -> DataFrame:
    """Return ``invoice_lines`` as of ``timestamp``, as a DataFrame to pass to a :class:`Store`."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return (
        get_line_history_table(spark, output)
        .read()
        .filter(has_started & not_expired)
        .select(_LINE_KEY, *LINE_VALUES)
    )
