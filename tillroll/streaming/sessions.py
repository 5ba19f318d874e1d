"""Gap-based sessionization of each customer's invoices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
    sequence,
    unix_date,
    window,
)

from tillroll.cluster.scratch import new_scratch_path, temporary_stage
from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.pruning import covering_ranges
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable
from tillroll.streaming.runner import CATCH_UP, Pace


def stream_customer_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain customer sessions as invoices arrive. A gap over ``gap_minutes`` starts a new one.

    A late invoice can extend a stored session or merge two. Spark's session windows would have to
    drop such invoices or emit every session after every batch, so sessions are merged in the table.
    """
    table = live_sessions(spark, output or new_scratch_path(spark, "stream"))
    gap = expr(f"INTERVAL {gap_minutes:d} MINUTES")

    def process_batch(invoices: DataFrame, batch_id: int) -> None:
        # Invoices in the same tumbling window always share a session. Pre-aggregating bounds the
        # rows per customer by the number of windows, regardless of their invoice count.
        partial_sessions = (
            invoices.groupBy(
                "customer_id", window("invoice_date", f"{gap_minutes} minutes")
            )
            .agg(
                F.min("invoice_date").alias("session_start"),
                F.max("invoice_date").alias("session_end"),
                count("*").alias("n_invoices"),
                F.sum("total").alias("billed"),
            )
            .drop("window")
        )
        with temporary_stage(partial_sessions) as incoming:
            # A session's end time never decreases, so it is safe to filter before merging commits.
            candidates = table.read(batch_id, where=_session_gap_filter(incoming, gap))
            stored = candidates.join(incoming, "customer_id", "left_semi")
            date_cols = {
                "first_day": day_of("session_start"),
                "last_day": day_of("session_end"),
            }
            merged = _merge_sessions(stored, incoming, gap).withColumns(date_cols)
            table.upsert(merged, batch_id, deleted="absorbed")

    invoices = pace.read(Store.of(spark, source), "invoices").drop("invoice_id")
    sessions = pace.run(
        invoices.filter(all_not_null("customer_id", "invoice_date")),
        table,
        process_batch,
    )
    return sessions.drop("first_day", "last_day")


def live_sessions(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_customer_sessions`.

    It also stores each session's start and end dates, because Spark can skip Parquet pages by
    date but not by ``TIMESTAMP_NTZ``.
    """
    schema = f"""
        customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        n_invoices bigint, billed {MONEY_TYPE}, first_day date, last_day date
    """
    key = ["customer_id", "session_start"]
    return VersionedTable(
        spark, f"{output}/sessions", schema, key=key, sort_by=["session_start"]
    )


def _session_gap_filter(incoming: DataFrame, gap: Column) -> Column:
    """Build a predicate for sessions on dates within ``gap`` of an incoming session."""
    days = sequence(
        day_of(col("session_start") - gap), day_of(col("session_end") + gap)
    )
    epoch_days = incoming.select(explode(days).alias("day")).select(
        unix_date("day").alias("day")
    )
    overlap_predicates = [
        f"last_day >= date_from_unix_date({first}) AND first_day <= date_from_unix_date({last})"
        for first, last in covering_ranges(epoch_days, "day")
    ]
    return expr(" OR ".join(overlap_predicates) or "false")


def _merge_sessions(stored: DataFrame, incoming: DataFrame, gap: Column) -> DataFrame:
    """Return new and updated sessions, plus stored ones merged into them, flagged ``absorbed``."""
    start = col("session_start")
    customer_window = Window.partitionBy("customer_id").orderBy(start)
    max_prev_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("customer_id", "visit")
    return (
        union_by_name([stored.withColumn("was_stored", lit(True)), incoming])
        .withColumn("absorbed", ifnull(start <= max_prev_end + gap, lit(False)))
        .withColumn("visit", count_if(~col("absorbed")).over(customer_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "n_invoices": F.sum("n_invoices").over(session_window),
                "billed": F.sum("billed").over(session_window),
                "changed": bool_or(isnull("was_stored")).over(session_window),
                "loses_its_key": col("was_stored")
                & (start > F.min(start).over(session_window)),
            }
        )
        .filter(col("changed") & (~col("absorbed") | col("loses_its_key")))
    )
