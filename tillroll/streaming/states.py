"""Streaming jobs that maintain invoice statuses, latest line states and genre rankings.

Spark's state store holds one row per key, and each batch upserts only the keys that it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillroll.cluster.scratch import new_scratch_path
from tillroll.functions.money import MONEY_TYPE, cents_to_money
from tillroll.functions.nulls import all_not_null
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.catalog import with_genre
from tillroll.plans.changes import LINE_STATE, latest_changes
from tillroll.plans.reconciliation import invoice_statuses
from tillroll.plans.sales import line_amounts, best_selling_order, sales_by
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable
from tillroll.streaming.runner import CATCH_UP, Pace, deduplicate_stream


def stream_invoice_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Reconcile each invoice's total against its lines as both arrive in any order."""
    store = Store.of(spark, source)
    table = live_invoice_statuses(spark, output or new_scratch_path(spark, "stream"))
    statuses = invoice_statuses(
        pace.read(store, "invoices"), pace.read(store, "invoice_lines")
    )
    return pace.run(statuses, table, table.upsert)


def stream_line_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the latest state of each changed line, handling late and duplicate changes."""
    table = live_line_states(spark, output or new_scratch_path(spark, "stream"))
    changes = pace.read(Store.of(spark, source), "invoice_line_changes")
    return pace.run(
        latest_changes(deduplicate_stream(changes, "change_id")), table, table.upsert
    )


def stream_genre_leaders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    n: int = 3,
) -> DataFrame:
    """Maintain the ``n`` best-selling tracks per non-null genre as invoice lines arrive.

    Each batch ranks only the current leaders and the tracks it changed. A refund can drop a leader
    below any other track, so totals for all tracks are stored to allow a full re-rank. Tracks and
    genres are static tables.
    """
    store = Store.of(spark, source)
    table = live_genre_leaders(spark, output or new_scratch_path(spark, "stream"))
    totals_schema = f"track_id bigint, units_sold bigint, revenue {MONEY_TYPE}"
    totals = VersionedTable(
        spark, f"{table.path}/_track_totals", totals_schema, key=["track_id"]
    )
    tracks = with_genre(
        store, store.tracks.select("track_id", "track_name", "genre_id"), "inner"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed = totals.upsert(
            batch.withColumn("revenue", cents_to_money("cents")), batch_id
        )
        leaders = table.read(before=batch_id).select(changed.columns)
        if _any_leader_declined(leaders, changed):
            candidates = totals.read()
        else:
            candidates = changed.unionByName(
                leaders.join(changed, "track_id", "left_anti")
            )
        enriched = candidates.join(tracks.filter(all_not_null("genre")), "track_id")
        sort_order = best_selling_order("revenue")
        table.replace(
            top_k_per_group(enriched, ["genre"], n, sort_order, "genre_rank"), batch_id
        )

    lines = line_amounts(pace.read(store, "invoice_lines"))
    return pace.run(sales_by(lines, "track_id"), table, process_batch)


def live_invoice_statuses(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_invoice_reconciliation`."""
    schema = f"""
        invoice_id bigint, status string, n_lines bigint,
        invoice_total {MONEY_TYPE}, line_revenue {MONEY_TYPE}
    """
    return VersionedTable(
        spark, f"{output}/invoice_statuses", schema, key=["invoice_id"]
    )


def live_line_states(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_line_changes`."""
    return VersionedTable(
        spark, f"{output}/line_states", LINE_STATE, key=["invoice_line_id"]
    )


def live_genre_leaders(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`stream_genre_leaders`."""
    schema = f"""
        genre string, genre_rank bigint, track_id bigint, track_name string,
        units_sold bigint, revenue {MONEY_TYPE}
    """
    return VersionedTable(spark, f"{output}/genre_leaders", schema)


def _any_leader_declined(leaders: DataFrame, changed: DataFrame) -> bool:
    sort_key = struct("revenue", "units_sold")
    previous = leaders.select("track_id", sort_key.alias("earlier"))
    return (
        not changed.join(previous, "track_id")
        .filter(sort_key < col("earlier"))
        .isEmpty()
    )
