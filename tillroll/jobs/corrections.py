"""Incrementally update stored tables from the ``invoice_line_changes`` change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.functions.money import MONEY_TYPE, cents_to_money, summed
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import format_month, month_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import lookup, null_safe_join_condition
from tillroll.operators.pruning import key_range_filter
from tillroll.plans.changes import LINE_STATE, apply_line_changes, latest_changes
from tillroll.plans.sales import line_amounts, sum_columns
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

_LINE_KEY = "invoice_line_id"
# n_quantities and n_amounts distinguish a sum of zero from one with no values left, which is null.
_MONTH_MEASURES = ("n_invoices", "units_sold", "revenue", "n_quantities", "n_amounts")


def invoice_line_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the lines stored in ``output`` and return the non-deleted rows.

    The first run writes ``invoice_lines`` with the feed applied. Later runs upsert only changes
    newer than the stored row, so feeds can be replayed, overlap or arrive out of order.
    """
    store = Store.of(spark, source)
    changes = latest_changes(store.invoice_line_changes)
    table = get_merged_lines_table(spark, output or new_scratch_path(spark, "merge"))
    if table.latest_version() is None:
        unchanged_lines = store.invoice_lines.join(
            changes, "invoice_line_id", "left_anti"
        )
        table.replace(
            union_by_name(
                [unchanged_lines.withColumn("is_deleted", lit(False)), changes]
            )
        )
    else:
        _upsert_newer(table, changes)
    return table.read().filter(~col("is_deleted")).drop("is_deleted")


def get_merged_lines_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the merged lines table. Tombstones stop older changes from restoring deleted lines."""
    schema = """
        invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(12,2),
        quantity int, last_change_id bigint, is_deleted boolean
    """
    return VersionedTable(
        spark, f"{output}/merged_lines", schema, key=["invoice_line_id"]
    )


def monthly_sales_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the monthly sales in ``output`` and return each month with its ``revenue_change``.

    The first run aggregates ``invoice_lines`` by month. Every run records the feed's new changes,
    computes deltas from the affected invoices only, and upserts or deletes only the months that
    change. Feeds can therefore be replayed, overlap or arrive out of order without double counting.
    For tables roughly sorted by id, reads are pruned to the key ranges of the affected invoices.
    A newer snapshot of ``invoice_lines`` requires a new ``output``.
    """
    store = Store.of(spark, source).check(
        ["invoice_lines", "invoices", "invoice_line_changes"]
    )
    table = get_restated_months_table(
        spark, output or new_scratch_path(spark, "refresh")
    )
    changes_table = VersionedTable(
        spark,
        f"{table.path}/_changes",
        LINE_STATE,
        key=[_LINE_KEY],
        sort_by=[_LINE_KEY],
    )
    if table.latest_version() is None:
        months = _aggregate_monthly_deltas(
            _to_signed_amounts(store.invoice_lines, 1), store.invoices
        )
        table.replace(months.withColumn("revenue_change", lit(0)))
    _upsert_newer(changes_table, latest_changes(store.invoice_line_changes))

    # Table version n reflects the first n writes to changes_table, even after an interrupted run.
    deltas = _compute_deltas_since(changes_table, table.latest_version(), store)
    current = table.read()
    target = stage(
        union_by_name([current, deltas.withColumn("revenue_change", col("revenue"))])
        .groupBy("year_month")
        .agg(
            *sum_columns(*_MONTH_MEASURES),
            zeroifnull(F.sum("revenue_change")).alias("revenue_change"),
        )
        .filter(col("n_invoices") > 0)
        .withColumn("units_sold", when(col("n_quantities") > 0, col("units_sold")))
        .withColumn("revenue", when(col("n_amounts") > 0, col("revenue")))
    )
    upserts = target.join(
        current, null_safe_join_condition(target, current, current.columns), "left_anti"
    )
    deletes = current.join(
        target, null_safe_join_condition(current, target, table.key), "left_anti"
    )
    month_changes = [
        upserts.withColumn("gone", lit(False)),
        deletes.withColumn("gone", lit(True)),
    ]
    table.upsert(
        union_by_name(month_changes), changes_table.latest_version() + 1, deleted="gone"
    )
    return table.read().drop("n_quantities", "n_amounts").orderBy("year_month")


def get_restated_months_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the monthly sales table, which also stores the non-null value count for each sum."""
    schema = f"""
        year_month string, n_invoices bigint, units_sold bigint, revenue {MONEY_TYPE},
        revenue_change {MONEY_TYPE}, n_quantities bigint, n_amounts bigint
    """
    return VersionedTable(
        spark, f"{output}/restated_months", schema, key=["year_month"]
    )


def _upsert_newer(table: VersionedTable, changes: DataFrame) -> None:
    changes = stage(changes)
    previously_changed = table.read(where=key_range_filter(changes, _LINE_KEY)).filter(
        all_not_null("last_change_id")
    )
    applied = previously_changed.selectExpr(
        "invoice_line_id", "last_change_id AS applied"
    )
    is_newer = isnull("applied") | (col("last_change_id") > col("applied"))
    table.upsert(changes.join(applied, "invoice_line_id", "left").filter(is_newer))


def _compute_deltas_since(
    changes_table: VersionedTable, version: int, store: Store
) -> DataFrame:
    """Compute monthly deltas for the writes to ``changes_table`` from ``version`` onward."""
    changed_keys = changes_table.keys_written(since=version)
    line_filter = key_range_filter(changed_keys, _LINE_KEY)
    cutoff_by_sign = {-1: version, 1: None}
    lines = store.invoice_lines.filter(line_filter)
    old_and_new_lines = union_by_name(
        apply_line_changes(lines, changes_table.read(cutoff, line_filter))
        for cutoff in cutoff_by_sign.values()
    )
    affected_invoices = stage(
        old_and_new_lines.join(changed_keys, _LINE_KEY, "left_semi")
        .select("invoice_id")
        .distinct()
    )

    # Read all lines of each affected invoice: whether it still counts depends on the others too.
    invoice_filter = key_range_filter(affected_invoices, "invoice_id")
    lines = store.invoice_lines.filter(invoice_filter)
    lines = stage(lookup(lines, affected_invoices, "invoice_id", "left_semi"))
    historical_keys = changes_table.keys_written(since=0, where=invoice_filter)
    line_filter = key_range_filter(
        lines.select(_LINE_KEY).union(historical_keys), _LINE_KEY
    )
    signed_sales = union_by_name(
        _to_signed_amounts(
            apply_line_changes(lines, changes_table.read(cutoff, line_filter)), sign
        )
        for sign, cutoff in cutoff_by_sign.items()
    )
    return _aggregate_monthly_deltas(
        signed_sales,
        store.invoices.filter(invoice_filter).join(affected_invoices, "invoice_id"),
    )


def _to_signed_amounts(lines: DataFrame, sign: int) -> DataFrame:
    return line_amounts(lines).withColumn("sign", lit(sign))


def _aggregate_monthly_deltas(
    signed_sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate lines into monthly measure deltas, subtracting those whose ``sign`` is -1."""

    def signed_sum(measure: str) -> Column:
        return summed(col("sign") * col(measure))

    return (
        signed_sales.groupBy("invoice_id", "sign")
        .agg(
            *sum_columns("units_sold", "cents"),
            count("units_sold").alias("n_quantities"),
            count("cents").alias("n_amounts"),
        )
        .join(invoices, "invoice_id")
        .groupBy(month_of("invoice_date").alias("year_month"))
        .agg(
            F.sum("sign").alias("n_invoices"),
            cents_to_money(signed_sum("cents")).alias("revenue"),
            *[
                signed_sum(name).alias(name)
                for name in ("units_sold", "n_quantities", "n_amounts")
            ],
        )
        .withColumn("year_month", format_month("year_month"))
    )
