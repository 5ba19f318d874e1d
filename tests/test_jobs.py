"""Tests for batch job outputs and rerun behavior."""

import pathlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name

from tests.stores import EDGE_CASE_UPLOADS
from tests.support import collect_normalized, collect_tuples
from tillroll import Store
from tillroll.jobs import audit, corrections, fact, history, load, repair
from tillroll.reports.rankings import revenue_reconciliation


def make_store_with_changes(spark, location, condition):
    changes_df = Store(spark, location).invoice_line_changes.filter(condition)
    return Store(spark, location, frames={"invoice_line_changes": changes_df})


def test_load_quarantines_invalid_uploads_and_rerun_overwrites_both_tables(
    spark, awkward, store_of, tmp_path
):
    output_dir = str(tmp_path)
    uploads = collect_tuples(load.invoice_text_load(spark, awkward, output_dir))
    assert Counter(row[1] for row in uploads) == {
        "loaded": 6,
        "superseded": 1,
        "bad_shape": 4,
        "bad_id": 7,
        "bad_date": 6,
        "bad_total": 7,
    }
    loaded = [row[2:] for row in uploads if row[1] == "loaded"]
    quarantined = [
        (i, EDGE_CASE_UPLOADS[i], status)
        for i, status, *_ in uploads
        if "bad" in status
    ]
    assert sorted(
        collect_tuples(load.get_loaded_invoices_table(spark, output_dir).read())
    ) == sorted(loaded)
    assert sorted(
        collect_tuples(load.get_quarantine_table(spark, output_dir).read())
    ) == sorted(quarantined)

    load.invoice_text_load(
        spark, store_of(invoice_uploads=[(1, "8,,,2.5")]), output_dir
    )
    assert collect_normalized(
        load.get_loaded_invoices_table(spark, output_dir).read()
    ) == [(8, None, None, "2.50")]
    assert load.get_quarantine_table(spark, output_dir).read().isEmpty()


def test_refresh_rewrites_only_affected_months_and_removes_empty_months(
    spark, store_of, tmp_path
):
    store = store_of(
        invoices=[(month, 1, f"2024-0{month}-01") for month in (1, 2, 3)]
        + [(4, 1, None)],
        invoice_lines=[(month, month, 1, "5", 1) for month in (1, 2, 3)],
        invoice_line_changes=[
            (1, 2, "update", "2025-10-01", 4, 1, "6", 1),
            (2, 3, "update", "2025-10-01", 3, 1, None, None),
        ],
    )
    table = corrections.get_restated_months_table(spark, str(tmp_path))
    for rewritten_months in ({None, "2024-02", "2024-03"}, set()):
        assert collect_normalized(
            corrections.monthly_sales_refresh(spark, store, str(tmp_path))
        ) == [
            (None, 1, 1, "6.00", "6.00"),
            ("2024-01", 1, 1, "5.00", "0.00"),
            ("2024-03", 1, None, None, "-5.00"),
        ]
        last_write_df = spark.read.parquet(table.live_folders()[-1])
        assert {
            month for month, *_ in collect_tuples(last_write_df)
        } == rewritten_months


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, store_of, tmp_path
):
    def build_fact_table(*dates):
        store = store_of(
            invoices=[(i, 1, date) for i, date in enumerate(dates)],
            invoice_lines=[(i, i) for i in range(len(dates))],
        )
        return fact.sales_fact_build(spark, store, str(tmp_path))

    build_fact_table("2023-12-31")
    fact_df = build_fact_table("2024-01-31", "2024-02-01", None)
    file_by_month = dict(
        collect_tuples(fact_df.select("year_month", input_file_name()))
    )
    assert file_by_month.keys() == {"2024-01", "2024-02", None}
    assert "/year_month=2024-02/" in file_by_month["2024-02"]


def test_audit_writes_each_line_to_exactly_one_partition(spark, awkward, tmp_path):
    flagged_df = audit.invoice_line_audit(spark, awkward, str(tmp_path))
    lines_df = Store(spark, awkward).invoice_lines
    [folder] = audit.get_audited_lines_table(spark, str(tmp_path)).live_folders()
    clean_rows, flagged_rows = [
        collect_tuples(
            spark.read.parquet(f"{folder}/outcome={outcome}").select(lines_df.columns)
        )
        for outcome in ("clean", "flagged")
    ]
    assert sorted(clean_rows + flagged_rows) == sorted(collect_tuples(lines_df))
    assert {row[0] for row in flagged_rows} == {
        row[0] for row in collect_tuples(flagged_df)
    }


def test_repaired_store_preserves_rows_and_reconciles_revenue(spark, awkward, tmp_path):
    source = Store(spark, awkward)
    colliding_genres_df = source.genres.union(
        spark.sql("SELECT -1L, 'Taken'")
    ).dropDuplicates(["genre_id"])
    source = Store(spark, awkward, frames={"genres": colliding_genres_df})
    added_counts = Counter(
        row[0]
        for row in collect_tuples(repair.store_repair(spark, source, str(tmp_path)))
    )

    for name in [*added_counts, "invoice_lines"]:
        repaired_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        assert repaired_df.dtypes == source.table(name).dtypes
        assert (
            len({row[0] for row in collect_tuples(repaired_df)})
            == source.table(name).count() + added_counts[name]
        )
    [(_, *revenue_by_join_path)] = collect_tuples(
        revenue_reconciliation(spark, str(tmp_path))
    )
    [total_revenue] = source.invoice_lines.selectExpr(
        "sum(unit_price * quantity)"
    ).first()
    assert revenue_by_join_path == [total_revenue] * 4


def test_history_supports_point_in_time_reads(spark, store_of, tmp_path):
    store = store_of(
        invoice_lines=[(1, 1, 1, "1", 1), (2, 1, 1, "1", 1)],
        invoice_line_changes=[
            (10, 1, "update", "2025-10-05", 1, 1, "1", 2),
            # Out-of-order timestamp: this takes effect at the preceding change's time.
            (11, 1, "update", "2025-10-03", 1, 1, "1", 3),
            (12, 1, "delete", "2025-10-07"),
            *[(13, 1, "insert", "2025-10-09", 1, 1, "1", 4)] * 2,
        ],
    )
    history_df = history.invoice_line_history(spark, store, str(tmp_path))
    versions = sorted(
        collect_tuples(history_df.select("invoice_line_id", "version_no", "change_id"))
    )
    assert versions == [(1, 1, None), (1, 2, 10), (1, 3, 11), (1, 4, 13), (2, 1, None)]
    for day, quantities in [(4, {1: 1}), (5, {1: 3}), (7, {}), (9, {1: 4})]:
        snapshot_df = history.read_lines_as_of(
            spark, str(tmp_path), datetime(2025, 10, day)
        )
        assert dict(
            collect_tuples(snapshot_df.select("invoice_line_id", "quantity"))
        ) == quantities | {2: 1}
