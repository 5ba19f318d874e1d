"""Tests that the all-topics job shares large table scans and matches standalone reports."""

import pytest

from tests.stores import make_edge_case_tables
from tests.support import get_physical_plan, rows_scanned, collect_tuples
from tillroll import Store
from tillroll.cluster.concurrency import run_concurrently
from tillroll.jobs import topics
from tillroll.reports import exploration
from tillroll.reports.index import select_reports


def test_all_topics_share_invoice_lines_scans(spark, store_of):
    n_lines = 20_000
    location = store_of(
        artists=[(1,)],
        albums=[(1, None, 1)],
        genres=[(1,)],
        tracks=[(track, None, 1, None, 1) for track in range(5)],
        customers=[(1,)],
        invoices=[(invoice, 1) for invoice in range(7)],
        invoice_lines=[(n, n % 7, n % 5, "0.99", 1) for n in range(n_lines)],
    )
    with rows_scanned(spark) as scanned:
        topics.all_topics_run(spark, location)
    # One scan per aggregation (track/price, invoice, country/track, year/artist), plus the preview.
    assert scanned.total // n_lines == 5


def test_shared_scans_match_standalone_reports_with_nulls_and_duplicate_ids(
    spark, store_of
):
    tables = make_edge_case_tables(seed=2, n_lines=600)
    tables["invoices"] += [(None, None), (2**41, None)]
    tables["tracks"] += [(None,)]
    standalone_store = Store(
        spark, store_of(**{name: rows + rows[::3] for name, rows in tables.items()})
    )
    shared_store = standalone_store.check().sharing(*topics._CROSS_TOPIC_PLANS)

    def assert_matches_standalone(report) -> None:
        actual_df = report.build(spark, shared_store)
        expected_df = report.build(spark, standalone_store)
        assert actual_df.dtypes == expected_df.dtypes, report.name
        assert collect_tuples(actual_df) == collect_tuples(expected_df), report.name

    report_numbers = (
        "1.1 1.2 1.4 1.5 1.6 1.7 1.8 2.4 2.6 3.1 3.5 4.1 5.4 5.6 5.8".split()
    )
    run_concurrently(spark, assert_matches_standalone, select_reports(report_numbers))


@pytest.mark.parametrize(
    "report", [exploration.line_vs_invoice_revenue, exploration.price_quantity_profile]
)
def test_other_jobs_aggregate_only_at_required_granularity(spark, awkward, report):
    plan = get_physical_plan(report(spark, Store(spark, awkward).sharing()))
    assert "FileScan parquet [unit_price" in plan and "track_id" not in plan


@pytest.mark.parametrize("number", ["1.5", "1.6", "2.4", "2.5", "2.6"])
def test_standalone_report_avoids_full_outer_join_on_catalog(spark, awkward, number):
    [report] = select_reports([number])
    assert "FullOuter" not in get_physical_plan(report.build(spark, awkward))
