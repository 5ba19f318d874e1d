"""Tests that streaming results match batch results regardless of batching, order or failures."""

import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stores import write_table
from tests.support import collect_normalized
from tillroll.streaming import Pace, sessions, states, totals

STREAMED_TABLES = {
    totals.stream_monthly_sales: ["invoice_lines"],
    totals.stream_country_sales: ["invoice_lines"],
    totals.stream_weekly_billing: ["invoices"],
    states.stream_genre_leaders: ["invoice_lines"],
    states.stream_invoice_reconciliation: ["invoices", "invoice_lines"],
    states.stream_line_changes: ["invoice_line_changes"],
    sessions.stream_customer_sessions: ["invoices"],
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that atomically adds a data file to a table in ``tmp_path / "store"``."""
    file_ids = itertools.count()

    def add_file(table_name, rows):
        staging_path = tmp_path / f"store/{table_name}.parquet/_arriving"
        write_table(staging_path, table_name, rows)
        staging_path.rename(staging_path.with_name(f"{next(file_ids)}.parquet"))

    return add_file


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner for the test store, with a fixed output path and one file per batch."""

    def run_job(job, pace=Pace(files_per_batch=1), **options):
        return job(
            spark, str(tmp_path / "store"), str(tmp_path / "output"), pace, **options
        )

    return run_job


def test_late_invoice_merges_two_existing_sessions(run, deliver):
    def collect_sessions():
        rows = collect_normalized(run(sessions.stream_customer_sessions))
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", *rest) for _, start, end, *rest in rows
        )

    deliver(
        "invoices", [(1, 7, "2024-05-01 10:00", "1"), (2, 7, "2024-05-01 11:00", None)]
    )
    assert collect_sessions() == [
        ("10:00", "10:00", 1, "1.00"),
        ("11:00", "11:00", 1, None),
    ]
    just_past_session_gap = "2024-05-01 11:30:00.000001"
    deliver(
        "invoices",
        [(3, 7, "2024-05-01 10:30", "2"), (4, 7, just_past_session_gap, "4")],
    )
    assert collect_sessions() == [
        ("10:00", "11:00", 3, "3.00"),
        ("11:30", "11:30", 1, "4.00"),
    ]


def test_refund_promotes_track_sold_only_in_earlier_batches(run, deliver):
    deliver("genres", [(1, "Pop")])
    deliver("tracks", [(1, "Hit", None, None, 1), (2, "Sleeper", None, None, 1)])
    deliver("invoice_lines", [(1, 1, 1, "5", 1), (2, 1, 2, "3", 1)])
    assert collect_normalized(run(states.stream_genre_leaders, n=1)) == [
        ("Pop", 1, 1, "Hit", 1, "5.00")
    ]
    deliver("invoice_lines", [(3, 2, 1, "5", -1)])
    assert collect_normalized(run(states.stream_genre_leaders, n=1)) == [
        ("Pop", 1, 2, "Sleeper", 1, "3.00")
    ]


def test_new_genre_leader_totals_include_earlier_batches(run, deliver):
    deliver("genres", [(1, "Pop"), (2, "Folk")])
    deliver(
        "tracks", [(i, "Song", None, None, genre) for i, genre in enumerate([1, 1, 2])]
    )
    deliver("invoice_lines", [(1, 1, 0, "5", 1), (2, 1, 1, "3", 1), (3, 1, 2, "1", 1)])
    run(states.stream_genre_leaders, n=1)
    deliver("invoice_lines", [(4, 2, 1, "3", 1)])
    assert sorted(collect_normalized(run(states.stream_genre_leaders, n=1))) == [
        ("Folk", 1, 2, "Song", 1, "1.00"),
        ("Pop", 1, 1, "Song", 2, "6.00"),
    ]


def test_stream_starts_with_empty_source_directory(run, deliver, tmp_path):
    (tmp_path / "store/invoices.parquet").mkdir(parents=True)
    assert run(sessions.stream_customer_sessions).count() == 0
    deliver("invoices", [(1, 7, "2024-05-01 10:00", "1")])
    assert run(sessions.stream_customer_sessions).count() == 1


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, run, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    deliver("invoice_line_changes", [(1, 1, "delete", "2025-10-01")])
    run(states.stream_line_changes)
    assert (
        "RocksDB" in (tmp_path / "output/line_states/_checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_running_job_publishes_each_micro_batch(spark, run, deliver, tmp_path):
    table = totals.live_monthly_sales(spark, str(tmp_path / "output"))

    def wait_for_version(version):
        deadline = time.monotonic() + 180
        while table.latest_version() != version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return collect_normalized(table.read())

    deliver("invoices", [(1, 1, "2024-05-01")])
    deliver("invoice_lines", [(1, 1, 1, "5", 1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, totals.stream_monthly_sales, Pace(every="1 second"))
        try:
            assert wait_for_version(0) == [("2024-05", 1, 1, "5.00")]
            deliver("invoice_lines", [(2, 1, 1, "1", 2)])
            assert wait_for_version(1) == [("2024-05", 1, 3, "7.00")]
        finally:
            for query in spark.streams.active:
                query.stop()
