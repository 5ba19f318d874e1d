"""Tests for the physical plan properties that let queries scale to large datasets."""

import re

import pytest

from tests.support import get_physical_plan
from tillroll import Store
from tillroll.jobs.audit import invoice_line_audit
from tillroll.jobs.fact import sales_fact_build
from tillroll.operators.joins import HotKeys
from tillroll.plans.sales import month_totals
from tillroll.reports import countries, months, rankings, top_sellers
from tillroll.reports.index import REPORTS


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_reports_avoid_cross_joins_python_udfs_and_unchecked_broadcasts(
    strained, awkward, report
):
    plan = get_physical_plan(report.build(strained, awkward))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas|Expand", plan)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)#", plan)
    assert set(broadcast_keys) <= {"_slice", "_fingerprint"}


@pytest.mark.parametrize(
    ("query", "n_tables"),
    [(top_sellers.top_tracks, 0), (invoice_line_audit, 1), (sales_fact_build, 4)],
)
def test_each_table_is_sampled_for_hot_keys_at_most_once(
    strained, awkward, monkeypatch, query, n_tables
):
    sample_calls = []
    original_sample = HotKeys._sample
    monkeypatch.setattr(
        HotKeys,
        "_sample",
        lambda self: sample_calls.append(self) or original_sample(self),
    )
    query(strained, awkward)
    assert len(sample_calls) == n_tables


def test_scans_prune_unused_columns(spark, sample):
    plan = get_physical_plan(top_sellers.genre_revenue_share(spark, sample))
    scanned_columns = {
        re.sub(r"#\w+", "", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)]", plan)
    }
    assert scanned_columns == {
        "track_id,unit_price,quantity",
        "track_id,genre_id",
        "genre_id,genre_name",
    }


@pytest.mark.parametrize(
    "report", [top_sellers.top_tracks, countries.country_sales, months.monthly_sales]
)
def test_invoice_lines_are_partially_aggregated_before_first_shuffle(
    strained, awkward, report
):
    plan_parts = re.split(
        r"FileScan parquet \[[^]]*quantity",
        get_physical_plan(report(strained, awkward)),
    )
    assert "partial_try_sum" in plan_parts[0].rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "report",
    [
        rankings.top_tracks_per_genre,
        rankings.best_track_per_country,
        rankings.top_artists_per_genre,
        rankings.top_artist_per_year,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(strained, awkward, report):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(report(strained, awkward))
    )


@pytest.mark.parametrize(
    "report", [top_sellers.top_tracks, rankings.track_rank_comparison]
)
def test_global_ranks_are_computed_after_limit(strained, awkward, report):
    above_limit, _, below_limit = get_physical_plan(
        report(strained, awkward)
    ).partition("TakeOrdered")
    assert "Window" in above_limit and below_limit and "Window" not in below_limit


def test_reports_in_same_job_share_one_invoice_lines_scan(spark, sample):
    store = Store(spark, sample).sharing()
    staged_files = set(month_totals(store).inputFiles())
    assert not any("invoice_lines" in file for file in staged_files)
    for report in (months.monthly_growth, months.seasonality):
        assert set(report(spark, store).inputFiles()) == staged_files
