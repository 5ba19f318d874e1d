"""Tests against hand-calculated results for a small synthetic dataset."""

from datetime import datetime

import pytest
from tests.support import collect_normalized
from tillroll.analytics.refunds import refund_matching
from tillroll.analytics.trends import monthly_track_chart

TABLES = {
    "artists": [(1, "Ann"), (2, "Bob")],
    "albums": [(10, "One", 1), (11, "One", 2), (12, "Lost", 99)],
    "genres": [(1, "Pop"), (2, "Folk")],
    "media_types": [(1, "MP3"), (2, "MP3"), (3, "AAC")],
    "tracks": [
        (100, "Song", 10, 1, 1, None, None, None, "1.00"),
        (101, " song\t", 10, 2, 1, None, None, None, "2.00"),
        (102, "Song", 11, 1, 2),
        (103, "Solo"),
        (104, "Far", 12, 1, 77),
    ],
    "customers": [
        {"customer_id": i, "country": country}
        for i, country in enumerate(["USA", "USA", "usa ", None, ""], 1)
    ],
    "invoices": [
        (1, 1, "2023-01-10 09:30", "5.00"),
        (2, 2, "2023-03-05", "3.00"),
        (3, 1, "2024-01-20", None),
        (4, 3, "2024-01-31 23:59:59.5", "4.00"),
        (5, 4, None, "4.00"),
        (6, 9, "2023-03-06", "1.00"),
        (7, 1, "2022-12-31", "2.00"),
    ],
    "invoice_lines": [
        (1, 1, 100, "1.00", 1),
        (2, 1, 101, "2.00", 2),
        (3, 2, 102, "3.01", 1),
        (4, 3, 100, "0.50", 4),
        (5, 3, 101, "2.00", -1),
        (6, 4, 102, "4.00", 1),
        (7, 5, 103, "4.00", 1),
        (8, 6, 999, "1.00", 1),
        (9, 88, 100, "1.00", 1),
        (10, None, None, None, 1),
    ],
}

EXPECTED_ORDERED = {
    "sales_date_range": [
        (7, datetime(2022, 12, 31), datetime(2024, 1, 31, 23, 59, 59, 500_000))
    ],
    "null_orphan_audit": [(1, 1, 1, 2)],
    "price_quantity_profile": [
        (None, 1, 1, None),
        ("0.50", 4, 1, "2.00"),
        ("1.00", 1, 3, "3.00"),
        ("2.00", -1, 1, "-2.00"),
        ("2.00", 2, 1, "4.00"),
        ("3.01", 1, 1, "3.01"),
        ("4.00", 1, 2, "8.00"),
    ],
    "top_albums": [(11, "One", "Bob", 2, 1, "7.01"), (10, "One", "Ann", 7, 2, "6.00")],
    "media_type_revenue": [("MP3", 8, "11.01"), ("MP3", 1, "2.00")],
    # Rounding boundary: 8.01 divided by two customers is exactly 4.005.
    "country_kpis": [
        ("USA", 2, 3, "8.01", "4.01", "2.67"),
        (None, 1, 1, "4.00", "4.00", "4.00"),
        ("usa ", 1, 1, "4.00", "4.00", "4.00"),
    ],
    # The cumulative share increases row by row, even for the two tied countries.
    "country_pareto": [
        ("USA", "8.01", "50.03", "50.03"),
        (None, "4.00", "24.98", "75.02"),
        ("usa ", "4.00", "24.98", "100.00"),
    ],
    "running_revenue": [
        (None, "4.00", "4.00"),
        ("2023-01", "5.00", "9.00"),
        ("2023-03", "4.01", "13.01"),
        ("2024-01", "4.00", "17.01"),
    ],
    "yearly_revenue_bridge": [(2024, "8.01", "4.00", "-3.01", "0.00", "-5.00", "4.00")],
    "same_month_growth": [
        ("2023-01", "5.00", None, "5.00", None),
        ("2023-02", "0.00", None, "5.00", None),
        ("2023-03", "4.01", None, "9.01", None),
        *[(f"2023-{month:02}", "0.00", None, "9.01", None) for month in range(4, 13)],
        ("2024-01", "4.00", "-20.00", "4.00", "-20.00"),
    ],
}

EXPECTED_UNORDERED = {
    "track_sales": [
        (100, "Song", "Ann", "Pop", 6, "4.00"),
        (101, " song\t", "Ann", "Pop", 1, "2.00"),
        (102, "Song", "Bob", "Folk", 2, "7.01"),
        (103, "Solo", None, None, 1, "4.00"),
    ],
    "invoice_total_mismatches": [
        (2, "differs", 1, "3.00", "3.01", "-0.01"),
        (3, "unknown", 2, None, "0.00", "0.00"),
        (7, "no_lines", 0, "2.00", None, "2.00"),
        (88, "no_invoice", 1, None, "1.00", "-1.00"),
    ],
    "revenue_gap_breakdown": [
        ("complete", "complete", 6, "12.01"),
        ("complete", "no_genre", 1, "4.00"),
        ("no_customer", "no_track", 1, "1.00"),
        ("no_invoice", "complete", 1, "1.00"),
        ("no_invoice", "no_track", 1, None),
    ],
    "duplicate_track_groups": [(100, 1, 100, 2, "6.00"), (101, 1, 100, 2, "6.00")],
    "track_abc_classes": [
        (102, "7.01", 1, 1, 1, "41.21", "A"),
        (100, "4.00", 2, 2, 2, "64.73", "B"),
        (103, "4.00", 3, 2, 2, "88.24", "C"),
        (101, "2.00", 4, 4, 3, "100.00", "C"),
    ],
    "artist_monthly_trend": [
        (1, "2023-01", "5.00", None, "5.00", "5.00"),
        (1, "2023-02", "0.00", "-100.00", "2.50", "5.00"),
        (1, "2023-03", "0.00", None, "1.67", "5.00"),
        *[
            (1, f"2023-{month:02}", "0.00", None, "0.00", "5.00")
            for month in range(4, 13)
        ],
        (1, "2024-01", "0.00", None, "0.00", "5.00"),
        (2, "2023-03", "3.01", None, "3.01", "3.01"),
        (2, "2023-04", "0.00", "-100.00", "1.51", "3.01"),
        (2, "2023-05", "0.00", None, "1.00", "3.01"),
        *[
            (2, f"2023-{month:02}", "0.00", None, "0.00", "3.01")
            for month in range(6, 13)
        ],
        (2, "2024-01", "4.00", None, "1.33", "7.01"),
    ],
    "customer_rfm_scores": [
        (1, 11, 2, "5.00", 2, 4, 4),
        (2, 332, 1, "3.01", 1, 1, 1),
        (3, 0, 1, "4.00", 4, 1, 2),
    ],
    "cohort_retention": [
        ("2023-01", 0, 1, 1, "100.00", "5.00", "5.00"),
        ("2023-01", 12, 1, 1, "100.00", "0.00", "5.00"),
        ("2023-03", 0, 1, 1, "100.00", "3.01", "3.01"),
        ("2024-01", 0, 1, 1, "100.00", "4.00", "4.00"),
    ],
    "country_spelling_variants": [
        ("USA", "USA", 2, "8.01"),
        ("usa ", "USA", 1, "4.00"),
    ],
    "gross_to_net_revenue": [
        (1, "Pop", "10.00", "2.00", "2.00", "6.00", "25.00"),
        (2, "Folk", "7.01", "0.00", "0.00", "7.01", "0.00"),
    ],
    "store_repair": [
        ("invoices", 88, 1, 1, "1.00"),
        ("invoices", None, 1, 1, "0.00"),
        ("customers", 9, 1, 1, "1.00"),
        ("customers", None, 2, 2, "1.00"),
        ("tracks", 999, 1, 1, "1.00"),
        ("tracks", None, 1, 1, "0.00"),
        ("genres", 77, 1, 0, "0.00"),
        *[(table, None, 3, 3, "5.00") for table in ("albums", "genres", "media_types")],
        ("artists", 99, 1, 0, "0.00"),
        ("artists", None, 1, 3, "5.00"),
    ],
}

EXPECTED_SUBSETS = {
    "sales_cube": [
        ("total", None, None, None, 4, 6, 12, "18.01"),
        ("year", 2023, None, None, 2, 3, 5, "9.01"),
        ("year", None, None, None, 1, 1, 3, "5.00"),
        ("genre", None, None, "Pop", 1, 2, 7, "6.00"),
        ("country", None, None, None, 1, 2, 4, "6.00"),
        ("year_country", 2024, "USA", None, 1, 1, 3, "0.00"),
        ("year_genre", 2023, None, None, 0, 1, 1, "1.00"),
        ("country_genre", None, None, "Pop", 0, 0, 1, "1.00"),
        ("year_country_genre", 2023, "USA", "Pop", 1, 1, 3, "5.00"),
    ],
    "column_profile": [
        ("invoice_lines", "invoice_line_id", 10, "1", "10", "1", 1),
        ("invoice_lines", "unit_price", 5, "0.50", "4.00", "1.00", 3),
        ("invoices", "invoice_date", 6, "2022-12-31 00:00:00", "2024-01-31 23:59:59")
        + ("2022-12-31 00:00:00", 1),
        ("customers", "country", 3, "", "usa ", "USA", 2),
        ("employees", "job_title", 0, None, None, None, 0),
    ],
}


def test_chart_reports_previous_positions_outside_top_n(spark, store_of):
    # In January, three tracks tie below the top ten. Ties are broken by track name.
    names = [*"abcdefghij", "z", "y", None]
    january_lines = [(i, 1, i, "2" if i < 10 else "1", 1) for i in range(13)]
    store = store_of(
        customers=[(1,)],
        tracks=list(enumerate(names)),
        invoices=[(1, 1, "2024-01-31"), (2, 1, "2024-02-01"), (3, 1, "2024-04-01")],
        invoice_lines=[
            *january_lines,
            (20, 2, 10, "9", 1),
            (21, 2, 12, "8", 1),
            (22, 3, 10, "1", 1),
        ],
    )
    chart = monthly_track_chart(spark, store).filter("year_month > '2024-01'")
    positions = chart.select(
        "year_month", "chart_position", "track_id", "previous_position"
    )
    expected = [
        ("2024-02", 1, 10, 13),
        ("2024-02", 2, 12, 11),
        ("2024-04", 1, 10, None),
    ]
    assert sorted(collect_normalized(positions)) == expected


def test_refund_matches_latest_purchase_as_of_refund_time(strained, store_of):
    dates = ["2024-01-01 23:00", "2024-01-02 01:00", "2024-01-09", None]
    store = store_of(
        invoices=[*[(i, 7, date) for i, date in enumerate(dates)], (4, 8, dates[2])],
        invoice_lines=[
            *[(i, 0, 5, "1.50", 1) for i in range(50)],
            (60, 1, 5, "1.00", -1),
            (61, 2, 5, "2.00", -1),
            (62, 2, 5, None, 3),
            (63, 3, 5, "1.00", -1),
            (64, 4, 5, "1.00", -1),
        ],
    )
    columns = ["invoice_line_id", "purchase_line_id", "days_after", "price_difference"]
    assert sorted(
        collect_normalized(refund_matching(strained, store).select(columns))
    ) == [
        (60, 49, 1, "-0.50"),
        (61, 62, 0, None),
        (63, None, None, None),
        (64, None, None, None),
    ]
