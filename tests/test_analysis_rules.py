"""Edge-case tests for the analytics queries, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from tests.support import collect_normalized
from tillroll.analytics import catalog, customers, growth, quality, staff, trends


def make_daily_sales(*amounts: int) -> dict:
    """Build tables with one customer's sales on consecutive days starting 2024-01-01."""
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(len(amounts))]
    return {
        "customers": [(1,)],
        "invoices": [(i, 1, day.isoformat()) for i, day in enumerate(days)],
        "invoice_lines": [
            (i, i, 1, amount, 1) for i, amount in enumerate(amounts) if amount
        ],
    }


def test_outliers_exclude_days_at_threshold_or_with_zero_variance_baseline(
    spark, store_of
):
    def find_outliers(*amounts):
        store = store_of(**make_daily_sales(*amounts))
        return collect_normalized(
            trends.daily_revenue_outliers(spark, store, baseline_days=3)
        )

    assert find_outliers(1, 2, 3, 5) == []
    assert find_outliers(2, 2, 2, 99) == []
    assert find_outliers(1, 2, 3, 6) == [(None, date(2024, 1, 4), "6.00", "2.00", 4.0)]


def test_rolling_windows_count_distinct_customers_and_omit_empty_windows(
    spark, store_of
):
    store = store_of(**make_daily_sales(1, 2, 0, 4, 0, 0, 8))
    windows = collect_normalized(
        customers.rolling_active_customers(spark, store, days=2)
    )
    assert sorted((day.day, *measures) for _, day, *measures in windows) == [
        (1, 1, 1, "1.00"),
        (2, 1, 2, "3.00"),
        (3, 1, 1, "2.00"),
        (4, 1, 1, "4.00"),
        (5, 1, 1, "4.00"),
        (7, 1, 1, "8.00"),
    ]


def test_sales_gaps_are_bounded_by_sales_and_count_empty_invoices(spark, store_of):
    store = store_of(**make_daily_sales(0, 1, 0, 0, 1, 1, 0))
    assert collect_normalized(quality.sales_gaps(spark, store)) == [
        (date(2024, 1, 3), date(2024, 1, 4), 2, 2)
    ]


def test_key_audit_detects_duplicate_null_and_orphaned_keys(spark, store_of):
    store = store_of(
        artists=[(1,), (1,), (1,), (None,)],
        albums=[
            (1, "Known", 1),
            (2, "Dangling", 9),
            (3, "Dangling", 9),
            (4, "Null", None),
        ],
    )
    assert sorted(
        row for row in collect_normalized(quality.key_audit(spark, store)) if row[-1]
    ) == [
        ("albums", "artist_id", "artists", 4, 1, 2),
        ("artists", "artist_id", None, 4, 1, 2),
    ]


def test_full_album_purchase_requires_all_tracks_on_one_invoice(spark, store_of):
    purchases = [(1, 1), (1, 2), (2, 1), (2, 1), (None, 1), (None, 2), (3, 3)]
    store = store_of(
        albums=[(1,), (2,), (3,)],
        tracks=[(1, "A", 1), (2, "B", 1), (3, "Single", 2)],
        invoice_lines=[(i, *line, "1", 1) for i, line in enumerate(purchases)],
    )
    assert sorted(collect_normalized(catalog.album_sell_through(spark, store))) == [
        (1, 2, 2, "100.00", 2, 1, "6.00"),
        (2, 1, 1, "100.00", 1, 0, "1.00"),
        (3, 0, 0, None, 0, 0, "0.00"),
    ]


def test_price_volume_bridge_splits_revenue_change_into_three_effects(spark, store_of):
    sales = [
        (2023, 1, "1.00", 10),
        (2024, 1, "1.50", 12),
        (2023, 2, "3", 1),
        (2024, 3, "7", 1),
    ]
    store = store_of(
        invoices=[(year, 1, f"{year}-06-01") for year in (2023, 2024)],
        invoice_lines=[(i, *line) for i, line in enumerate(sales)],
    )
    expected = [(2024, "13.00", "2.00", "6.00", "4.00", "25.00")]
    assert collect_normalized(growth.price_volume_bridge(spark, store)) == expected


def test_managers_in_reporting_cycle_share_team_and_have_null_depth(spark, store_of):
    managers = {1: 2, 2: 1, 3: 2, 4: 404}
    store = store_of(
        employees=[
            {"employee_id": i, "reports_to": manager_id}
            for i, manager_id in managers.items()
        ],
        customers=[{"customer_id": 1, "support_rep_id": 3}],
        invoices=[(1, 1)],
        invoice_lines=[(1, 1, 1, "5", 1)],
    )
    assert sorted(collect_normalized(staff.employee_team_revenue(spark, store))) == [
        (1, None, 3, 1, "0.00", "5.00"),
        (2, None, 3, 1, "0.00", "5.00"),
        (3, None, 1, 1, "5.00", "5.00"),
        (4, 0, 1, 0, "0.00", "0.00"),
    ]
