"""Tests for report business rules, using datasets small enough to verify by hand."""

from tests.support import collect_normalized
from tillroll.reports import countries, exploration, months, rankings, top_sellers


def make_monthly_sales(revenue_by_month: dict) -> dict:
    """Build test tables with one single-line invoice per month."""
    indexed_sales = list(enumerate(revenue_by_month.items()))
    return {
        "invoices": [
            (i, 1, month and f"{month}-15") for i, (month, _) in indexed_sales
        ],
        "invoice_lines": [(i, i, 1, amount, 1) for i, (_, amount) in indexed_sales],
    }


def make_artist_sales(*sales: tuple) -> dict:
    """Build one artist, album, track and invoice line per (name, amount), all in one genre."""
    indexed_sales = list(enumerate(sales))
    return {
        "genres": [(1, "Pop")],
        "artists": [(i, name) for i, (name, _) in indexed_sales],
        "albums": [(i, "Album", i) for i, _ in indexed_sales],
        "tracks": [(i, name, i, 1, 1) for i, (name, _) in indexed_sales],
        "invoice_lines": [(i, None, i, amount, 1) for i, (_, amount) in indexed_sales],
    }


def test_revenue_uses_invoice_line_price(spark, store_of):
    store = store_of(
        tracks=[{"track_id": 1, "unit_price": "5.00"}],
        invoices=[(1, None, None, "7.00")],
        invoice_lines=[(1, 1, 1, "2.00", 3), (2, 1, 1, None, 1)],
    )
    assert collect_normalized(exploration.line_vs_invoice_revenue(spark, store)) == [
        ("6.00", "7.00")
    ]
    assert collect_normalized(exploration.join_safety_audit(spark, store)) == [
        (1, 0, 0, 0)
    ]


def test_each_join_path_drops_only_its_own_unmatched_lines(spark, store_of):
    store = store_of(
        genres=[(1, "Pop")],
        tracks=[(1, "With genre", None, None, 1), (2, "Without genre")],
        customers=[(1,)],
        invoices=[(1, 1, None, "100"), (2, 404)],
        invoice_lines=[(1, 1, 1, "60", 1), (2, 2, 2, "30", 1), (3, 1, 404, "10", 1)],
    )
    assert collect_normalized(top_sellers.genre_revenue_share(spark, store)) == [
        ("Pop", 1, "60.00", "60.00")
    ]
    assert collect_normalized(rankings.revenue_reconciliation(spark, store)) == [
        ("100.00", "70.00", "100.00", "90.00", "60.00")
    ]


def test_preview_finds_single_matched_line_after_many_orphans(spark, store_of):
    orphan_lines = [(i, 1, 404) for i in range(5000)]
    store = store_of(
        tracks=[(1, "Song")],
        customers=[(1,)],
        invoices=[(1, 1)],
        invoice_lines=[*orphan_lines, (5000, 1, 1, "2", 3)],
    )
    preview = collect_normalized(exploration.sales_line_preview(spark, store))
    assert preview == [(1, None, None, "Song", None, None, None, "2.00", 3)]


def test_same_name_artists_are_separate_in_top_artists_but_merged_per_genre(
    spark, store_of
):
    store = store_of(**make_artist_sales(("Twin", "2"), ("Twin", "1")))
    expected_artists = [(0, "Twin", 1, "2.00"), (1, "Twin", 1, "1.00")]
    assert collect_normalized(top_sellers.top_artists(spark, store)) == expected_artists
    assert collect_normalized(rankings.top_artists_per_genre(spark, store)) == [
        ("Pop", "Twin", "3.00", 1)
    ]


def test_invoice_without_lines_counts_toward_month_coverage_but_not_sales(
    spark, store_of
):
    store = store_of(customers=[(1,)], invoices=[(1, 1, "0987-05-01")])
    assert collect_normalized(exploration.month_coverage(spark, store)) == [("0987", 1)]
    assert collect_normalized(months.monthly_sales(spark, store)) == []
    assert collect_normalized(countries.country_sales(spark, store)) == []


def test_windows_use_row_offsets_not_calendar_months(spark, store_of):
    store = store_of(
        **make_monthly_sales({"2024-01": "10", "2024-02": "20", "2024-04": "60"})
    )
    assert [
        row[-1] for row in collect_normalized(months.monthly_growth(spark, store))
    ] == [
        None,
        "100.00",
        "200.00",
    ]
    averages = [
        row[-1] for row in collect_normalized(months.moving_average(spark, store))
    ]
    assert averages == ["10.00", "15.00", "30.00"]


def test_growth_is_null_for_first_month_and_after_zero_revenue(spark, store_of):
    store = store_of(**make_monthly_sales({None: "0", "2024-02": "5"}))
    assert collect_normalized(months.monthly_growth(spark, store)) == [
        (None, "0.00", None, None, None),
        ("2024-02", "5.00", "0.00", "5.00", None),
    ]


def test_best_and_worst_month_ties_resolve_to_earliest_month(spark, store_of):
    store = store_of(**make_monthly_sales({"2024-06": "4", "2024-03": "4"}))
    assert collect_normalized(months.best_worst_months(spark, store)) == [
        (2024, "2024-03", "4.00", "best month"),
        (2024, "2024-03", "4.00", "worst month"),
    ]


def test_abc_thresholds_are_inclusive_and_dominant_artist_is_not_class_a(
    spark, store_of
):
    boundary_store = store_of(
        **make_artist_sales(("x", "50"), ("y", "30"), ("z", "20"))
    )
    expected = [("A", 1, "50.00"), ("B", 1, "30.00"), ("C", 1, "20.00")]
    assert (
        collect_normalized(rankings.artist_abc_classes(spark, boundary_store))
        == expected
    )
    skewed_store = store_of(**make_artist_sales(("x", "60"), ("y", "40")))
    expected = [("B", 1, "60.00"), ("C", 1, "40.00")]
    assert (
        collect_normalized(rankings.artist_abc_classes(spark, skewed_store)) == expected
    )


def test_row_number_rank_and_dense_rank_differ_on_ties(spark, store_of):
    store = store_of(**make_artist_sales(("b", "9"), ("a", "9"), ("c", "5")))
    assert collect_normalized(
        rankings.track_rank_comparison(spark, store).drop("artist_name", "revenue")
    ) == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 1),
        ("c", 3, 3, 2),
    ]
    assert [
        row[-1]
        for row in collect_normalized(rankings.top_artists_per_genre(spark, store))
    ] == [1, 1]


def test_all_artists_tied_for_second_rank_are_included(spark, store_of):
    store = store_of(**make_artist_sales(("a", "9"), ("b", "5"), ("c", "5")))
    assert [
        row[-1]
        for row in collect_normalized(rankings.top_artists_per_genre(spark, store))
    ] == [1, 2, 2]


def test_null_country_is_unmapped_and_counts_toward_top_n_but_is_omitted(
    spark, store_of
):
    country_sales = list(
        enumerate([(None, "9"), ("USA", "5"), ("Chile", "4"), ("Canada", "3")])
    )
    store = store_of(
        genres=[(1, "Pop")],
        tracks=[(1, "Song", None, None, 1)],
        customers=[
            {"customer_id": i, "country": country} for i, (country, _) in country_sales
        ],
        invoices=[(i, i) for i, _ in country_sales],
        invoice_lines=[(i, i, 1, amount, 1) for i, (_, amount) in country_sales],
    )
    assert collect_normalized(countries.region_rollup(spark, store)) == [
        ("Unmapped", 1, 1, "9.00"),
        ("North America", 2, 2, "8.00"),
        ("South America", 1, 1, "4.00"),
    ]
    assert collect_normalized(
        countries.region_rollup(spark, store, {"Andes": ["Chile"]})
    ) == [
        ("Unmapped", 3, 3, "17.00"),
        ("Andes", 1, 1, "4.00"),
    ]
    assert collect_normalized(countries.top_genres_in_top_countries(spark, store)) == [
        ("Chile", 1, "Pop", "4.00"),
        ("USA", 1, "Pop", "5.00"),
    ]


def test_strings_sort_in_binary_order_with_nulls_first(spark, store_of):
    names = ["b", "🎵", "B", None, "ｿ"]
    store = store_of(
        genres=list(enumerate(names)),
        tracks=[(i, "Song", None, None, i) for i in range(5)],
    )
    genres = [
        row[-1] for row in collect_normalized(top_sellers.unsold_tracks(spark, store))
    ]
    assert genres == [None, "B", "b", "ｿ", "🎵"]


def test_amounts_exceeding_double_precision_stay_exact(spark, store_of):
    store = store_of(
        invoices=[(1, 1, "2024-01-01")],
        invoice_lines=[
            (1, 1, 1, "9999999999.99", 100_001),
            (2, 1, 1, "0.01", 2**31 - 1),
        ],
    )
    assert collect_normalized(months.monthly_sales(spark, store)) == [
        ("2024-01", 1, 2**31 + 100_000, "1000010021473836.46")
    ]
