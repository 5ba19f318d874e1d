"""Tests that approximate aggregations stay within their documented error bounds."""

from tests.support import connect_duckdb, collect_tuples
from tillroll.analytics import estimates


def test_best_sellers_include_all_frequent_tracks_and_exclude_rare_tracks(setting):
    session, store_path = setting
    count_query = "select track_id, count(*) from invoice_lines where track_id is not null group by all"
    exact = dict(connect_duckdb(store_path).execute(count_query).fetchall())
    total = sum(exact.values())
    # The smaller sketch cannot hold every track in the sample, which forces approximation.
    for inverse_support in (5000, 200):
        actual = collect_tuples(
            estimates.approx_best_sellers(session, store_path, inverse_support)
        )
        track_ids = [track_id for track_id, _, _ in actual]
        assert len(track_ids) == len(set(track_ids))
        assert {
            track_id for track_id, n in exact.items() if n * inverse_support > total
        } <= set(track_ids)
        for track_id, approx_lines, total_lines in actual:
            assert total_lines == total
            assert exact[track_id] * 2 * inverse_support >= total
            assert abs(approx_lines - exact[track_id]) * 2 * inverse_support <= total


def test_quantiles_are_observed_values_within_rank_error(setting):
    session, store_path = setting
    values = connect_duckdb(store_path).execute("""
        select country, list(value order by value) from (
            select country, sum(unit_price * quantity) as value
            from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
            group by country, invoice_id having value is not null
        ) group by all
    """)
    exact = dict(values.fetchall())
    actual = collect_tuples(estimates.approx_invoice_quantiles(session, store_path))
    assert len(actual) == len(exact)
    for country, n_invoices, *quantiles in actual:
        assert n_invoices == len(exact[country])
        assert quantiles == sorted(quantiles)
        tolerance = 0.002 * n_invoices + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = exact[country].index(value) + 1
            max_rank = min_rank + exact[country].count(value) - 1
            assert (
                min_rank - tolerance <= probability * n_invoices <= max_rank + tolerance
            )


def test_buyer_counts_are_within_five_percent_in_every_grouping(setting, tmp_path):
    session, store_path = setting
    counts = connect_duckdb(store_path).execute("""
        select ['genre_month', 'genre', 'month', 'total'][grouping(genre_id, month) + 1],
               genre_id, month, count(distinct customer_id)
        from (select *, strftime(invoice_date, '%Y-%m') as month from invoices)
        join invoice_lines using (invoice_id) join customers using (customer_id)
        join tracks using (track_id) join genres using (genre_id)
        where month is not null group by cube (genre_id, month) having count(*) > 0
    """)
    exact = {row[:3]: row[3] for row in counts.fetchall()}
    actual = collect_tuples(
        estimates.approx_buyer_counts(session, store_path, str(tmp_path))
    )
    assert len(actual) == len(exact)
    for *group_key, estimate in actual:
        assert abs(estimate - exact[tuple(group_key)]) <= max(
            2, 0.05 * exact[tuple(group_key)]
        )
    sketches_df = estimates.get_buyer_sketches_table(session, str(tmp_path)).read()
    assert sketches_df.count() == sum(
        grouping == "genre_month" for grouping, _, _ in exact
    )
