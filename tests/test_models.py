"""Tests for model output completeness, accuracy against baselines, and holdout leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit, spark_partition_id, to_date, when
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_tuples
from tillroll import Store
from tillroll.models import recommendations
from tillroll.models.forecast import revenue_forecast
from tillroll.models.genres import track_genre_prediction
from tillroll.models.recommendations import track_recommendations
from tillroll.models.repeat_purchase import repeat_purchase_scores
from tillroll.models.segments import customer_segments, segment_centres

DATED_SALES_SQL = """
    invoice_lines line join (from invoices where invoice_date is not null) using (invoice_id)
    join customers using (customer_id)
"""


@pytest.fixture
def learnable(setting, sample):
    """Return whether the dataset has learnable patterns. The edge-case dataset is random."""
    return setting[1] == sample


def backtest_error_ratio(session, location):
    """Validate forecast rows and return backtest MAE relative to a prior-year mean baseline."""
    cursor = connect_duckdb(location).execute(f"""
        select country, year(invoice_date) * 12 + month(invoice_date) - 1,
               coalesce(sum(unit_price * quantity), 0)
        from {DATED_SALES_SQL} group by all
    """)
    revenue = {(country, month): amount for country, month, amount in cursor.fetchall()}
    last_month = max((month for _, month in revenue), default=0)
    remaining_keys = {
        (c, month)
        for c, _ in revenue
        for month in range(last_month - 11, last_month + 13)
    }
    error = baseline_error = 0.0
    for country, year_month, phase, actual, forecast in collect_tuples(
        revenue_forecast(session, location)
    ):
        month = int(year_month[:4]) * 12 + int(year_month[5:]) - 1
        remaining_keys.remove((country, month))
        assert 0 <= forecast < float("inf")
        if month > last_month:
            assert (phase, actual) == ("future", None)
            continue
        assert (phase, actual) == ("backtest", revenue.get((country, month), 0))
        prior_year_revenue = sum(
            revenue.get((country, m), 0)
            for m in range(last_month - 23, last_month - 11)
        )
        error += abs(forecast - float(actual))
        baseline_error += abs(float(prior_year_revenue) / 12 - float(actual))
    assert not remaining_keys
    return error / baseline_error if baseline_error else 0


def test_forecast_covers_two_years_per_country(setting, learnable):
    error_ratio = backtest_error_ratio(*setting)
    assert error_ratio <= 1 or not learnable


def test_forecast_outperforms_mean_baseline_on_large_dataset(spark, data_dir):
    assert backtest_error_ratio(spark, str(data_dir / "sf0.1")) <= 0.7


def test_forecast_fits_trend_and_seasonality_despite_outlier_and_missing_month(
    spark, store_of
):
    def expected_revenue(month):
        return (1000 + 10 * month) * (2 if month % 12 == 11 else 1)

    revenue = {month: expected_revenue(month) for month in range(60) if month != 40} | {
        27: 10**7
    }
    store = store_of(
        customers=[(1,)],
        invoices=[(m, 1, f"{2020 + m // 12}-{m % 12 + 1:02}-15") for m in revenue],
        invoice_lines=[(m, m, 1, amount, 1) for m, amount in revenue.items()],
    )
    forecasts = [
        row[-1]
        for row in collect_tuples(revenue_forecast(spark, store).orderBy("year_month"))
    ]
    assert forecasts == pytest.approx(
        [expected_revenue(month) for month in range(48, 72)], rel=0.02
    )


def test_forecast_repeats_single_month_of_history(spark, store_of):
    store = store_of(
        customers=[(1,)],
        invoices=[(1, 1, "2024-05-09")],
        invoice_lines=[(1, 1, 1, "8", 1)],
    )
    forecasts = [
        row[-1]
        for row in collect_tuples(revenue_forecast(spark, store).orderBy("year_month"))
    ]
    assert forecasts == pytest.approx([0] * 12 + [8] * 12)


def test_recommendations_exclude_owned_tracks_and_outperform_popularity_baseline(
    setting, learnable
):
    session, location = setting
    purchases = connect_duckdb(location).execute(f"""
        select distinct customer_id, track_id,
               invoice_date::date <= max(invoice_date::date) over () - 180
        from {DATED_SALES_SQL} join tracks using (track_id)
    """)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, track, is_train in purchases.fetchall():
        (train if is_train else holdout)[customer].add(track)
    buyer_counts = Counter(track for tracks in train.values() for track in tracks)
    popular_tracks = sorted(
        buyer_counts, key=lambda track: (-buyer_counts[track], track)
    )

    recommended, hits = defaultdict(list), []
    for customer, rank, track, is_hit in sorted(
        collect_tuples(track_recommendations(session, location))
    ):
        assert (
            track in buyer_counts
            and track not in train[customer]
            and track not in recommended[customer]
        )
        recommended[customer].append(track)
        assert rank == len(recommended[customer])
        assert is_hit == (track in holdout[customer])
        hits += [track] * is_hit
    for customer, owned in train.items():
        assert owned and len(recommended[customer]) == min(
            10, len(buyer_counts) - len(owned)
        )

    if learnable:
        baseline_hits = sum(
            len(
                holdout[customer]
                & set(
                    [t for t in popular_tracks[: len(owned) + 10] if t not in owned][
                        :10
                    ]
                )
            )
            for customer, owned in train.items()
        )
        assert len(hits) >= 1.2 * baseline_hits
        assert sum(track not in popular_tracks[:20] for track in hits) >= 0.3 * len(
            hits
        )


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    setting, learnable, tmp_path
):
    session, location = setting
    line_counts = connect_duckdb(location).sql("""
        select customer_id, genre_id, count(*) as n
        from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
        join tracks using (track_id) join genres using (genre_id) group by all
    """)
    count_matrix = (
        line_counts.df()
        .pivot(index="customer_id", columns="genre_id", values="n")
        .fillna(0)
    )
    assignments = sorted(
        collect_tuples(customer_segments(session, location, str(tmp_path)))
    )
    assert [row[:2] for row in assignments] == list(count_matrix.sum(axis=1).items())
    stored_pdf = segment_centres(session, str(tmp_path)).read().toPandas()
    if not assignments:
        assert stored_pdf.empty
        return

    profiles = count_matrix.div(count_matrix.sum(axis=1), axis=0)
    segments = np.array([segment for *_, segment in assignments])
    centroids = profiles.groupby(segments).mean()
    assert set(segments) <= set(range(8))
    stored_centroids = stored_pdf.pivot(
        index="segment", columns="genre_id", values="share"
    )
    assert np.allclose(stored_centroids[centroids.columns], centroids)
    assert dict(zip(stored_pdf.segment, stored_pdf.n_customers)) == Counter(segments)

    sq_distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = (
        (profiles.values - centroids.loc[segments].values) ** 2
    ).sum(axis=1)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).values.sum()
        or not learnable
    )


def test_identical_profiles_share_segment_even_if_other_segments_are_empty(
    spark, store_of
):
    genres_by_customer = {0: [1, 2], 1: [1, 2, 1, 2], 2: [1, 2, 2]}
    lines = [
        (customer, genre)
        for customer, genres in genres_by_customer.items()
        for genre in genres
    ]
    store = store_of(
        genres=[(1,), (2,)],
        tracks=[{"track_id": i, "genre_id": i} for i in (1, 2)],
        customers=[(customer,) for customer in genres_by_customer],
        invoices=[(customer, customer) for customer in genres_by_customer],
        invoice_lines=[(i, *line) for i, line in enumerate(lines)],
    )
    first, second, third = [
        row[2] for row in sorted(collect_tuples(customer_segments(spark, store)))
    ]
    assert first == second != third


def test_segments_handle_high_genre_cardinality_and_warn_at_iteration_limit(
    spark, store_of, caplog
):
    store = store_of(
        genres=[(i,) for i in range(10_001)],
        tracks=[{"track_id": i, "genre_id": 10_000 * (i % 2)} for i in range(4)],
        customers=[(i,) for i in range(4)],
        invoices=[(i, i) for i in range(4)],
        invoice_lines=[(i, i, i) for i in range(4)],
    )
    a, b, c, d = [
        row[2]
        for row in sorted(collect_tuples(customer_segments(spark, store, max_steps=1)))
    ]
    assert a == c != b == d and "may not have settled" in caplog.text


def test_recommendation_partitions_stay_balanced_with_skewed_genre_and_artist(strained):
    purchases_df = strained.range(30_000).selectExpr(
        "id AS customer_id", "id % 2 AS track_id", "0L AS genre_id", "0L AS artist_id"
    )
    candidates_df = recommendations._score_candidates(purchases_df, 10)
    partition_sizes = [
        size
        for _, size in collect_tuples(
            candidates_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        len(partition_sizes) == 10 and max(partition_sizes) < sum(partition_sizes) / 4
    )


def area_under_roc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels]
    return np.mean((margins > 0) + 0.5 * (margins == 0))


def test_repeat_scores_match_recency_baseline_auc_and_are_calibrated(
    setting, learnable
):
    session, location = setting
    expected = connect_duckdb(location).execute("""
        select customer_id, min(age) filter (age >= 0), min(age) < 0 from (
            select customer_id, max(invoice_date::date) over () - 180 - invoice_date::date as age
            from invoices join customers using (customer_id)
        ) group by all having max(age) >= 0 order by all
    """)
    predictions = sorted(collect_tuples(repeat_purchase_scores(session, location)))
    assert [row[:3] for row in predictions] == expected.fetchall()
    assert all(0 <= row[3] <= 1 for row in predictions)
    if learnable:
        _, recency_days, labels, probabilities = map(np.array, zip(*predictions))
        assert (
            area_under_roc(probabilities, labels)
            >= area_under_roc(-recency_days, labels) - 0.01
        )
        assert abs(probabilities.mean() - labels.mean()) <= 0.1


@pytest.mark.parametrize(
    "dates",
    [("2024-01-01", "2024-08-01"), ("2020-01-01", "2024-08-01")],
    ids=["nothing to learn from", "one outcome only"],
)
def test_repeat_scores_handle_insufficient_training_data(spark, store_of, dates):
    store = store_of(
        customers=[(1,)], invoices=[(i, 1, day) for i, day in enumerate(dates)]
    )
    [(_, _, bought_again, probability)] = collect_tuples(
        repeat_purchase_scores(spark, store)
    )
    assert bought_again and 0 <= probability <= 1


def test_genre_prediction_outperforms_majority_class_baseline(setting, learnable):
    session, location = setting
    labels_sql = (
        "select track_id, genres.genre_id from tracks left join genres using (genre_id)"
    )
    predictions = sorted(collect_tuples(track_genre_prediction(session, location)))
    assert [row[:2] for row in predictions] == sorted(
        connect_duckdb(location).execute(labels_sql).fetchall()
    )
    label_counts = Counter(genre for _, genre, _ in predictions if genre is not None)
    assert all(predicted in label_counts for *_, predicted in predictions)
    if learnable:
        n_errors = sum(
            genre not in (None, predicted) for _, genre, predicted in predictions
        )
        assert n_errors <= 0.2 * (label_counts.total() - max(label_counts.values()))


def test_genre_prediction_is_leave_one_out(spark, store_of):
    def predict_genres(*genres):
        tracks = [
            (i, "Song", 1, 1, genre, "Composer") for i, genre in enumerate(genres)
        ]
        store = store_of(genres=[(1,), (2,)], tracks=tracks)
        return [
            row[2]
            for row in sorted(collect_tuples(track_genre_prediction(spark, store)))
        ]

    assert predict_genres(1, None) == [None, 1]
    assert predict_genres(1, 2) == [2, 1]


def test_relabelling_a_track_does_not_change_its_own_prediction(spark, awkward):
    store = Store(spark, awkward)
    genre_ids = [None, *(genre_id for genre_id, _ in collect_tuples(store.genres))]
    before = sorted(collect_tuples(track_genre_prediction(spark, store)))
    for (track_id, _, predicted), genre_id in zip(before[::50], genre_ids):
        is_target_track = col("track_id") == track_id
        label = when(is_target_track, genre_id).otherwise(col("genre_id"))
        tracks_df = store.tracks.withColumn("genre_id", label)
        modified_store = Store(spark, awkward, frames={"tracks": tracks_df})
        after = collect_tuples(
            track_genre_prediction(spark, modified_store).where(is_target_track)
        )
        assert after == [(track_id, genre_id, predicted)]


@pytest.mark.parametrize(
    "learned",
    [
        lambda *args: revenue_forecast(*args)
        .where("phase = 'backtest'")
        .drop("actual_revenue"),
        lambda *args: track_recommendations(*args).drop("bought_later"),
        lambda *args: repeat_purchase_scores(*args).drop("bought_again"),
    ],
    ids=["forecast", "recommendations", "repeat purchase"],
)
def test_holdout_data_does_not_leak_into_predictions(spark, data_dir, learned):
    store = Store(spark, data_dir / "sf0.001")
    max_date = store.invoices.agg(F.max(to_date("invoice_date"))).first()[0]
    is_holdout = date_diff(lit(max_date), "invoice_date") < 150
    replacement_id = store.customers.first().customer_id
    customer_id_col = when(is_holdout, replacement_id).otherwise(col("customer_id"))
    invoices_df = store.invoices.withColumn("customer_id", customer_id_col)
    modified_store = Store(spark, store.location, frames={"invoices": invoices_df})
    before, after = [
        {r[:-1]: r[-1] for r in collect_tuples(learned(spark, s))}
        for s in (store, modified_store)
    ]
    assert before and after == pytest.approx(before, abs=1e-6)
