"""Test quality counts against reference SQL, and robust estimates on data with known outliers."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    run_reference_sql,
    make_documents_table,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.cluster.scratch import stage
from tillroll.llm.corpus import read_table
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.queries import quality_outliers
from tillroll.llm.robust_covariance import RobustCovariance


def test_sample_results_agree_with_reference_counts_and_quality_labels(spark, sample):
    result_df = quality_outliers(spark, sample)
    assert to_multiset(result_df.select(result_df.columns[:7])) == run_reference_sql(
        "basic_quality_counts", sample
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_tuples(
            labelled_df.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k")
        )
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_handles_edge_cases_and_rule_boundaries_in_corpus_too_small_for_baseline(
    strained,
):
    words = [f"w{i}" for i in range(60)]
    texts = [
        words[:19],
        words[:20],
        words[:51] + words[:9],
        words[:50] + words[:9],
        ["la"] * 9 + words,
    ]
    rows = [*enumerate(map(" ".join, texts)), *make_edge_case_documents()]
    result_df = apply_quality_rules(
        make_documents_df(strained, rows, "kept", "point", "group", "n_words")
    )

    expected = run_reference_sql(
        "basic_quality_counts", documents=make_documents_table(rows)
    )
    assert to_multiset(result_df.select(result_df.columns[:7])) == expected
    boundary_df = result_df.filter("doc_id BETWEEN 0 AND 4").select(
        "doc_id", "n_repeat_words", "kept"
    )
    expected = [
        (0, 0, False),
        (1, 0, True),
        (2, 18, True),
        (3, 18, False),
        (4, 9, True),
    ]
    assert sorted(collect_tuples(boundary_df)) == expected
    assert result_df.filter("distance IS NOT NULL OR kept = base_failed").isEmpty()


def test_baseline_is_fitted_per_source_and_not_skewed_by_duplicates(strained):
    rng = random.Random(0)

    def make_text() -> str:
        return generate_text(rng, rng.randint(60, 400))

    rows = [(i, make_text(), "xx", "news") for i in range(400)]
    rows += [(1000 + i, make_text().upper(), "xx", None) for i in range(110)]
    rows += [(2000 + i, rows[400][1], "xx", "news") for i in range(900)]
    rows += [
        (3000, make_text(), "xx", None),
        (3001, make_text(), "xx", "rare"),
        (3002, make_text(), None, None),
    ]
    rows += [(3003, make_text().replace(" ", " | "), "xx", "rare")]
    result_df = apply_quality_rules(make_documents_df(strained, rows))
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(result_df.select("doc_id", "kept", "compared_with"))
    }

    assert {actual[i] for i in actual if i < 2000} == {(True, "source")}
    assert {actual[i] for i in actual if 2000 <= i <= 3000} == {(False, "source")}
    small_groups = [actual[i] for i in (3001, 3002, 3003)]
    assert small_groups == [(True, "language"), (True, "corpus"), (False, "language")]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(apply_quality_rules(make_documents_df(spark, []))) == []


def test_robust_estimate_ignores_outlier_cluster_and_recovers_covariance(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 1]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 20_000)
    # These are multivariate outliers: no single coordinate is extreme.
    outliers = rng.normal([4.5, -0.2, 3], 0.3, (3000, 3))
    points = pa.table(
        {
            "group": [0] * len(inliers) + [1] * 23_000,
            "point": [*inliers, *inliers, *outliers],
        }
    )
    estimates_df = RobustCovariance((0.001,) * 3).fit(
        spark.createDataFrame(points), stage
    )
    (_, _, clean_whitening, _), (_, centre, contaminated_whitening, _) = sorted(
        collect_tuples(estimates_df)
    )

    clean_whitening = np.reshape(clean_whitening, (3, 3))
    contaminated_whitening = np.reshape(contaminated_whitening, (3, 3))
    assert np.linalg.inv(clean_whitening.T @ clean_whitening) == pytest.approx(
        covariance, abs=0.35
    )
    assert centre == pytest.approx([1, 2, 3], abs=0.1)
    assert (
        np.linalg.norm((outliers - centre) @ contaminated_whitening.T, axis=1).min() > 4
    )
