"""Test the quality classifier on held-out labels, and site prior shrinkage against its formulas."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text
from tests.support import make_df, collect_tuples
from tillroll.llm import urls
from tillroll.llm.corpus import read_table
from tillroll.llm.quality_classifier import score_quality, with_site_priors
from tillroll.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_sample_labels(spark, sample, tmp_path):
    labels = read_table(spark, sample, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    predictions = dict(
        collect_tuples(quality_scores(spark, str(tmp_path)).select("doc_id", "kept"))
    )
    assert len(predictions) == read_table(spark, sample, "documents").count()
    correct = [
        predictions[doc_id] == quality
        for doc_id, quality in collect_tuples(labels.filter("doc_id % 3 = 0"))
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_priors_for_two_hosts_match_hand_computed_values(spark):
    # The variance is 0.02 within hosts and 0.07 between them. That gives a prior weight of less than
    # one document, so it is clamped to one.
    rows = [("a", "a/", 0.8), ("a", "a/", 0.6), ("b", "b/", 0.4), ("b", "b/", 0.2)]
    scored_df = with_site_priors(make_df(spark, rows, "host", "path", "text_score"))
    top_row = scored_df.orderBy(desc("text_score")).first()
    assert (top_row.host_prior, top_row.path_prior) == pytest.approx((0.55, 0.55))
    assert top_row.score == pytest.approx(0.8 * 0.55 / (0.8 * 0.55 + 0.2 * 0.45))


def test_sparse_sites_shrink_to_parent_and_large_site_priors_dominate_ambiguous_scores(
    strained,
):
    rng, rows = np.random.default_rng(0), []

    def add_site_rows(host: str, path: str, positive_rate: float, n_docs: int) -> None:
        scores = np.where(rng.random(n_docs) < positive_rate, 0.95, 0.05)
        rows.extend(
            (host, f"{host}/{path}", score) for score in [*scores.tolist(), 0.5]
        )

    for host in range(60):
        host_rate = rng.beta(6, 6)
        for path in "abc":
            add_site_rows(
                str(host), path, rng.beta(12 * host_rate, 12 * (1 - host_rate)), 20
            )
    add_site_rows("press", "news", 0.98, 600)
    add_site_rows("press", "forum", 0.05, 150)
    add_site_rows("press", "new", 0, 0)
    add_site_rows("tiny", "a", 0, 1)
    scored_df = with_site_priors(make_df(strained, rows, "host", "path", "text_score"))
    ambiguous_rows = {
        row.path: row for row in scored_df.filter("text_score = 0.5").collect()
    }

    assert (
        ambiguous_rows["press/news"].score > 0.85
        and ambiguous_rows["press/forum"].score < 0.15
    )
    assert ambiguous_rows["press/new"].path_prior == pytest.approx(
        ambiguous_rows["press/new"].host_prior
    )
    assert ambiguous_rows["press/new"].host_prior == pytest.approx(0.76, abs=0.03)
    global_mean = np.mean([row[2] for row in rows])
    assert global_mean - 0.1 < ambiguous_rows["tiny/a"].host_prior < global_mean


def test_handles_edge_cases_with_sites_parsed_from_urls(strained):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 80) if i % 4 else generate_text(rng, 80).upper()
        for i in range(120)
    ]
    rows = [
        (i, text, None, f"http://{i % 3}.example/{i % 2}/p")
        for i, text in enumerate(texts)
    ]
    docs = make_documents_df(
        strained,
        rows + make_edge_case_documents(),
        "host",
        "path",
        "score",
        "n",
        "label",
    )
    labels = [(i, int(i % 4 > 0)) for i in range(60)] + [
        (0, 0),
        (61, None),
        (None, 1),
        (-5, 1),
    ]
    labels = strained.createDataFrame(labels, LABEL_SCHEMA)

    predictions = collect_tuples(
        score_quality(docs, labels, urls.host("source"), urls.section("source"))
    )
    assert len(predictions) == docs.count() and all(
        0 <= row[1] <= 1 for row in predictions
    )
    assert all(kept == (i % 4 > 0) for i, _, kept, *_ in predictions if i in range(120))


def test_handles_empty_inputs(spark):
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    site_col = col("source")
    assert (
        collect_tuples(
            score_quality(make_documents_df(spark, []), labels, site_col, site_col)
        )
        == []
    )
    [(_, score, kept, *_)] = collect_tuples(
        score_quality(make_documents_df(spark, [(1, "a")]), labels, site_col, site_col)
    )
    assert (score, kept) == (0.5, True)
