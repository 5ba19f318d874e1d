"""Tests for URL rules and for the tree model on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import generate_words
from tests.support import collect_tuples
from tillroll.llm import urls
from tillroll.llm.url_filter import UrlModel, classify_urls, train_url_model

RULES = {"org/": "allow", "example.org/es/": "block", "a.example.org/e": "allow"}
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_pages_df(session, page_urls):
    df = session.createDataFrame(
        enumerate(page_urls), "page_id bigint, url string"
    ).coalesce(2)
    return df.withColumns(
        {name: lit("clash") for name in ("host", "features", "probability")}
    )


def generate_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    """Generate allowed article URLs and blocked URLs that each have one suspicious trait."""
    rows = []
    for _ in range(count):
        site, *segments = generate_words(rng, rng.randint(2, 4))
        host = f"{site}.example"
        path = "/".join(segments)
        variant = rng.randrange(10)
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}.example/{path}",
            f"http://{host}/{path}?{'&'.join(f'{word}=1' for word in generate_words(rng, 5))}",
            f"http://{host}/{'/'.join(generate_words(rng, 7))}",
            f"http://{site}.invalid/{path}",
            f"http://{host}/{path}.exe",
        ]
        allowed_url = f"http://{host}/{path}{rng.choice(['', '.htm', '?page=2'])}"
        rows.append(
            (blocked_urls[variant], True)
            if variant < len(blocked_urls)
            else (allowed_url, False)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    examples = generate_labelled_urls(random.Random(0), 4000)
    examples += [(None, True), ("http://a.example/", None), *examples[:50]]
    return train_url_model(
        spark.createDataFrame(examples, LABELLED_URL_SCHEMA), urls_per_label=1000
    )


def test_model_classifies_held_out_urls(spark, model):
    page_urls, labels = zip(*generate_labelled_urls(random.Random(1), 1000))
    predictions = sorted(
        collect_tuples(classify_urls(make_pages_df(spark, page_urls), model, {}))
    )
    assert (
        sum((row[4] == "block") == label for row, label in zip(predictions, labels))
        >= 980
    )


def test_longest_matching_rule_overrides_score(spark):
    cases = [
        (
            "https://Example.ORG/es/1?q=/x#y",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://x.y.example.org/es/",
            "x.y.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.example.org/es/",
            "a.example.org",
            "/es/",
            "a.example.org/e",
            "allow",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://É.test/r/http://x.org/", "É.test", "/r/http://x.org/", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]), UrlModel(1.0, {}), RULES
    )
    assert [row[1:5] for row in sorted(collect_tuples(classified_df))] == [
        case[1:] for case in cases
    ]


def test_edge_case_and_duplicate_rows_are_all_scored(spark, model):
    edge_df = make_pages_df(
        spark, [None, "", "://", "🎵://\n/\0", f"http://a.example/{'x1/' * 50_000}"]
    )
    pages_df = edge_df.union(edge_df).union(edge_df.withColumn("page_id", lit(None)))
    scores = [row[-1] for row in collect_tuples(classify_urls(pages_df, model, RULES))]
    assert len(scores) == 15 and all(0 <= score <= 1 for score in scores)
    assert collect_tuples(classify_urls(make_pages_df(spark, []), model, RULES)) == []


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("a://b", True)], "block")]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, examples, verdict
):
    model = train_url_model(spark.createDataFrame(examples, LABELLED_URL_SCHEMA))
    assert (
        collect_tuples(
            classify_urls(make_pages_df(spark, ["http://c.test/"]), model, {})
        )[0][4]
        == verdict
    )


def test_extracts_url_features(spark):
    url = lit("ab://a-1.bb/c/d.HTM?e=2&f#g")
    columns = (
        urls.extract_lexical_features(url)
        | urls.extract_suffixes(url)
        | {"section": urls.section(url)}
    )
    row = spark.range(1).withColumns(columns).first()
    assert (row.length, row.host_depth, row.path_depth, row.n_parameters) == (
        27,
        2,
        2,
        2,
    )
    assert (row.domain_suffix, row.file_suffix, row.section) == ("bb", "htm", "c")
    assert (row.digit_ratio, row.host_entropy) == pytest.approx(
        (2 / 27, 2.2516), abs=1e-4
    )


def test_rare_suffix_does_not_cause_target_leakage(spark):
    # URLs with deep paths are blocked, with about 10% label noise.
    is_deep = "id % 2 = 0"
    path_expr = f"IF({is_deep}, 'a/b/c/', '') || 'page.' || lpad(id, 4, '0')"
    labelled_df = spark.range(1200).selectExpr(
        "id",
        f"'https://site.example/' || {path_expr} AS url",
        f"{is_deep} AS deep",
        f"({is_deep}) != (pmod(hash(id), 10) = 0) AS blocked",
    )
    model = train_url_model(labelled_df.filter("id < 1000"), n_trees=3, depth=2)
    holdout_df = model.with_score(labelled_df.filter("id >= 1000"))
    assert holdout_df.filter("(score > 0.5) = deep").count() >= 190
