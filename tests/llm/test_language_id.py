"""Test language identification on held-out documents."""

import random
import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.llm.corpus import read_table
from tillroll.llm.language_id import identify_languages, train_language_model
from tillroll.llm.queries import document_languages

# Synthetic languages with real language codes. Languages in one family differ by one syllable.
LANGUAGE_SYLLABLES = {
    "da": "sk en er og il de bø".split(),
    "no": "sk en er og il de kj".split(),
    "sv": "sk en er og il de ä".split(),
    "es": "la os ra que do ta ñ".split(),
    "pt": "la os ra que do ta ão".split(),
    "el": "κα το ος ρι με να".split(),
}


def corpus(seed: int, docs_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    codes = list(LANGUAGE_SYLLABLES) * docs_per_language
    return [
        (i, generate_text(rng, rng.randint(15, 80), LANGUAGE_SYLLABLES[code]), code)
        for i, code in enumerate(codes)
    ]


@pytest.fixture(scope="module")
def model(strained):
    invalid_rows = [(1, None, "fi"), (2, "12 34", "fi"), (3, "no language", None)]
    return train_language_model(
        make_documents_df(strained, corpus(0, 80) + invalid_rows, "label"), 50
    )


def test_identifies_languages_in_held_out_sample_split(spark, sample):
    labels = dict(
        collect_tuples(read_table(spark, sample, "documents").select("doc_id", "lang"))
    )
    rows = collect_tuples(document_languages(spark, sample))
    assert {row[:2] for row in rows} == {
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i in labels
    }
    correct = [language == labels[i] for i, held_out, language, *_ in rows if held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_trains_one_vs_one_classifiers_between_and_within_families(model):
    assert sorted(model.families.labels) == ["Germanic", "Romance", "el"]
    assert (
        model.families.weights.shape[1]
        == model.languages["Germanic"].weights.shape[1]
        == 3
    )
    assert model.languages["Romance"].labels == ["es", "pt"]


def test_distinguishes_related_languages_using_only_text(spark, model):
    held_out_rows = corpus(1, 40)
    mislabelled_df = make_documents_df(
        spark, [(i, text, "el", "el") for i, text, _ in held_out_rows]
    )
    predictions = sorted(collect_tuples(identify_languages(mislabelled_df, model)))
    assert sum(
        row[1] == expected[2] for row, expected in zip(predictions, held_out_rows)
    ) >= 0.97 * len(held_out_rows)


def test_scores_all_edge_cases_and_marks_text_without_letters_undetermined(
    spark, model
):
    rows = make_edge_case_documents()
    predictions = collect_tuples(
        identify_languages(make_documents_df(spark, rows, "score", "family"), model)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    undetermined = {
        EDGE_CASE_TEXTS[row[0] - 10_000]
        for row in predictions
        if row[1:] == ("und", 0, None)
    }
    assert undetermined == {None, "", " \t\r\n\x0b\x0c ", "1234 5678 !!! ###"}
    assert collect_tuples(identify_languages(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("examples", "language"), [([], "und"), ([(1, "word", "en")], "en")]
)
def test_model_with_zero_or_one_language_predicts_constant_label(
    spark, examples, language
):
    model = train_language_model(make_documents_df(spark, examples))
    assert (
        collect_tuples(
            identify_languages(make_documents_df(spark, [(1, "mot")]), model)
        )[0][1]
        == language
    )
