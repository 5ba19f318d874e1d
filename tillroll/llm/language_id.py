"""Hierarchical language identification: predict the family, then the language within it.

Each level uses one-vs-one voting over linear support vector machines (SVMs). An SVM for two related
languages is trained on only those two, so its weights focus on the features that distinguish them.
The SVMs are trained in parallel, one per task.
"""

import functools
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillroll.llm.linear_svm import SparseUnitVector, fit_svm, build_ngram_vectors
from tillroll.llm.runtime import Columns, map_slices, workspace
from tillroll.llm.sampling import sample_per_group
from tillroll.operators.joins import repartition_for_fanout

UNDETERMINED = "und"

# Families of related languages, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
}

_FAMILY_CLASSIFIER_KEY = "all families"
_EXAMPLE_SCHEMA = "label string, places binary, values binary"
_SVM_KEY_SCHEMA = "vote string, first string, second string"
_PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, family string"
# Sigmoid scale for converting margins to confidence: a document on the SVM margin scores 0.95.
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier over ``labels``, with one ``weights`` column per label pair."""

    labels: Sequence[str]
    weights: np.ndarray | None

    def decide(self, vector: SparseUnitVector) -> tuple[str, float]:
        """Return the label with the most votes and its confidence.

        A label's minimum pairwise margin determines its confidence and breaks ties.
        """
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        label_margins = {label: [] for label in self.labels}
        margins = (vector.values @ self.weights[vector.places]).tolist()
        for (first, second), margin in zip(
            itertools.combinations(self.labels, 2), margins
        ):
            label_margins[first].append(margin)
            label_margins[second].append(-margin)
        scores = [
            (sum(m > 0 for m in ms), min(ms), label)
            for label, ms in label_margins.items()
        ]
        _, min_margin, best_label = max(scores)
        return best_label, float(1 + np.tanh(_MARGIN_SCALE * min_margin / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Each SVM uses 256 KiB."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, vector: SparseUnitVector) -> tuple[str, float, str | None]:
        """Return the predicted language, confidence score and language family."""
        if not self.languages or not len(vector.places):
            return UNDETERMINED, 0.0, None
        family, family_confidence = self.families.decide(vector)
        language, confidence = self.languages[family].decide(vector)
        return language, family_confidence * confidence, family


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the full ``text`` of up to ``docs_per_language`` documents per ``lang``.

    Documents with no language label or no letters are skipped.
    """
    spark = docs.sparkSession
    labelled = docs.filter(col("text").rlike(r"\p{L}")).selectExpr(
        "text", "lang AS label"
    )
    with workspace(spark) as materialize:
        sample = repartition_for_fanout(
            sample_per_group(labelled, "label", "text", docs_per_language), "text"
        )
        examples = materialize(map_slices(sample, _vectorize, _EXAMPLE_SCHEMA))
        family_by_lang = {
            code: family for family, codes in families.items() for code in codes
        }
        langs_by_family: dict[str, list[str]] = {}
        for (language,) in sorted(examples.select("label").distinct().collect()):
            langs_by_family.setdefault(
                family_by_lang.get(language, language), []
            ).append(language)

        classifier_specs = {
            family: {code: [code] for code in codes}
            for family, codes in langs_by_family.items()
        }
        classifier_specs[_FAMILY_CLASSIFIER_KEY] = langs_by_family
        assignments = spark.createDataFrame(
            _build_training_assignments(classifier_specs),
            f"{_SVM_KEY_SCHEMA}, label string, sign int",
        )
        svms = (
            repartition_for_fanout(
                examples.join(broadcast(assignments), "label"),
                "vote",
                "first",
                "second",
            )
            .groupBy("vote", "first", "second")
            .applyInArrow(_fit_pairwise_svm, f"{_SVM_KEY_SCHEMA}, weights binary")
        )
        weights = {
            row[:3]: np.frombuffer(row.weights, np.float32) for row in svms.collect()
        }

    def build_classifier(name: str) -> OneVsOneClassifier:
        columns = [
            weights[name, *pair]
            for pair in itertools.combinations(classifier_specs[name], 2)
        ]
        return OneVsOneClassifier(
            list(classifier_specs[name]), np.column_stack(columns) if columns else None
        )

    return LanguageModel(
        build_classifier(_FAMILY_CLASSIFIER_KEY),
        {family: build_classifier(family) for family in langs_by_family},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family``. The prediction is ``und``
    with score 0 if the text is null or has no letters, or if the model is empty. Every input row
    gets a prediction, including rows with null or duplicate ids.
    """
    predict = functools.partial(
        _predict, docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_slices(
        docs.select(col("doc_id").cast("bigint"), "text"), predict, _PREDICTION_SCHEMA
    )


def _build_training_assignments(
    classifier_specs: Mapping[str, Mapping[str, list[str]]],
) -> list[tuple]:
    """Assign languages to the positive or negative class of each pairwise SVM."""
    return [
        (name, first, second, language, sign)
        for name, langs_by_label in classifier_specs.items()
        for first, second in itertools.combinations(langs_by_label, 2)
        for label, sign in [(first, 1), (second, -1)]
        for language in langs_by_label[label]
    ]


def _vectorize(docs: pa.RecordBatch) -> Columns:
    vectors = build_ngram_vectors(docs["text"])
    return {
        "label": docs["label"],
        "places": [vector.places.astype(np.uint16).tobytes() for vector in vectors],
        "values": [vector.values.astype(np.float32).tobytes() for vector in vectors],
    }


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("sign", "places", "values")]
    )
    vectors = [
        SparseUnitVector(
            np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32)
        )
        for indices, values in zip(
            examples["places"].to_pylist(), examples["values"].to_pylist()
        )
    ]
    weights = fit_svm(vectors, examples["sign"].to_numpy())
    svm_key = examples.select(["vote", "first", "second"]).slice(0, 1)
    return svm_key.append_column("weights", [[weights.tobytes()]])


def _predict(model: Broadcast, docs: pa.RecordBatch) -> Columns:
    predictions = zip(*map(model.value.identify, build_ngram_vectors(docs["text"])))
    return dict(
        zip(["lang_pred", "score", "family"], predictions), doc_id=docs["doc_id"]
    )
