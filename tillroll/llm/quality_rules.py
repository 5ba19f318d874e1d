"""Quality filtering with heuristic rules and outlier detection per language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    ifnull,
    lit,
    posexplode,
    to_json,
    xxhash64,
)

from tillroll.cluster.scratch import stage
from tillroll.llm.robust_covariance import RobustCovariance
from tillroll.llm.runtime import workspace
from tillroll.llm.text_statistics import (
    FEATURES,
    feature_vector,
    compute_text_statistics,
)
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import top_k_per_group

# Grouping columns for each peer group level, from most to least specific.
_PEER_GROUP_KEYS = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}
_OUTPUT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    Features of high-quality text are far more heavy-tailed than a normal distribution, so
    ``max_distance`` is well above a chi-squared quantile. A peer group needs ``min_peers`` distinct
    documents to serve as a baseline.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_distance: float = 8.0
    min_peers: int = 100
    support: float = 0.75

    def base_failed(self) -> Column:
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept``, ``distance`` and ``compared_with``.

    A robust mean and covariance of the features are fitted per ``lang`` and ``source`` on documents
    that pass the base rules. Those documents are kept unless their Mahalanobis distance exceeds the
    threshold. A source with too few documents falls back to its language, and then to the corpus.
    If the corpus is also too small, the distance is null and only the base rules apply. Feature
    vectors are deduplicated before fitting, so duplicates cannot dominate a baseline.

    Null text has no words. A null language or source forms its own group. Every row is evaluated,
    even if its id is null or duplicated.
    """
    estimator = RobustCovariance(
        tuple(f.resolution for f in FEATURES.values()), rules.support
    )
    with workspace(docs.sparkSession) as materialize:
        counts = materialize(
            compute_text_statistics(docs, "doc_id", "lang", "source")
        ).withColumns(
            {
                "base_failed": rules.base_failed(),
                "point": feature_vector(),
                "groups": _peer_group_ids(),
            }
        )
        points = materialize(
            counts.filter("NOT base_failed").select("point", "groups").distinct()
        )
        peer_groups = materialize(_select_narrowest_groups(points, rules.min_peers))
        members = points.select("point", explode("groups").alias("group"))
        training_points = lookup(
            members, peer_groups.select("group").distinct(), "group", "left_semi"
        )
        baselines = materialize(
            lookup(
                peer_groups,
                estimator.fit(materialize(training_points), materialize),
                "group",
            )
        )

        is_outlier = ifnull(col("distance") > rules.max_distance, lit(False))
        is_kept = (~col("base_failed") & ~is_outlier).alias("kept")
        return stage(
            lookup(counts, baselines, "groups", "left")
            .withColumn("distance", F.round(estimator.distance(), 6))
            .select(
                "doc_id",
                *_OUTPUT_COUNT_COLUMNS,
                "base_failed",
                is_kept,
                "distance",
                "compared_with"
            )
        )


def _peer_group_ids() -> Column:
    """Return an array of the document's peer group ids, one per level."""
    keys = [
        to_json(array(lit(level), *columns))
        for level, columns in _PEER_GROUP_KEYS.items()
    ]
    return array(*map(xxhash64, keys))


def _select_narrowest_groups(points: DataFrame, min_peers: int) -> DataFrame:
    """Select the first ``group`` with at least ``min_peers`` points from each ``groups`` array."""
    counts = points.groupBy("groups").count()
    candidates = counts.select("*", posexplode("groups").alias("place", "group"))
    sizes = candidates.groupBy("group").agg(F.sum("count").alias("size"))
    eligible = lookup(
        candidates, sizes.filter(col("size") >= min_peers), "group", "left_semi"
    )
    level = get(lit(list(_PEER_GROUP_KEYS)), "place").alias("compared_with")
    return top_k_per_group(eligible, ["groups"], 1, ["place"]).select(
        "groups", "group", level
    )
