"""Document quality scoring from text features and site-level priors.

A classifier predicts the probability that each document is high quality. Hierarchical empirical
Bayes then aggregates those probabilities into a posterior per host, shrunk towards the corpus mean,
and per path, shrunk towards its host. Shrinkage strength is estimated from the between-site
variance by the method of moments. The path posterior is the prior for the document's final score.

All site statistics are grouped sums, so even a heavily skewed host shuffles one row per task.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from tillroll.cluster.scratch import Stage, stage
from tillroll.llm.runtime import workspace
from tillroll.llm.sampling import sort_into_single_partition, sample_per_group
from tillroll.llm.text_statistics import FEATURES, compute_text_statistics
from tillroll.operators.joins import lookup

_SUM_COLUMNS = ("n", "total", "squares")
# Probabilities are clipped away from 0 and 1 to keep the log-odds finite.
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class _VarianceComponents:
    """Within-site and between-site variance of text scores at one level of the hierarchy."""

    within: float
    between: float

    def posterior(self, parent_mean: Column) -> Column:
        """Return the leave-one-out site mean, shrunk towards the parent mean."""
        if self.between <= 0:
            return parent_mean
        prior_weight = max(self.within / self.between, 1.0)
        loo_count = col("n") - 1
        loo_sum = col("total") - col("text_score")
        return (loo_sum + prior_weight * parent_mean) / (loo_count + prior_weight)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    docs_per_label: int = 50_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each document's quality from its text and its site.

    Returns ``doc_id``, ``score``, ``kept``, ``text_score``, ``host_prior`` and ``path_prior``.

    ``host`` and ``path`` identify each document's site, for instance ``urls.host("url")`` and
    ``urls.section("url")``. ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. A logistic
    regression is fitted on up to ``docs_per_label`` documents per class; site priors use all
    documents.

    Null labels are ignored. Unless both classes are present, the text score is constant (1/2 if
    there are no labels). Null text is treated as empty, and a null host or path forms its own site.
    Every row is scored and contributes to its site's prior, even if its id is null or duplicated.
    """
    keyed_docs = docs.select(
        "doc_id",
        "text",
        xxhash64(isnull(host), host).alias("host"),
        xxhash64(isnull(host), host, isnull(path), path).alias("path"),
    )
    with workspace(docs.sparkSession) as materialize:
        counts = materialize(
            compute_text_statistics(keyed_docs, "doc_id", "host", "path")
        )
        text_score = _fit_classifier(counts, labels, docs_per_label, materialize).alias(
            "text_score"
        )
        return stage(
            with_site_priors(
                counts.select("doc_id", "host", "path", text_score), materialize
            )
            .withColumn("kept", col("score") >= min_score)
            .select("doc_id", "score", "kept", "text_score", "host_prior", "path_prior")
        )


def with_site_priors(df: DataFrame, materialize: Stage = stage) -> DataFrame:
    """Add host and path priors and the final ``score``, given any calibrated ``text_score``.

    ``host`` and ``path`` must not be null, and a path must belong to a single host.
    """
    text_score = col("text_score")
    sums = df.groupBy("host", "path").agg(
        count("*"), F.sum(text_score), F.sum(text_score**2)
    )
    paths = materialize(sums.toDF("host", "path", *_SUM_COLUMNS))
    hosts = materialize(
        paths.groupBy("host").agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
    global_mean = lit(hosts.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")

    levels = [
        ("host", hosts, [], global_mean),
        ("path", paths, ["host"], col("host_prior")),
    ]
    for level, site_stats, parent_keys, parent_prior in levels:
        prior = _estimate_variance_components(site_stats, parent_keys).posterior(
            parent_prior
        )
        df = lookup(df, site_stats.select(level, *_SUM_COLUMNS), level)
        df = df.withColumn(f"{level}_prior", prior).drop(*_SUM_COLUMNS)
    log_likelihood_ratio = _logit(text_score) - _logit(global_mean)
    return df.withColumn(
        "score", _sigmoid(log_likelihood_ratio + _logit(col("path_prior")))
    )


def _fit_classifier(
    counts: DataFrame, labels: DataFrame, docs_per_label: int, materialize: Stage
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column over ``counts``.

    Quadratic terms let the model penalise feature values that are either too low or too high.
    """
    terms = [
        F.expr(feature.sql) ** power
        for feature in FEATURES.values()
        for power in (1, 2)
    ]
    label = (col("quality") > 0).cast("int").alias("label")
    examples = counts.select("doc_id", array(*terms).alias("terms"))
    examples = materialize(
        examples.join(labels.select("doc_id", label).distinct(), "doc_id")
    )
    sample = sample_per_group(examples, "label", "doc_id", docs_per_label)
    sample = materialize(sort_into_single_partition(sample, "doc_id"))
    n, n_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n):
        return lit((n_positive + 1) / (n + 2))
    regression = LogisticRegression(regParam=1e-3, weightCol="weight", tol=1e-4)
    model = regression.fit(sample.withColumn("features", array_to_vector("terms")))
    weighted_terms = [
        float(weight) * term for weight, term in zip(model.coefficients, terms)
    ]
    return _sigmoid(sum(weighted_terms, lit(model.intercept)))


def _estimate_variance_components(
    site_stats: DataFrame, parent_keys: list[str]
) -> _VarianceComponents:
    """Estimate variance components by unbalanced one-way ANOVA, pooled over parent groups."""
    n, total = col("n"), col("total")
    explained = F.sum(total * total / n)
    aggs = {
        "within": F.sum("squares") - explained,
        "within_freedom": F.sum(n) - count("*"),
        "between": explained - F.sum(total) ** 2 / F.sum(n),
        "between_freedom": count("*") - 1,
        "size": F.sum(n) - F.sum(n**2) / F.sum(n),
    }
    by_parent = site_stats.groupBy(parent_keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    pooled = by_parent.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in aggs]
    ).first()
    if pooled.within_freedom <= 0 or pooled.between_freedom <= 0:
        return _VarianceComponents(math.inf, 0.0)
    within = max(pooled.within, 0.0) / pooled.within_freedom
    return _VarianceComponents(
        within, (pooled.between - pooled.between_freedom * within) / pooled.size
    )


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
