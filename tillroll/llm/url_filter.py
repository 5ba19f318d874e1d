"""URL filtering with allow/block rules and a gradient-boosted tree classifier as the fallback."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    log1p,
    nvl2,
    pmod,
    when,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.llm import urls
from tillroll.llm.runtime import workspace
from tillroll.llm.sampling import sort_into_single_partition, sample_per_group
from tillroll.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# Smoothing prior: at this many URLs, a suffix's block rate has the same weight as the base rate.
_SUFFIX_PRIOR_URLS = 20
_N_FOLDS = 5


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. If trained on one class, ``trees`` is None and all URLs score ``base_rate``."""

    base_rate: float
    suffix_statistics: Mapping[str, DataFrame]
    trees: GBTClassificationModel | None = None

    def with_features(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Add a ``features`` vector of lexical features and suffix statistics for each ``url``.

        Training uses out-of-fold statistics to prevent label leakage through rare suffixes.
        """
        excluded_fold = _fold_id() if training else _N_FOLDS
        enriched_df = df.withColumns(urls.extract_suffixes("url"))
        features = list(urls.extract_lexical_features("url").values())
        for suffix, stats_df in self.suffix_statistics.items():
            enriched_df = lookup(enriched_df, stats_df, suffix, "left")
            n_urls = zeroifnull(get(f"{suffix}_urls", excluded_fold))
            n_blocked = zeroifnull(get(f"{suffix}_blocked", excluded_fold))
            block_rate = (n_blocked + _SUFFIX_PRIOR_URLS * self.base_rate) / (
                n_urls + _SUFFIX_PRIOR_URLS
            )
            features += [log1p(n_urls), block_rate]
        return enriched_df.select(
            *df.columns, array_to_vector(array(*features)).alias("features")
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each ``url`` should be blocked."""
        if self.trees is None:
            return df.withColumn("score", lit(self.base_rate))
        scored_df = self.trees.transform(self.with_features(df))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def train_url_model(
    labelled_df: DataFrame,
    urls_per_label: int = 20_000,
    n_trees: int = 20,
    depth: int = 4,
) -> UrlModel:
    """Train a classifier on rows with a ``url`` and a boolean ``blocked`` label.

    Suffix statistics use all rows, while the trees are fitted on up to ``urls_per_label`` rows per
    class. Rows with a null URL or label are dropped, and the rest are deduplicated.
    """
    label = col("blocked").cast("int").alias("label")
    with workspace(labelled_df.sparkSession) as materialize:
        examples_df = materialize(
            labelled_df.filter(all_not_null("url", "blocked"))
            .select("url", label)
            .distinct()
        )
        suffix_statistics = {
            name: stage(
                examples_df.groupBy(suffix.alias(name)).agg(
                    _out_of_fold_counts(lit(True)).alias(f"{name}_urls"),
                    _out_of_fold_counts(col("label") == 1).alias(f"{name}_blocked"),
                )
            )
            for name, suffix in urls.extract_suffixes("url").items()
        }
        model = UrlModel(
            examples_df.agg(avg("label")).first()[0] or 0.0, suffix_statistics
        )
        if model.base_rate in (0, 1):
            return model
        sampled_df = sample_per_group(examples_df, "label", "url", urls_per_label)
        train_df = model.with_features(sampled_df, training=True)
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=0
        )
        trees = classifier.fit(materialize(sort_into_single_partition(train_df, "url")))
        return UrlModel(model.base_rate, suffix_statistics, trees)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each page.

    ``rules`` maps a host and path prefix, such as ``example.com/shop/``, to ``allow`` or ``block``.
    A rule matches that prefix on its host and all subdomains. The longest matching rule applies,
    with ties broken by the longer host. Unmatched URLs are blocked if their score exceeds
    ``block_threshold``. Rules are compiled into the query plan, so keep them to a short, curated
    list and use long lists as training data.

    A null or malformed URL has an empty host and path, matches no rule and is scored as is. Every
    row is classified, including those with a null or duplicate id.
    """
    if not all(
        "/" in rule[1:] and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"a rule is a host and a path, and its verdict is {ALLOW} or {BLOCK}"
        )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = nvl2(
        "rule", col("rule").isin(block_rules), col("score") > block_threshold
    )
    return (
        model.with_score(pages.select("page_id", "url"))
        .withColumns({"host": urls.host("url"), "path": urls.path("url")})
        .withColumn("rule", _match_longest_rule(rules))
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
        .select("page_id", "host", "path", "rule", "verdict", "score")
    )


def _fold_id() -> Column:
    return pmod(F.hash("url"), lit(_N_FOLDS))


def _out_of_fold_counts(condition: Column) -> Column:
    """Count a group's matching rows with each fold excluded in turn, followed by the total."""
    return array(
        *[count_if(condition & (_fold_id() != fold)) for fold in range(_N_FOLDS + 1)]
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        match_exprs.append(
            when(host_matches & col("path").startswith(f"/{path}"), rule)
        )
    return coalesce(*match_exprs, lit(None).cast("string"))
