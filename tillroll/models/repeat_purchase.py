"""Repeat purchase propensity scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_diff,
    explode,
    lit,
    log1p,
    when,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of
from tillroll.sources.store import Source, Store

_FEATURES = ("days_since_last", "days_since_first", "n_days", "recent_days")


def repeat_purchase_scores(
    spark: SparkSession, source: Source, horizon_days: int = 180, backtest: bool = True
) -> DataFrame:
    """Predict each customer's ``probability`` of buying again within ``horizon_days`` of a cutoff.

    In a backtest the cutoff is one horizon before the latest invoice, and ``bought_again`` holds
    the actual outcome. Otherwise the cutoff is the latest invoice date. A logistic regression is
    trained on features as of one horizon before the cutoff and labels observed up to the cutoff,
    so no later data leaks into training. Invoices with no date or an unknown customer are ignored.
    """
    store = Store.of(spark, source)
    purchase_days = stage(
        store.invoices.select("customer_id", day_of("invoice_date").alias("day"))
        .filter(all_not_null("day"))
        .distinct()
        .join(store.customers, "customer_id", "left_semi")
    )
    cutoff = (
        lit(purchase_days.agg(F.max("day")).first()[0]).cast("date")
        - horizon_days * backtest
    )
    snapshots = stage(
        _build_feature_snapshots(
            purchase_days, [cutoff - horizon_days, cutoff], horizon_days
        )
    ).withColumn(
        "features", array_to_vector(array(*[log1p(name) for name in _FEATURES]))
    )
    train_df = snapshots.filter(col("as_of") < cutoff)
    scoring_df = snapshots.filter(col("as_of") == cutoff)

    if train_df.isEmpty():
        # With less than one horizon of history there are no labels, so use a recency heuristic.
        probability = 1 / (2 + col("days_since_last") / horizon_days)
    else:
        classifier = LogisticRegression(
            regParam=0.01, tol=1e-4, probabilityCol="chances"
        )
        model = classifier.fit(
            train_df.withColumn("label", col("bought_again").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("chances")[1]
    return scoring_df.select(
        "customer_id",
        "days_since_last",
        "bought_again",
        probability.alias("probability"),
    )


def _build_feature_snapshots(
    purchase_days: DataFrame, as_of_dates: list[Column], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a ``bought_again`` label per customer and ``as_of`` date."""
    age_days = date_diff("as_of", "day").cast("bigint")
    days_since_purchase = when(age_days >= 0, age_days)
    return (
        purchase_days.withColumn("as_of", explode(array(*as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(days_since_purchase).alias("days_since_last"),
            F.max(days_since_purchase).alias("days_since_first"),
            count(days_since_purchase).alias("n_days"),
            F.sum(F.pow(0.5, days_since_purchase / horizon_days)).alias("recent_days"),
            bool_or(age_days.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter(col("n_days") > 0)
    )
