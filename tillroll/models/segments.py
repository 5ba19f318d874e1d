"""Customer segmentation by genre preference."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.operators.joins import lookup
from tillroll.plans.catalog import with_track
from tillroll.plans.sales import customer_lines
from tillroll.sources.store import Source, Store
from tillroll.sources.tables import VersionedTable

_KMEANS_RUNS = 3

_log = logging.getLogger(__name__)


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = 8,
    max_steps: int = 100,
) -> DataFrame:
    """Cluster customers into ``k`` segments by the share of their invoice lines in each genre.

    Only lines whose invoice, customer, track and genre exist are included. Each segment's size and
    centroid are written to :func:`segment_centres`. Logs a warning if the fit hits ``max_steps``.
    """
    store = Store.of(spark, source)
    feature_index = row_number().over(Window.orderBy("genre_id")) - 1
    genre_indices = stage(store.genres.select("genre_id", feature_index.alias("axis")))
    lines = customer_lines(store, "customer_id").select("customer_id", "track_id")
    tracks = store.tracks.select("track_id", "genre_id")
    profiles = stage(
        with_track(
            store,
            lines,
            lookup(tracks, genre_indices, "genre_id", hot=store.hot_keys("tracks")),
        )
        .groupBy("customer_id", "axis")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("n_lines"),
            sort_array(collect_list(struct("axis", "count"))).alias("lines"),
        )
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        features = stage(
            profiles.withColumn("features", _shares_as_vector(genre_indices.count()))
        )
        assignments = _fit_best_kmeans(features, k, max_steps).transform(features)
    output = output or new_scratch_path(spark, "segments")
    segment_centres(spark, output).replace(_compute_centres(assignments, genre_indices))
    return assignments.select("customer_id", "n_lines", col("segment").cast("bigint"))


def segment_centres(spark: SparkSession, output: str) -> VersionedTable:
    """Return the centroid table, with the segment size and mean share per segment and genre."""
    schema = "segment bigint, n_customers bigint, genre_id bigint, share double"
    return VersionedTable(spark, f"{output}/segment_centres", schema)


def _shares_as_vector(n_genres: int) -> Column:
    """Build a sparse vector of genre shares from ``lines``, via JSON (the only built-in way)."""
    fields = struct(
        lit(0).alias("type"),
        lit(n_genres).alias("size"),
        col("lines.axis").alias("indices"),
        transform("lines.count", lambda count: count / col("n_lines")).alias("values"),
    )
    return from_json(to_json(array(fields)), ArrayType(VectorUDT()))[0]


def _fit_best_kmeans(features: DataFrame, k: int, max_steps: int) -> KMeansModel:
    """Fit k-means with several seeds and keep the lowest-cost model, to avoid poor local optima."""

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer than k distinct profiles.
        kmeans = KMeans(k=k, seed=seed, maxIter=max_steps, tol=5e-3, solver="row")
        return kmeans.setPredictionCol("segment").fit(features)

    models = run_concurrently(features.sparkSession, fit, range(_KMEANS_RUNS))
    best = min(models, key=lambda model: model.summary.trainingCost)
    if best.summary.numIter >= max_steps:
        _log.warning(
            "k-means used all %d steps, so the segments may not have settled", max_steps
        )
    return best


def _compute_centres(assignments: DataFrame, genre_indices: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("n_customers"))
    segments = sizes.agg(collect_list(struct("segment", "n_customers"))).scalar()
    totals = (
        assignments.select("segment", "n_lines", inline("lines"))
        .groupBy("segment", "axis")
        .agg(F.sum(col("count") / col("n_lines")).alias("shares"))
    )
    return (
        genre_indices.withColumn("segments", segments)
        .select("genre_id", "axis", inline("segments"))
        .join(totals, ["segment", "axis"], "left")
        .withColumn("share", zeroifnull("shares") / col("n_customers"))
    )
