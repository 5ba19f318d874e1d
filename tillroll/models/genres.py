"""Predict a track's genre from similar tracks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    equal_null,
    floor,
    isnotnull,
    lit,
    log,
    nullif,
    struct,
    when,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.catalog import with_artist
from tillroll.sources.store import Source, Store

# Features used to group similar tracks, and the weight of each group's vote.
_FEATURE_WEIGHTS = {
    "album_id": 1.0,
    "artist_id": 0.5,
    "composer": 0.5,
    "make": 0.1,
    "catalog": 0.01,
}
_FEATURE_KEY = ["trait", "value"]


def track_genre_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a genre for every track, including tracks that already have one.

    A track belongs to up to five groups: its album, artist, composer, ``make`` (media type, price
    and duration bucket) and the whole catalog. Each group votes for its most frequent genre, with
    a weighted score that increases with group size and agreement, and the highest score wins.
    Predictions are leave-one-out: a track's own genre is excluded from its groups' counts.
    """
    tracks = _build_track_features(Store.of(spark, source))
    unpivoted_df = tracks.unpivot(
        ["track_id", "known_genre_id"], list(_FEATURE_WEIGHTS), *_FEATURE_KEY
    )
    track_features = unpivoted_df.filter(all_not_null("value"))
    genre_counts = (
        track_features.filter(all_not_null("known_genre_id"))
        .groupBy(*_FEATURE_KEY, col("known_genre_id").alias("genre_id"))
        .agg(count("*").alias("votes"))
        .withColumn("voters", F.sum("votes").over(Window.partitionBy(*_FEATURE_KEY)))
    )
    # The top two genres are enough, since excluding one vote can only promote the runner-up.
    top_genres = top_k_per_group(
        genre_counts, _FEATURE_KEY, 2, [desc("votes"), desc("genre_id")]
    )

    votes = col("votes") - equal_null("genre_id", "known_genre_id").cast("int")
    total_votes = col("voters") - isnotnull("known_genre_id").cast("int")
    weights = create_map(
        *[lit(entry) for pair in _FEATURE_WEIGHTS.items() for entry in pair]
    )
    score = weights[col("trait")] * votes / (total_votes + 1)
    best_candidate = F.max(when(votes > 0, struct(score.alias("strength"), "genre_id")))
    return (
        lookup(track_features, top_genres, _FEATURE_KEY, "left")
        .groupBy("track_id", "known_genre_id")
        .agg(best_candidate["genre_id"].alias("predicted_genre_id"))
    )


def _build_track_features(store: Store) -> DataFrame:
    genres = store.genres.select("genre_id", col("genre_id").alias("known_genre_id"))
    tracks = with_artist(
        store, lookup(store.tracks.drop("track_name"), genres, "genre_id", "left")
    )
    duration_bucket = floor(log("duration_ms") * 2)
    return stage(
        tracks.select(
            "track_id",
            "known_genre_id",
            col("album_id").cast("string"),
            col("artist_id").cast("string"),
            nullif("composer", lit("")).alias("composer"),
            struct("media_type_id", "unit_price", duration_bucket)
            .cast("string")
            .alias("make"),
            lit("all").alias("catalog"),
        )
    )
