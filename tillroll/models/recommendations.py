"""Per-customer track recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    ifnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.cluster.scratch import stage, stage_all
from tillroll.functions.nulls import all_not_null
from tillroll.functions.periods import day_of
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import (
    HotKeys,
    partitioned_aggregate,
    has_small_inputs,
    lookup,
    shuffle_partitions,
)
from tillroll.operators.ordered import running_totals
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.catalog import with_artist, with_track
from tillroll.plans.sales import customer_lines
from tillroll.sources.store import Source, Store

# Assumed probability that a customer picks from the whole store or from a genre or artist they have
# bought before. The prior is a pseudo-count of purchases added to the store-wide affinity.
_CATEGORY_WEIGHTS = {"store": 0.3, "genre": 0.6, "artist": 0.1}
_PRIOR_PURCHASES = 3
_NEW_TRACKS_PER_ARTIST = 3
_TRACKS_PER_CHUNK = 256
_CATEGORY_KEY = ["kind", "shelf_id"]


def track_recommendations(
    spark: SparkSession, source: Source, n: int = 10, holdout_days: int = 180
) -> DataFrame:
    """Recommend ``n`` tracks to each customer that others have bought and they have not.

    A track belongs to three categories: the whole store, its genre and its artist. The model
    assumes that a customer picks a category in proportion to their purchases in it, then a track
    in proportion to its buyer count. Each of the customer's categories contributes its top tracks
    as candidates, and a track's score is summed over the categories that contribute it.

    The last ``holdout_days`` are excluded from training, and ``bought_later`` indicates whether the
    customer bought the track in that period. Pass 0 to train on all data.
    """
    store = Store.of(spark, source)
    purchases = _get_purchases(store)
    cutoff = lit(purchases.agg(F.max("last_day") - holdout_days).first()[0]).cast(
        "date"
    )
    owned = purchases.filter(col("first_day") <= cutoff)
    outcomes = purchases.select(
        "customer_id", "track_id", (col("first_day") > cutoff).alias("bought_later")
    )
    # Here ``bought_later`` is false for a track already owned, and null for one never bought.
    candidates = (
        _score_candidates(owned, n, outcomes, portions=store.portions())
        .groupBy("customer_id", "lane", "track_id")
        .agg(F.sum("score").alias("score"), F.max("bought_later").alias("bought_later"))
        .filter(col("score").isNotNull() & ifnull("bought_later", lit(True)))
    )
    rank_order = [desc("score"), "track_id"]
    top_n_per_salt = top_k_per_group(candidates, ["customer_id", "lane"], n, rank_order)
    return (
        top_k_per_group(top_n_per_salt, ["customer_id"], n, rank_order, "rec_rank")
        .select("customer_id", "rec_rank", "track_id", "bought_later")
        .fillna({"bought_later": False})
    )


def _get_purchases(store: Store) -> DataFrame:
    """Return one row per customer and track bought, ignoring unknown tracks and undated invoices."""
    tracks = with_artist(store, store.tracks.select("track_id", "album_id", "genre_id"))
    purchases = (
        customer_lines(store, "customer_id", day_of("invoice_date").alias("day"))
        .filter(all_not_null("day"))
        .groupBy("customer_id", "track_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    track_categories = tracks.select("track_id", "genre_id", "artist_id")
    return stage(with_track(store, purchases, track_categories))


def _score_candidates(
    owned: DataFrame, n: int, *outcomes: DataFrame, portions: int | None = None
) -> DataFrame:
    """Score the top tracks in each customer's categories and union them with ``outcomes``.

    The result is normally partitioned by customer and the salt column ``lane``. The tracks of a hot
    customer, such as a guest account, are spread over several salts. Other customers have one.
    """
    hot_customers = HotKeys(owned, "customer_id")
    category_counts = partitioned_aggregate(
        owned, "customer_id", portions, _count_category_purchases, hot_customers
    )
    chunks, category_counts = stage_all(_chunk_ranked_tracks(owned), category_counts)
    last_chunk_index = floor((_candidate_limit(n) - 1) / _TRACKS_PER_CHUNK)
    chunk_refs = category_counts.withColumn(
        "section", explode(sequence(lit(0), last_chunk_index))
    )
    is_top_chunk = (col("kind") != "artist") & (col("section") == 0)
    other_chunks = lookup(
        chunk_refs.filter(~is_top_chunk),
        chunks,
        [*_CATEGORY_KEY, "section"],
        portions=portions,
    )
    select_exprs = ["customer_id", "offer.track_id", "offer_score AS score"]
    other_candidates = _explode_candidates(other_chunks, n).selectExpr(select_exprs)

    # Nearly all customers need the same few top store and genre chunks. Spark broadcasts this small
    # table, so each chunk reference is shuffled as one row and only then exploded into tracks.
    top_chunks = stage(chunks.filter(is_top_chunk))
    if not has_small_inputs(top_chunks):
        # Too large to broadcast: the join's shuffle would undo the partitioning by customer.
        top_candidates = _explode_candidates(
            lookup(
                chunk_refs.filter(is_top_chunk), top_chunks, [*_CATEGORY_KEY, "section"]
            ),
            n,
        )
        return union_by_name(
            [other_candidates, top_candidates.selectExpr(select_exprs), *outcomes]
        ).withColumn("lane", lit(0))
    tracks, top_chunk_refs = (
        hot_customers.with_lanes(df, "customer_id").withColumnRenamed(
            "_lanes", "n_lanes"
        )
        for df in (
            union_by_name([other_candidates, *outcomes]),
            chunk_refs.filter(is_top_chunk).drop("section"),
        )
    )
    salt = pmod(xxhash64("track_id"), "n_lanes").cast("int")
    all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
    n_partitions = (
        portions * len(_CATEGORY_WEIGHTS) if portions else shuffle_partitions(owned)
    )
    salted_df = union_by_name(
        [tracks.withColumn("lane", salt), top_chunk_refs.withColumn("lane", all_salts)]
    )
    salted_df = salted_df.repartition(n_partitions, "customer_id", "lane")
    return (
        _explode_candidates(lookup(salted_df, top_chunks, _CATEGORY_KEY, "left"), n)
        .withColumn("track_id", coalesce("offer.track_id", "track_id"))
        .withColumn("score", coalesce("offer_score", "score"))
        .filter(col("lane") == salt)
        .select("customer_id", "lane", "track_id", "score", "bought_later")
    )


def _purchases_by_category(owned: DataFrame) -> DataFrame:
    categories = expr(
        "stack(3, 'store', 0L, 'genre', genre_id, 'artist', artist_id) AS (kind, shelf_id)"
    )
    return owned.select("customer_id", "track_id", categories).filter(
        all_not_null("shelf_id")
    )


def _count_category_purchases(owned: DataFrame) -> DataFrame:
    return (
        _purchases_by_category(owned)
        .groupBy("customer_id", *_CATEGORY_KEY)
        .agg(count("*").alias("n_owned"))
    )


def _chunk_ranked_tracks(owned: DataFrame) -> DataFrame:
    """Rank each category's ``tracks`` by popularity and split them into chunks of bounded size."""
    ranked_tracks = stage(
        running_totals(
            _purchases_by_category(owned)
            .groupBy(*_CATEGORY_KEY, "track_id")
            .agg(count("*").alias("buyers")),
            [*_CATEGORY_KEY, desc("buyers"), "track_id"],
            {"tracks": lit(1)},
        ).select(
            *_CATEGORY_KEY,
            "track_id",
            "buyers",
            col("running_tracks").alias("position")
        )
    )
    category_stats = ranked_tracks.groupBy(*_CATEGORY_KEY).agg(
        F.min("position").alias("front"), F.sum("buyers").alias("shelf_buyers")
    )
    rank = col("position") - col("front")
    tracks = collect_list(struct(rank.alias("place"), "track_id", "buyers"))
    return (
        lookup(ranked_tracks, stage(category_stats), _CATEGORY_KEY)
        .groupBy(
            *_CATEGORY_KEY,
            "shelf_buyers",
            floor(rank / _TRACKS_PER_CHUNK).alias("section")
        )
        .agg(sort_array(tracks).alias("tracks"))
    )


def _explode_candidates(customer_chunks: DataFrame, n: int) -> DataFrame:
    """Explode chunks into scored ``offer`` rows up to the candidate limit, keeping other rows."""
    slice_length = (_candidate_limit(n) - col("section") * _TRACKS_PER_CHUNK).cast(
        "int"
    )
    candidates = customer_chunks.withColumn(
        "offer", explode_outer(F.slice("tracks", 1, slice_length))
    )
    # Integer sums are order-independent, which keeps ties and ranks deterministic.
    score = _affinity() / col("shelf_buyers") * col("offer.buyers") * 1e9
    return candidates.withColumn("offer_score", score.cast("bigint"))


def _candidate_limit(n: int) -> Column:
    """Return the number of candidate tracks to take from a category for a customer.

    For store and genre categories the limit is the customer's owned count plus ``n``, so even a
    customer who has bought nearly everything gets ``n`` new tracks if enough remain.
    """
    return col("n_owned") + when(
        col("kind") == "artist", _NEW_TRACKS_PER_ARTIST
    ).otherwise(n)


def _affinity() -> Column:
    weights = create_map(
        *[lit(entry) for pair in _CATEGORY_WEIGHTS.items() for entry in pair]
    )
    prior = when(col("kind") == "store", _PRIOR_PURCHASES).otherwise(0)
    return weights[col("kind")] * col("n_owned") + prior
