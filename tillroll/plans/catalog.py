"""Joins from tracks to the album, artist and genre dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.joins import lookup
from tillroll.plans.sales import sales_by, sold_tracks
from tillroll.sources.store import Store, shareable


def genre_names(store: Store) -> DataFrame:
    """Return ``genre_id`` and the genre name, aliased to ``genre`` for reports."""
    return store.genres.select("genre_id", col("genre_name").alias("genre"))


def albums_with_artist(store: Store, join_type: str = "inner") -> DataFrame:
    """Return albums with their ``artist_name``. A left join keeps albums without an artist."""
    return lookup(
        store.albums, store.artists, "artist_id", join_type, store.hot_keys("albums")
    )


def with_genre(store: Store, tracks: DataFrame, join_type: str = "left") -> DataFrame:
    """Add ``genre`` to a track-level DataFrame."""
    return lookup(
        tracks, genre_names(store), "genre_id", join_type, store.hot_keys("tracks")
    )


def with_artist(store: Store, tracks: DataFrame, join_type: str = "left") -> DataFrame:
    """Add ``album_title``, ``artist_id`` and ``artist_name`` to a track-level DataFrame."""
    albums = albums_with_artist(store, join_type)
    return lookup(tracks, albums, "album_id", join_type, store.hot_keys("tracks"))


def top_tracks_with_artist(store: Store, tracks: DataFrame) -> DataFrame:
    """Add the :func:`with_artist` columns to a track set too small to need hot key detection."""
    return tracks.join(store.albums, "album_id", "left").join(
        store.artists, "artist_id", "left"
    )


def with_track(
    store: Store,
    lines: DataFrame,
    tracks: DataFrame,
    join_type: str = "inner",
    growth: int = 1,
) -> DataFrame:
    """Join track-level columns onto a line-level DataFrame.

    ``growth`` is the fan-out factor: rows the caller produces per line before the next shuffle.
    """
    hot_keys = store.hot_keys("invoice_lines")
    return lookup(
        lines, tracks, "track_id", join_type, hot_keys, store.portions(growth)
    )


def track_genres(store: Store) -> DataFrame:
    """Return ``track_id``, ``genre_id`` and ``genre`` for tracks with a matching genre."""
    return with_genre(store, store.tracks.select("track_id", "genre_id"), "inner")


def track_artists(store: Store) -> DataFrame:
    """Return ``track_id`` and ``artist_id`` for tracks with a matching album and artist."""
    tracks = store.tracks.select("track_id", "album_id")
    return with_artist(store, tracks, "inner").select("track_id", "artist_id")


def artist_sales(store: Store, sales: DataFrame, *keys: str) -> DataFrame:
    """Roll up sales via ``album_id`` to one row per matching artist and ``keys``."""
    album_sales = sales_by(sales, "album_id", *keys).join(store.albums, "album_id")
    return sales_by(album_sales, "artist_id", *keys).join(store.artists, "artist_id")


@shareable
def sold_artists(store: Store) -> DataFrame:
    """Return sales totals for each catalog artist with at least one invoice line."""
    return artist_sales(store, sold_tracks(store))
