"""Column expressions that flatten the nested track struct of a polled item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, get, lit, size, when

from tunetrail.functions.text import join_list


def whole_seconds(duration_ms: Column) -> Column:
    """Convert milliseconds to seconds, rounding half to even. A null duration becomes 0."""
    return bround(coalesce(duration_ms, lit(0)) / 1000).cast("int")


def primary_artist(artists: Column, field: str) -> Column:
    """Return a field of the first-listed artist, or ``''`` if the track has no artists."""
    return when(size(artists) > 0, get(artists, 0)[field]).otherwise("")


def featured_artists(artists: Column) -> Column:
    """Return the names of all artists after the first as a comma-separated string."""
    return join_list(F.slice(artists["name"], 2, size(artists)))


def track_columns(track: Column) -> list[Column]:
    """Flatten a track into the ``song_data`` columns plus the primary artist's name."""
    return [
        track["name"].alias("song_name"),
        primary_artist(track["artists"], "name").alias("artist_name"),
        featured_artists(track["artists"]).alias("featured_artists"),
        track["album"]["name"].alias("album_name"),
        track["album"]["release_date"].alias("release_date"),
        whole_seconds(track["duration_ms"]).alias("duration_sec"),
        track["id"].alias("track_id"),
        primary_artist(track["artists"], "id").alias("artist_id"),
        track["external_urls"]["web"].alias("track_url"),
        track["external_ids"]["isrc"].alias("isrc"),
    ]
