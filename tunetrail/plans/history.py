"""Shared transformations of the stored play history, used by downstream analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from tunetrail.functions.scores import (
    LABEL_SCALES,
    has_complete_features,
    label_units,
    male_units,
)
from tunetrail.functions.text import empty_to_null, non_empty
from tunetrail.functions.times import (
    instant_of,
    to_micros,
    micros_between,
    timestamp_text_sort_key,
)
from tunetrail.operators.joins import sort_for_compression, find_hot_keys, lookup
from tunetrail.operators.sequences import with_next_events

# Maximum gap between consecutive plays in the same listening session.
SESSION_GAP = timedelta(minutes=30)


def with_played_instant(plays: DataFrame) -> DataFrame:
    """Parse ``played_at`` into a ``played_instant`` timestamp, dropping rows that cannot be parsed."""
    # explode() blocks predicate pushdown, which would otherwise parse every string a second time in the filter.
    parsed_once = explode(array(instant_of(col("played_at"))))
    return plays.withColumn("played_instant", parsed_once).filter(
        isnotnull("played_instant")
    )


def count_plays(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``play_count`` per key. Pre-aggregating before a join reduces skew from hot tracks."""
    return plays.groupBy(*keys).agg(count("*").alias("play_count"))


def count_plays_in_cycle(
    plays: DataFrame, position_col: str, cycle_length: int
) -> DataFrame:
    """Return the ``play_count`` per track and ``position_col`` in a short cycle, such as the 24 hours of the day.

    Each track is shuffled as one row of counters, and the result stays partitioned by track for the downstream join.
    """
    count_exprs = ", ".join(
        f"count_if({position_col} = {n})" for n in range(cycle_length)
    )
    track_counts = plays.groupBy("track_id").agg(
        expr(f"array({count_exprs})").alias("counts")
    )
    return track_counts.select(
        "track_id", posexplode("counts").alias(position_col, "play_count")
    ).filter("play_count > 0")


def find_hot_tracks(plays: DataFrame) -> list[str]:
    """Return the skewed track ids to salt in joins where plays cannot be pre-aggregated."""
    return find_hot_keys(plays, "track_id")


def select_song_attributes(songs: DataFrame) -> DataFrame:
    """Select each track's ``artist_id`` (null if missing) and ``duration_sec`` (0 if unknown)."""
    return songs.select(
        "track_id",
        empty_to_null("artist_id").alias("artist_id"),
        coalesce("duration_sec", lit(0)).alias("duration_sec"),
    )


def select_song_artists(songs: DataFrame) -> DataFrame:
    """Select ``track_id`` and ``artist_id`` for songs that have an artist."""
    return songs.filter(non_empty("artist_id")).select("track_id", "artist_id")


def select_scored_recordings(features: DataFrame) -> DataFrame:
    """Select the ISRCs that have complete audio features, with one ``<score>_units`` column per score."""
    return features.filter(has_complete_features()).select(
        "isrc",
        *(label_units(scale).alias(f"{scale}_units") for scale in LABEL_SCALES),
        male_units().alias("male_units"),
    )


def select_scored_tracks(songs: DataFrame, features: DataFrame) -> DataFrame:
    """Join tracks and their ``artist_id`` to :func:`select_scored_recordings` on ISRC."""
    return lookup(
        songs.select("track_id", "artist_id", "isrc"),
        select_scored_recordings(features),
        "isrc",
    )


def join_track_labels(
    plays: DataFrame, labels: DataFrame, hot_tracks: Sequence[str]
) -> DataFrame:
    """Join track ``labels`` to timestamped plays, keeping only the listener, ordering and label columns.

    Plays of unlabelled tracks are kept with null labels, which preserves the play sequence.
    """
    projected = _with_spelling_order(plays).select(
        "listener_id", "played_instant", "spelling", "track_id"
    )
    return lookup(
        sort_for_compression(projected, "track_id", "listener_id"),
        labels,
        "track_id",
        "left",
        hot=hot_tracks,
    ).drop("track_id")


def _with_spelling_order(plays: DataFrame) -> DataFrame:
    return (
        plays
        if "spelling" in plays.columns
        else plays.withColumn("spelling", timestamp_text_sort_key(col("played_at")))
    )


def with_next_plays(
    plays: DataFrame, carry: Sequence[str] = ("track_id",), depth: int = 1
) -> DataFrame:
    """Add the listener's subsequent plays to each timestamped play as ``next_1`` to ``next_<depth>``.

    Plays are ordered by timestamp. Ties are broken by a sort key for ``played_at``, to avoid shuffling the raw string.
    """
    order_by = ["played_instant", "spelling"]
    return with_next_events(
        _with_spelling_order(plays),
        "listener_id",
        order_by,
        ["played_instant", *carry],
        depth,
    )


def is_same_session(
    earlier: Column | str, later: Column | str, max_gap: timedelta = SESSION_GAP
) -> Column:
    """Return whether the timestamps of two consecutive plays fall in the same session."""
    return micros_between(earlier, later) <= to_micros(max_gap)


def extract_transitions(plays: DataFrame, label_col: str) -> DataFrame:
    """Return ``label_col`` of each timestamped play as ``source`` and of the next play in its session as ``target``."""
    play_pairs = with_next_plays(plays, [label_col]).filter(
        is_same_session("played_instant", "next_1.played_instant")
    )
    return play_pairs.select(
        col(label_col).alias("source"), col("next_1")[label_col].alias("target")
    )


def count_transitions(plays: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the in-session ``transition_count`` per ``track_id`` and ``next_track_id`` for timestamped plays.

    Plays without a track stay in the sequence, so either id may be null or empty.
    """
    play_pairs = with_next_plays(plays).filter(
        is_same_session("played_instant", "next_1.played_instant", max_gap)
    )
    return play_pairs.groupBy(
        "track_id", col("next_1.track_id").alias("next_track_id")
    ).agg(count("*").alias("transition_count"))
