"""Play sequence analytics: sessions, skip rates, and track and artist transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    lit,
)

from tunetrail.functions.text import non_empty
from tunetrail.functions.times import to_micros, micros_between, period_index
from tunetrail.operators.graphs import page_rank
from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.operators.sequences import assign_session_numbers, aggregate_time_slots
from tunetrail.plans.history import (
    SESSION_GAP,
    count_transitions,
    find_hot_tracks,
    with_next_plays,
    extract_transitions,
    join_track_labels,
    select_song_artists,
    select_song_attributes,
    with_played_instant,
)
from tunetrail.schemas import PLAYS, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables


def sessionize_plays(
    plays: DataFrame, songs: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each listener's plays into chronologically numbered sessions, split at gaps longer than ``max_gap``."""
    slots = aggregate_time_slots(
        with_played_instant(plays), "listener_id", "played_instant", max_gap
    )
    sessions = assign_session_numbers(slots, "listener_id", max_gap).select(
        "listener_id", "slot", "session_no"
    )

    enriched_plays = lookup(
        with_played_instant(plays),
        select_song_attributes(songs),
        "track_id",
        "left",
        hot=find_hot_tracks(plays),
    )
    session_plays = lookup(
        enriched_plays.withColumn("slot", period_index("played_instant", max_gap)),
        sessions,
        ["listener_id", "slot"],
    )
    return session_plays.groupBy("listener_id", "session_no").agg(
        F.min("played_instant").alias("started_at"),
        F.max("played_instant").alias("ended_at"),
        count("*").alias("play_count"),
        countDistinct("artist_id").alias("artist_count"),
        coalesce(F.sum("duration_sec"), lit(0)).alias("listened_sec"),
    )


def estimate_skip_rates(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each track's skip rate: the share of plays where the listener's next play began before the halfway point.

    Only plays that have a next play and a known duration are counted.
    """
    plays_with_next = with_next_plays(with_played_instant(plays), carry=()).dropna(
        subset="next_1"
    )
    plays_with_next = plays_with_next.withColumn(
        "heard", micros_between("played_instant", "next_1.played_instant")
    )
    half_duration_micros = col("duration_sec").cast("long") * to_micros(
        timedelta(seconds=0.5)
    )
    skip_thresholds = songs.filter(col("duration_sec") > 0).select(
        "track_id", half_duration_micros.alias("half")
    )
    skip_counts = (
        lookup(plays_with_next, skip_thresholds, "track_id", hot=find_hot_tracks(plays))
        .groupBy("track_id")
        .agg(
            count("*").alias("judged_plays"),
            count_if(col("heard") < col("half")).alias("skipped_plays"),
        )
    )
    return skip_counts.withColumn(
        "skip_rate", col("skipped_plays") / col("judged_plays")
    )


def rank_next_tracks(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` tracks that most often follow each track in a session, with their share of its transitions."""
    transitions = count_transitions(with_played_instant(plays)).filter(
        non_empty("track_id") & non_empty("next_track_id")
    )
    transitions = materialize(transitions)
    totals = transitions.groupBy("track_id").agg(
        F.sum("transition_count").alias("total")
    )
    top_transitions = top_n_per_key(
        transitions,
        ["track_id"],
        [desc("transition_count"), "next_track_id"],
        top_n,
        "next_rank",
    )
    return top_transitions.join(totals, "track_id").select(
        "track_id",
        "next_rank",
        "next_track_id",
        "transition_count",
        (col("transition_count") / col("total")).alias("transition_share"),
    )


def count_artist_transitions(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return weighted edges counting direct in-session transitions from a ``source`` artist to a different ``target``."""
    track_artists = (
        select_song_artists(songs)
        .groupBy("track_id")
        .agg(collect_list("artist_id").alias("artists"))
    )
    transitions = extract_transitions(
        join_track_labels(
            with_played_instant(plays), track_artists, find_hot_tracks(plays)
        ),
        "artists",
    )
    for endpoint in ("source", "target"):
        transitions = transitions.withColumn(endpoint, explode(endpoint))
    edges = transitions.filter(col("source") != col("target"))
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))


def compute_artist_pagerank(
    plays: DataFrame, songs: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of every artist in the artist transition graph."""
    return page_rank(count_artist_transitions(plays, songs), iterations).toDF(
        "artist_id", "in_weight", "flow_rank"
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listener's history into sessions at gaps of more than 30 minutes."""
    return sessionize_plays(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's skip rate from the time until the listener's next play."""
    return estimate_skip_rates(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tracks that most often follow each track."""
    return rank_next_tracks(*read_tables(spark, data_dir, PLAYS))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions."""
    return compute_artist_pagerank(*read_tables(spark, data_dir, PLAYS, SONG_DATA))
