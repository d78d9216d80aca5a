"""Incremental sessionization of polled plays. A late play can extend a session or merge two sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunetrail.functions.times import to_micros
from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.operators.sequences import assign_session_numbers, aggregate_time_slots
from tunetrail.plans.history import SESSION_GAP
from tunetrail.plans.polls import extract_polled_plays
from tunetrail.schemas import BIGINT, TIMESTAMP, PLAYS, RECENT_PLAYS, TableSpec, record
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.results import UpsertTable
from tunetrail.streaming.runner import for_each_batch, replay_unordered

LIVE_SESSIONS = TableSpec(
    "live_sessions",
    record(
        listener_id=BIGINT, started_at=TIMESTAMP, ended_at=TIMESTAMP, play_count=BIGINT
    ),
    key=("listener_id", "started_at"),
)


def live_sessions(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse, LIVE_SESSIONS, position=unix_micros("ended_at"))


def find_adjacent_sessions(sessions: UpsertTable, slots_df: DataFrame) -> DataFrame:
    """Return the stored sessions within ``SESSION_GAP`` of their listener's time range in ``slots_df``.

    The earliest lower bound is pushed down to the scan, so older sessions are not read. A session's end time never
    decreases and its tombstone carries that end time, so the filter cannot make a stale change appear current.
    """
    lower_bound = unix_micros(F.min("started_at")) - to_micros(SESSION_GAP)
    upper_bound = unix_micros(F.max("ended_at")) + to_micros(SESSION_GAP)
    min_position = slots_df.select(lower_bound).first()[0]
    bounds_df = slots_df.groupBy("listener_id").agg(
        timestamp_micros(lower_bound).alias("after"),
        timestamp_micros(upper_bound).alias("until"),
    )

    def filter_changes(changes_df: DataFrame) -> DataFrame:
        recent_df = lookup(
            changes_df.filter(isnull("position") | (col("position") >= min_position)),
            bounds_df,
            "listener_id",
        )
        return recent_df.filter(
            (col("ended_at") >= col("after")) & (col("started_at") <= col("until"))
        )

    return sessions.read(filter_changes)


def update_sessions(
    sessions: UpsertTable, plays: DataFrame, number: int, folder: str
) -> None:
    """Merge new, deduplicated plays into their listeners' sessions, rewriting only the affected sessions."""
    slots_df = materialize(
        aggregate_time_slots(plays, "listener_id", "played_instant", SESSION_GAP),
        folder,
    )
    intervals_df = union_by_name(
        [
            find_adjacent_sessions(sessions, slots_df).withColumn("is_new", lit(False)),
            slots_df.withColumnRenamed("events", "play_count").withColumn(
                "is_new", lit(True)
            ),
        ]
    )
    merged_df = (
        assign_session_numbers(intervals_df, "listener_id", SESSION_GAP)
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("play_count").alias("play_count"),
            F.max("is_new").alias("changed"),
            collect_list(when(~col("is_new"), struct("started_at", "ended_at"))).alias(
                "absorbed"
            ),
        )
    )
    changed_df = materialize(merged_df.filter("changed"), folder)
    sessions.revise(
        number,
        changed_df,
        withdrawn=changed_df.select("listener_id", inline("absorbed")),
    )


def start_sessions(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``live_sessions``, including open sessions. Late plays are never dropped."""
    plays = extract_polled_plays(landing.stream(RECENT_PLAYS)).select(
        *PLAYS.key, "played_instant"
    )
    handler = partial(update_sessions, live_sessions(warehouse))
    return for_each_batch(
        plays.dropDuplicates(list(PLAYS.key)),
        handler,
        warehouse,
        LIVE_SESSIONS.name,
        interval,
    )


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, num_splits: int = 2
) -> DataFrame:
    """Replay the polls out of order and return the sessions."""
    warehouse = replay_unordered(
        spark, data_dir, [RECENT_PLAYS], start_sessions, num_splits
    )
    return live_sessions(warehouse).compact()
