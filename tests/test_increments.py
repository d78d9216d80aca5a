"""Tests that a small incremental batch scans only a fraction of a large history."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from tests.rows import frame, hours, responses, collect_sorted_rows
from tunetrail.streaming.enrichment import MBID_MAPPINGS
from tunetrail.streaming.sessions import (
    LIVE_SESSIONS,
    live_sessions,
    find_adjacent_sessions,
)
from tunetrail.streaming.state import BucketedState

HISTORY_PLAY_COUNT = 400_000


@pytest.fixture
def scanned(configure):
    """Return a function that runs a query and returns its rows and the number of rows scanned from Parquet."""
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )

    def run_query(df: DataFrame) -> tuple[list[tuple], int]:
        rows = collect_sorted_rows(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
        ]
        return rows, sum(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )

    return run_query


def test_state_scan_is_pruned_by_batch_keys(spark, store, scanned):
    state = BucketedState(store(), MBID_MAPPINGS, "mbid", lambda df: df.distinct())
    state.add(
        spark.range(HISTORY_PLAY_COUNT).selectExpr(
            "'m' || id AS mbid", "'I' || id AS isrc"
        ),
        0,
    )
    state.add(frame(spark, MBID_MAPPINGS, [("m7", "late")]), 1)
    rows, scanned_count = scanned(
        state.matching(frame(spark, MBID_MAPPINGS, [("m7",), ("unknown",)]))
    )
    assert rows == [("m7", "I7"), ("m7", "late")]
    assert 0 < scanned_count < HISTORY_PLAY_COUNT / 4


def test_session_scan_is_pruned_to_sessions_near_the_batch(spark, store, scanned):
    sessions = live_sessions(store())
    event_time = timestamp_seconds(hours(0).timestamp() - 3600 * (col("id") % 4000))
    hourly_df = spark.range(HISTORY_PLAY_COUNT).select(
        floor(col("id") / 4000), event_time, event_time, lit(1)
    )
    hourly_df = hourly_df.toDF(*LIVE_SESSIONS.columns)
    sessions.revise(0, hourly_df, hourly_df.limit(0))
    sessions.revise(
        1, hourly_df.limit(0), frame(spark, LIVE_SESSIONS, [(3, hours(-5), hours(-5))])
    )
    sessions.compact()

    rows, scanned_count = scanned(
        find_adjacent_sessions(
            sessions, frame(spark, LIVE_SESSIONS, [(3, hours(-5.5), hours(-4.5))])
        )
    )
    assert rows == [(3, hours(-6), hours(-6), 1), (3, hours(-4), hours(-4), 1)]
    assert 0 < scanned_count < HISTORY_PLAY_COUNT / 10
