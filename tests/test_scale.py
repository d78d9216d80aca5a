"""Tests for query plans and for skew handling when one key accounts for a third of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.rows import START
from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import first_per_key
from tunetrail.plans import charts, habits, polls, sessions
from tunetrail.plans.history import (
    find_hot_tracks,
    with_next_plays,
    with_played_instant,
)

PLAY_COUNT = 90_000


@pytest.fixture
def cluster(configure):
    """Simulate planning for large tables by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
        }
    )


@pytest.fixture
def plays(spark, cluster) -> DataFrame:
    """Return skewed plays: one track accounts for a third of the rows, and one listener for another third."""
    row_id = col("id")
    instant = timestamp_seconds(START.timestamp() + row_id * 30)
    return spark.range(0, PLAY_COUNT, numPartitions=8).select(
        when(row_id % 3 == 0, -1).otherwise(row_id % 1000).alias("listener_id"),
        date_format(instant, "yyyy-MM-dd'T'HH:mm:ssX").alias("played_at"),
        when(row_id % 3 == 1, "hot")
        .otherwise((row_id % 5000).cast("string"))
        .alias("track_id"),
    )


def max_partition_share(df: DataFrame) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / PLAY_COUNT
    )


def get_final_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_salted_join_spreads_hot_track_across_partitions(plays):
    joined_df = lookup(
        plays,
        plays.select("track_id").distinct(),
        "track_id",
        hot=find_hot_tracks(plays),
    )
    assert max_partition_share(joined_df) < 0.06


def test_next_plays_window_spreads_hot_listener_across_partitions(plays):
    assert (
        max_partition_share(
            with_next_plays(with_played_instant(plays)).dropna(subset="next_1")
        )
        < 0.06
    )


def test_aqe_splits_unsalted_hot_key_between_aggregations_on_the_join_key(
    plays, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    joined_df = lookup(plays, polls.compute_high_water_marks(plays), "listener_id")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("listener_id").agg(F.max("played_at")), capsys
    )


def test_first_per_key_applies_window_group_limit_before_shuffle(plays, capsys):
    plan = get_final_plan(first_per_key(plays, ["track_id"], ["played_at"]), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_duplicate_play_keys_prunes_nested_track_fields(spark, sample_dir, capsys):
    polls.duplicate_play_keys(spark, sample_dir).explain("formatted")
    assert (
        "items:array<struct<played_at:string,track:struct<id:string>>>"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [
        polls.poll_coverage,
        polls.late_plays,
        habits.local_time_heatmap,
        habits.listening_time_rollup,
        charts.monthly_genre_share,
        sessions.listening_sessions,
        sessions.next_track_transitions,
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, sample_dir, cluster, capsys, query
):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Cartesian|Broadcast", capsys.readouterr().out)
