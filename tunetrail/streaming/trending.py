"""The most played artists per sliding window, updated incrementally as plays arrive.

Plays are counted per pane (one slide interval), and each window sums several consecutive panes.
The counts are stored in a table because, without a watermark, a state store would have to retain every window.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tunetrail.functions.times import period_index, period_start
from tunetrail.operators.joins import anti_join, semi_join
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.plans.history import (
    count_plays,
    select_song_artists,
    with_played_instant,
)
from tunetrail.schemas import (
    BIGINT,
    TIMESTAMP,
    INT,
    PLAYS,
    SONG_DATA,
    TEXT,
    TableSpec,
    record,
)
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.tables import IncrementalAggregate
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.runner import for_each_batch, replay_unordered

PANE_DURATION = timedelta(hours=6)
PANES_PER_WINDOW = 4
CHART_SIZE = 10

ARTIST_PANES = TableSpec(
    "artist_panes",
    record(pane=BIGINT, artist_id=TEXT, play_count=BIGINT),
    key=("pane", "artist_id"),
)
TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    record(window_start=TIMESTAMP, trend_rank=INT, artist_id=TEXT, play_count=BIGINT),
    key=("window_start", "trend_rank"),
)


def _sum_play_counts(counts: DataFrame, period: str = "pane") -> DataFrame:
    return counts.groupBy(period, "artist_id").agg(
        F.sum("play_count").alias("play_count")
    )


def _explode_pane_windows() -> Column:
    window_starts = (
        period_start(col("pane") - offset, PANE_DURATION)
        for offset in range(PANES_PER_WINDOW)
    )
    return explode(array(*window_starts)).alias("window_start")


def update_trends(
    warehouse: Warehouse, plays: DataFrame, number: int, folder: str
) -> None:
    """Add micro-batch ``number`` to the pane counts idempotently and re-rank artists in the affected windows."""
    pane_counts = IncrementalAggregate(
        warehouse.own_table(ARTIST_PANES), _sum_play_counts
    )
    chart_table = warehouse.own_table(TRENDING_ARTISTS)
    counts = count_plays(
        with_played_instant(plays),
        period_index("played_instant", PANE_DURATION).alias("pane"),
        "track_id",
    )
    pane_counts.add(
        _sum_play_counts(
            counts.join(select_song_artists(warehouse.read(SONG_DATA)), "track_id")
        ),
        number,
    )

    updated_panes_df = (
        pane_counts.table.read(first_load=number).select("pane").distinct()
    )
    affected_windows_df = materialize(
        updated_panes_df.select(_explode_pane_windows()).distinct(), folder
    )
    first_pane = affected_windows_df.agg(
        F.min(period_index("window_start", PANE_DURATION))
    ).first()[0]
    candidates_df = (
        pane_counts.table.read()
        .filter(col("pane") >= lit(first_pane))
        .select("*", _explode_pane_windows())
    )
    totals_df = _sum_play_counts(
        semi_join(candidates_df, affected_windows_df, "window_start"), "window_start"
    )

    ranked_df = top_n_per_key(
        totals_df,
        ["window_start"],
        [desc("play_count"), "artist_id"],
        CHART_SIZE,
        "trend_rank",
    )
    chart_table.replace(
        anti_join(chart_table.read(), affected_windows_df, "window_start").unionByName(
            ranked_df
        ),
        number,
    )


def start_trends(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``trending_artists``: the top ten per 24-hour window, sliding every six hours."""
    handler = partial(update_trends, warehouse)
    return for_each_batch(
        landing.stream(PLAYS), handler, warehouse, TRENDING_ARTISTS.name, interval
    )


def stream_trending_artists(
    spark: SparkSession, data_dir: str, num_splits: int = 2
) -> DataFrame:
    """Replay the plays out of order and return the ten most played artists per window."""
    return (
        replay_unordered(spark, data_dir, [PLAYS], start_trends, num_splits)
        .own_table(TRENDING_ARTISTS)
        .read()
    )
