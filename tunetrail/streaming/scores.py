"""Hour-of-day scores, updated incrementally as plays arrive.

Running totals are stored in the result table instead of a streaming aggregation. This allows each micro-batch
to be pre-aggregated by track before the join with songs, so a hot track cannot skew a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tunetrail.functions.times import shift_hour
from tunetrail.operators.joins import union_by_name
from tunetrail.plans.history import select_scored_tracks
from tunetrail.plans.reports import (
    HOUR_OFFSET,
    SCORE_TOTALS,
    mean_scores,
    plays_by_hour,
    score_totals,
)
from tunetrail.schemas import (
    AUDIO_FEATURES,
    BIGINT,
    DOUBLE,
    INT,
    PLAYS,
    SONG_DATA,
    TableSpec,
    record,
)
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.runner import for_each_batch, replay_unordered

HOURLY_SCORES = TableSpec(
    "hourly_scores",
    record(
        hour_of_day=INT,
        brightness_score=DOUBLE,
        danceability_score=DOUBLE,
        male_score=DOUBLE,
        entries=BIGINT,
        brightness_total=BIGINT,
        danceability_total=BIGINT,
        male_total=DecimalType(38, 0),
        male_terms=BIGINT,
    ),
    key=("hour_of_day",),
)


def update_scores(
    warehouse: Warehouse, plays: DataFrame, number: int, folder: str
) -> None:
    """Add micro-batch ``number`` to the running totals idempotently and write the updated scores."""
    table = warehouse.own_table(HOURLY_SCORES)
    hourly_plays_df = plays_by_hour(
        plays,
        select_scored_tracks(warehouse.read(SONG_DATA), warehouse.read(AUDIO_FEATURES)),
    )
    batch_totals_df = hourly_plays_df.groupBy(
        shift_hour(col("hour"), HOUR_OFFSET).alias("hour_of_day")
    ).agg(*score_totals())
    combined_df = union_by_name([table.read(), batch_totals_df])
    totals_df = combined_df.groupBy("hour_of_day").agg(
        *(F.sum(name).alias(name) for name in SCORE_TOTALS)
    )
    table.replace(totals_df.select("*", *mean_scores()), number)


def start_scores(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``hourly_scores`` from incoming plays. Late plays are never dropped."""
    handler = partial(update_scores, warehouse)
    return for_each_batch(
        landing.stream(PLAYS), handler, warehouse, HOURLY_SCORES.name, interval
    )


def stream_hourly_scores(
    spark: SparkSession, data_dir: str, num_splits: int = 2
) -> DataFrame:
    """Replay the plays out of order and return the scores, which match those of the hourly profile."""
    warehouse = replay_unordered(spark, data_dir, [PLAYS], start_scores, num_splits)
    scores_df = warehouse.own_table(HOURLY_SCORES).read()
    return scores_df.select(
        "hour_of_day", "brightness_score", "danceability_score", "male_score", "entries"
    )
