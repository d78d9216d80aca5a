"""Hourly play count forecasting based on weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, try_divide

from tunetrail.functions.times import HOUR, as_utc, period_index, period_start
from tunetrail.models.holdout import DEFAULT_CUTOFF
from tunetrail.plans.history import count_plays, with_played_instant
from tunetrail.schemas import PLAYS
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables

WEEK_HOURS = 168

# Exponential decay factor: the weight of a past week relative to the following week.
WEEKLY_DECAY = 0.9
# Prior weight of the hour-of-day mean, as a pseudo-count of weeks.
DAILY_PRIOR = 2.0


def forecast_week(plays: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Return ``forecast_plays`` and ``actual_plays`` for the 168 UTC hours from ``cutoff``, which must be on the hour.

    Each forecast is the exponentially weighted mean of the same hour of the week before the cutoff, shrunk
    toward the hour-of-day mean when there are few weeks of history. After the first play, hours without
    plays count as 0.
    """
    cutoff_hour, remainder = divmod(as_utc(cutoff).timestamp(), HOUR.total_seconds())
    if remainder:
        raise ValueError(f"a forecast starts on a full hour, not at {cutoff}")
    hour_offset = (period_index("played_instant", HOUR) - int(cutoff_hour)).alias(
        "ahead"
    )
    hourly_counts = materialize(count_plays(with_played_instant(plays), hour_offset))
    history = hourly_counts.filter(col("ahead") < 0)

    weeks_back = -floor(col("ahead") / WEEK_HOURS) - 1
    weighted_counts = history.groupBy(
        pmod("ahead", lit(WEEK_HOURS)).alias("ahead")
    ).agg(F.sum(col("play_count") * F.pow(WEEKLY_DECAY, weeks_back)).alias("plays"))
    history_start = history.agg(coalesce(F.min("ahead"), lit(0))).scalar()
    weeks_observed = floor((col("ahead") - history_start) / WEEK_HOURS)
    horizon = (
        plays.sparkSession.range(0, WEEK_HOURS, numPartitions=1)
        .toDF("ahead")
        .withColumn(
            "weeks", (1 - F.pow(WEEKLY_DECAY, weeks_observed)) / (1 - WEEKLY_DECAY)
        )
        .join(weighted_counts, "ahead", "left")
        .join(hourly_counts, "ahead", "left")
        .fillna(0)
    )

    hour_of_day_window = Window.partitionBy(col("ahead") % 24)
    hour_of_day_mean = try_divide(
        F.sum("plays").over(hour_of_day_window), F.sum("weeks").over(hour_of_day_window)
    )
    forecast = (col("plays") + DAILY_PRIOR * coalesce(hour_of_day_mean, lit(0))) / (
        col("weeks") + DAILY_PRIOR
    )
    return horizon.select(
        period_start(col("ahead") + int(cutoff_hour), HOUR).alias("hour_start"),
        col("play_count").alias("actual_plays"),
        forecast.alias("forecast_plays"),
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly play counts for the week after the cutoff."""
    return forecast_week(*read_tables(spark, data_dir, PLAYS), cutoff)
