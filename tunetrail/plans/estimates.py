"""Metrics computed from sketches and histograms whose size does not grow with the number of plays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tunetrail.functions.text import non_empty
from tunetrail.functions.times import utc_date, utc_month
from tunetrail.operators.joins import lookup
from tunetrail.plans.history import (
    count_plays,
    find_hot_tracks,
    select_song_artists,
    with_played_instant,
)
from tunetrail.schemas import GENRES, PLAYS, SONG_DATA
from tunetrail.sources.warehouse import read_tables

# Each theta sketch retains the 2**13 smallest hashes (at most 64 KiB). Distinct counts are exact up to
# 8,192 values and have a standard error of 1.1% above that.
SKETCH_BITS = 13

DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# With this many counters, the error of a frequent-items sketch is below 0.03% of total plays.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def _build_sketch(values: Column | str) -> Column:
    return theta_sketch_agg(values, SKETCH_BITS)


def _merge_sketches(sketch_col: str) -> Column:
    return theta_union_agg(sketch_col, SKETCH_BITS)


def estimate_monthly_reach(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count per artist and UTC month."""
    plays_with_month = with_played_instant(plays).withColumn(
        "month_start", utc_month("played_instant")
    )
    artist_plays = lookup(
        plays_with_month,
        select_song_artists(songs),
        "track_id",
        hot=find_hot_tracks(plays),
    )
    return artist_plays.groupBy("artist_id", "month_start").agg(
        count("*").alias("play_count"),
        theta_sketch_estimate(_build_sketch("listener_id")).alias("approx_listeners"),
    )


def sketch_days(plays: DataFrame) -> DataFrame:
    """Aggregate plays by UTC ``play_date`` into a ``play_count`` and ``listeners`` and ``tracks`` sketches."""
    # Sketches ignore empty strings, so add a prefix to make sure an empty track id is counted.
    prefixed_track_id = concat(lit(":"), "track_id")
    return (
        with_played_instant(plays)
        .groupBy(utc_date("played_instant").alias("play_date"))
        .agg(
            count("*").alias("play_count"),
            _build_sketch("listener_id").alias("listeners"),
            _build_sketch(prefixed_track_id).alias("tracks"),
        )
    )


def merge_sketches(summaries: DataFrame) -> DataFrame:
    """Merge the summaries that share a ``play_date``."""
    return summaries.groupBy("play_date").agg(
        F.sum("play_count").alias("play_count"),
        _merge_sketches("listeners").alias("listeners"),
        _merge_sketches("tracks").alias("tracks"),
    )


def estimate_trailing_reach(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Return plays and approximate distinct listeners and tracks over the trailing ``window_days`` for each summary date."""
    day_offsets = explode(sequence(lit(0), lit(window_days - 1))).alias("offset")
    shifted = summaries.select("*", day_offsets).withColumn(
        "play_date", date_add("play_date", "offset")
    )
    return merge_sketches(shifted.join(summaries, "play_date", "left_semi")).select(
        "play_date",
        col("play_count").alias("window_plays"),
        theta_sketch_estimate("listeners").alias("approx_listeners"),
        theta_sketch_estimate("tracks").alias("approx_tracks"),
    )


def genre_duration_quantiles(
    plays: DataFrame,
    songs: DataFrame,
    genres: DataFrame,
    quantiles: Mapping[str, float] = DURATION_QUANTILES,
) -> DataFrame:
    """Compute song duration quantiles per genre, weighted by play count.

    Durations are whole seconds, so each genre's histogram stays small and yields exact quantiles.
    """
    track_counts = count_plays(plays, "track_id").join(
        songs.filter(col("duration_sec") > 0), "track_id"
    )
    artist_histogram = track_counts.groupBy("artist_id", "duration_sec").agg(
        F.sum("play_count").alias("plays")
    )
    genre_histogram = (
        lookup(artist_histogram, genres, "artist_id")
        .groupBy("genre", "duration_sec")
        .agg(F.sum("plays").alias("plays"))
    )
    genre_window = Window.partitionBy("genre")
    cumulative = genre_histogram.withColumns(
        {
            "reached": F.sum("plays").over(genre_window.orderBy("duration_sec")),
            "total": F.sum("plays").over(genre_window),
        }
    )
    return cumulative.groupBy("genre").agg(
        F.max("total").alias("play_count"),
        *(
            F.min(
                when(col("reached") >= quantile * col("total"), col("duration_sec"))
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tracks with at least ``min_share`` of all plays, in a single pass that shuffles only sketches.

    Counts are never underestimated, so there are no false negatives, but a track just below the threshold
    may be included. Sketches are merged in two stages so that no task reads one from every input partition.
    """
    num_counters = max(_MAX_TRACKED_ITEMS, round(20 / min_share))
    partial_sketches = (
        plays.filter(non_empty("track_id"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("plays"),
            expr(f"approx_top_k_accumulate(track_id, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant: a global aggregate would return a row for empty input, which has no sketch to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("plays").alias("total_plays"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {num_counters})")).alias(
        "track_id", "approx_plays"
    )
    return merged.select(estimates, "total_plays").filter(
        col("approx_plays") / col("total_plays") >= min_share
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct listeners for each artist."""
    return estimate_monthly_reach(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of played song duration per genre."""
    return genre_duration_quantiles(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, GENRES)
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter tracks with their approximate play counts."""
    return find_heavy_hitter_tracks(*read_tables(spark, data_dir, PLAYS))
