"""Listening habit metrics: when and what each listener plays.

Window functions here run over a listener's daily or weekly rows, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    explode,
    from_utc_timestamp,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tunetrail.functions.scores import LABEL_UNITS
from tunetrail.functions.text import non_empty
from tunetrail.functions.times import (
    utc_date,
    utc_hour,
    utc_month,
    utc_week,
    day_of_week,
)
from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.plans.history import (
    count_plays,
    find_hot_tracks,
    select_scored_tracks,
    select_song_artists,
    select_song_attributes,
    with_played_instant,
)
from tunetrail.schemas import ARTIST_DATA, AUDIO_FEATURES, PLAYS, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables


def _sum_measures(
    dfs: list[DataFrame], keys: list[str], measures: list[str]
) -> DataFrame:
    """Union DataFrames that each hold a subset of the measures and sum by key; missing measures default to 0."""
    return (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )


def aggregate_by_local_hour(plays: DataFrame, songs: DataFrame, zone: str) -> DataFrame:
    """Aggregate plays, listeners and listening time for all 168 hours of the week in DST-aware local time."""
    local_time = from_utc_timestamp("played_instant", zone)
    enriched_plays = lookup(
        with_played_instant(plays),
        select_song_attributes(songs),
        "track_id",
        "left",
        hot=find_hot_tracks(plays),
    )
    plays_with_hour = enriched_plays.withColumns(
        {
            "weekday": day_of_week(utc_date(local_time)),
            "local_hour": utc_hour(local_time),
        }
    )
    hour_spine = plays.sparkSession.range(0, 7, numPartitions=1).select(
        col("id").cast("int").alias("weekday"),
        explode(sequence(lit(0), lit(23))).alias("local_hour"),
    )
    return (
        union_by_name([plays_with_hour, hour_spine])
        .groupBy("weekday", "local_hour")
        .agg(
            count("listener_id").alias("play_count"),
            countDistinct("listener_id").alias("listener_count"),
            coalesce(F.sum("duration_sec"), lit(0)).alias("listened_sec"),
        )
    )


def compute_rolling_mood(
    plays: DataFrame, songs: DataFrame, features: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute mean scores over the trailing ``window_days`` for each listener and UTC date with scored plays."""
    plays_with_date = with_played_instant(plays).withColumn(
        "play_date", utc_date("played_instant")
    )
    scored_plays = lookup(
        plays_with_date,
        select_scored_tracks(songs, features),
        "track_id",
        hot=find_hot_tracks(plays),
    )
    daily_totals = scored_plays.groupBy("listener_id", "play_date").agg(
        count("*").alias("day_entries"),
        F.sum("danceability_units").alias("danceability"),
        F.sum("brightness_units").alias("brightness"),
    )
    trailing_window = (
        Window.partitionBy("listener_id")
        .orderBy(unix_date("play_date"))
        .rangeBetween(1 - window_days, 0)
    )
    window_entries = F.sum("day_entries").over(trailing_window)
    return daily_totals.select(
        "listener_id",
        "play_date",
        "day_entries",
        window_entries.alias("window_entries"),
        (
            F.sum("danceability").over(trailing_window) / (window_entries * LABEL_UNITS)
        ).alias("danceability_score"),
        (
            F.sum("brightness").over(trailing_window) / (window_entries * LABEL_UNITS)
        ).alias("brightness_score"),
    )


def roll_up_listening(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays, listening time and exact distinct counts per listener and UTC month, with all subtotals.

    Each track has one artist, so distinct tracks and artists are counted in successive aggregations. Two
    distinct counts in a single aggregation would duplicate every row once per count.
    """
    keys = ["listener_id", "month_start"]
    plays_with_month = with_played_instant(plays).withColumn(
        "month_start", utc_month("played_instant")
    )

    grouping_sets = [keys, keys[:1], keys[1:], []]
    track_totals = (
        count_plays(plays_with_month, *keys, "track_id")
        .groupingSets(
            [[*grouping_set, "track_id"] for grouping_set in grouping_sets],
            *keys,
            "track_id",
        )
        .agg(F.sum("play_count").alias("play_count"))
    )
    artist_totals = (
        lookup(track_totals, select_song_attributes(songs), "track_id", "left")
        .groupBy(*keys, "artist_id")
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum(col("play_count") * col("duration_sec")).alias("listened_sec"),
            count("track_id").alias("track_count"),
            col("artist_id").isNotNull().cast("int").alias("artist_count"),
        )
    )
    active_days = (
        plays_with_month.select(*keys, utc_date("played_instant").alias("play_date"))
        .distinct()
        .cube(*keys)
        .agg(countDistinct("play_date").alias("active_days"))
    )

    has_listener = col("listener_id").isNotNull()
    has_month = col("month_start").isNotNull()
    grain = (
        when(has_listener & has_month, "listener_month")
        .when(has_listener, "listener")
        .when(has_month, "month")
        .otherwise("total")
    )
    measures = [
        "play_count",
        "listened_sec",
        "track_count",
        "artist_count",
        "active_days",
    ]
    return _sum_measures([artist_totals, active_days], keys, measures).select(
        grain.alias("grain"), "*"
    )


def count_discoveries(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays, distinct tracks, and first-time tracks and artists per listener and UTC week."""
    keys = ["listener_id", "week_start"]
    plays_with_week = with_played_instant(
        plays.filter(non_empty("track_id"))
    ).withColumn("week_start", utc_week("played_instant"))
    first_week = F.min("week_start").alias("week_start")

    weekly_track_counts = materialize(count_plays(plays_with_week, *keys, "track_id"))
    track_first_weeks = weekly_track_counts.groupBy("listener_id", "track_id").agg(
        first_week
    )
    grouped_by_artist = lookup(
        track_first_weeks, select_song_artists(songs), "track_id"
    ).groupBy("listener_id", "artist_id")
    weekly_totals = _sum_measures(
        [
            weekly_track_counts.withColumn("track_count", lit(1)),
            track_first_weeks.withColumn("new_tracks", lit(1)),
            grouped_by_artist.agg(first_week, lit(1).alias("new_artists")),
        ],
        keys,
        ["play_count", "track_count", "new_tracks", "new_artists"],
    )
    cumulative_window = Window.partitionBy("listener_id").orderBy("week_start")
    return weekly_totals.withColumn(
        "known_tracks", F.sum("new_tracks").over(cumulative_window)
    )


def rank_favourite_artists(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each listener's top artists by listening time, with the listener's most played track per artist."""
    track_counts = lookup(
        count_plays(plays, "listener_id", "track_id"),
        select_song_attributes(songs).dropna(),
        "track_id",
    )
    artist_totals = track_counts.groupBy("listener_id", "artist_id").agg(
        F.sum("play_count").alias("play_count"),
        F.sum(col("play_count") * col("duration_sec")).alias("listened_sec"),
        F.min(struct(-col("play_count"), "track_id"))["track_id"].alias("top_track_id"),
    )
    order_by = [desc("listened_sec"), desc("play_count"), "artist_id"]
    top_artists = top_n_per_key(
        artist_totals, ["listener_id"], order_by, top_n, "artist_rank"
    )
    return lookup(top_artists, artists, "artist_id", "left").select(
        "listener_id",
        "artist_rank",
        "artist_id",
        "artist_name",
        "play_count",
        "listened_sec",
        "top_track_id",
    )


def find_streaks(plays: DataFrame) -> DataFrame:
    """Summarize each listener's active UTC dates, consecutive-day streaks and longest streak (earliest on ties)."""
    active_dates = (
        with_played_instant(plays)
        .select("listener_id", utc_date("played_instant").alias("play_date"))
        .distinct()
    )
    row_num = row_number().over(Window.partitionBy("listener_id").orderBy("play_date"))
    streaks = (
        active_dates.withColumn("streak", unix_date("play_date") - row_num)
        .groupBy("listener_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("play_date").alias("first"),
            F.max("play_date").alias("last"),
        )
    )
    return streaks.groupBy("listener_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        count("*").cast("int").alias("streak_count"),
        F.max("days").cast("int").alias("longest_days"),
        min_by("first", struct(-col("days"), "first")).alias("longest_start"),
        F.max("last").alias("last_active"),
    )


def local_time_heatmap(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return listening activity by weekday and hour in DST-aware local time (Central European by default)."""
    return aggregate_by_local_hour(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA), zone
    )


def rolling_listener_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's seven-day rolling danceability and brightness scores."""
    return compute_rolling_mood(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, AUDIO_FEATURES)
    )


def listening_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and listening time per listener and month, with subtotals and a grand total."""
    return roll_up_listening(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def weekly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new tracks and new artists per listener and week."""
    return count_discoveries(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top five artists by listening time, with the most played track for each."""
    return rank_favourite_artists(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, ARTIST_DATA)
    )


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days."""
    return find_streaks(*read_tables(spark, data_dir, PLAYS))
