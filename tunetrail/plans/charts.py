"""Charts and aggregates across all listeners, by recording, artist, genre and decade.

Plays are pre-aggregated per track before joining, so join size scales with the catalog rather than the play history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    split,
    when,
)

from tunetrail.functions.scores import LABEL_SCALES, LABEL_UNITS, PROBABILITY_UNITS
from tunetrail.functions.text import (
    LIST_SEPARATOR,
    empty_to_null,
    non_empty,
    release_decade,
)
from tunetrail.functions.times import utc_month, utc_week
from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.plans.history import (
    count_plays,
    find_hot_tracks,
    select_scored_tracks,
    with_played_instant,
)
from tunetrail.schemas import ARTIST_DATA, AUDIO_FEATURES, GENRES, PLAYS, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables


def rank_weekly_recordings(
    plays: DataFrame, songs: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the most played recordings of each UTC week, combining tracks that share an ISRC.

    Counting distinct listeners is expensive, so it is done in a second pass for charted recordings only.
    """
    chart_keys = ["week_start", "isrc"]
    dated_plays = with_played_instant(plays).withColumn(
        "week_start", utc_week("played_instant")
    )
    recordings = songs.filter(non_empty("isrc")).select("track_id", "isrc", "song_name")
    weekly_counts = (
        count_plays(dated_plays, "week_start", "track_id")
        .join(recordings, "track_id")
        .groupBy(*chart_keys)
        .agg(
            min_by("song_name", "track_id").alias("song_name"),
            F.sum("play_count").alias("play_count"),
            count("*").alias("track_count"),
        )
    )
    chart = materialize(
        top_n_per_key(
            weekly_counts,
            ["week_start"],
            [desc("play_count"), "isrc"],
            top_n,
            "chart_rank",
        )
    )

    charted_tracks = materialize(
        lookup(recordings, chart.select(*chart_keys), "isrc").select(
            *chart_keys, "track_id"
        )
    )
    listener_counts = (
        lookup(
            dated_plays,
            charted_tracks,
            ["track_id", "week_start"],
            hot=find_hot_tracks(plays),
        )
        .groupBy(*chart_keys)
        .agg(countDistinct("listener_id").alias("listener_count"))
    )

    recording_window = Window.partitionBy("isrc").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(recording_window) == date_sub(
        "week_start", 7
    )
    return chart.join(listener_counts, chart_keys).select(
        "week_start",
        "chart_rank",
        "isrc",
        "song_name",
        "play_count",
        "listener_count",
        "track_count",
        when(is_consecutive_week, lag("chart_rank").over(recording_window)).alias(
            "previous_rank"
        ),
    )


def count_artist_credits(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count lead and featured plays per artist name. Featured artists are stored by name only."""
    track_plays = count_plays(plays, "track_id").join(songs, "track_id")
    featured_names = coalesce(split("featured_artists", LIST_SEPARATOR), array())
    credits = lookup(track_plays, artists, "artist_id", "left").withColumn(
        "credited_name", explode(array_union(array("artist_name"), featured_names))
    )
    is_lead = col("credited_name").eqNullSafe(col("artist_name"))
    return (
        credits.filter(non_empty("credited_name"))
        .groupBy("credited_name")
        .agg(
            F.sum(when(is_lead, col("play_count")).otherwise(0)).alias("lead_plays"),
            F.sum(when(is_lead, 0).otherwise(col("play_count"))).alias(
                "featured_plays"
            ),
            count_if(~is_lead).alias("featured_tracks"),
        )
    )


def profile_decades(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays, tracks, artists and listening time by release decade."""
    track_plays = count_plays(plays, "track_id").join(songs, "track_id")
    return track_plays.groupBy(
        release_decade(col("release_date")).alias("release_decade")
    ).agg(
        F.sum("play_count").alias("play_count"),
        count("*").alias("track_count"),
        countDistinct(empty_to_null("artist_id")).alias("artist_count"),
        F.sum(col("play_count") * coalesce("duration_sec", lit(0))).alias(
            "listened_sec"
        ),
    )


def profile_genres(
    plays: DataFrame, songs: DataFrame, genres: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute each genre's mean score for all five classifiers, over its plays with complete features.

    Songs are pre-aggregated per artist before the genre join fans them out. Only recordings shared by several
    artists are kept as separate rows, since each must be counted once per genre.
    """
    track_plays = count_plays(plays, "track_id").join(
        select_scored_tracks(songs, features), "track_id"
    )
    shared_isrcs = (
        songs.groupBy("isrc")
        .agg(countDistinct("artist_id").alias("artists"))
        .filter("artists > 1")
    )
    flagged_plays = lookup(
        track_plays, shared_isrcs.withColumn("shared_isrc", col("isrc")), "isrc", "left"
    )

    play_count = col("play_count")
    artist_totals = flagged_plays.groupBy("artist_id", "shared_isrc").agg(
        F.sum(play_count).alias("entries"),
        countDistinct("isrc").alias("recordings"),
        *(
            F.sum(col(f"{score}_units") * play_count).alias(score)
            for score in (*LABEL_SCALES, "male")
        ),
        F.sum(when(isnotnull("male_units"), play_count)).alias("male_terms"),
    )

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col(col_name) * col("genre_rows"))

    artist_genres = genres.groupBy("artist_id", "genre").agg(
        count("*").alias("genre_rows")
    )
    unshared_count = F.sum(when(isnull("shared_isrc"), col("recordings")).otherwise(0))
    return (
        lookup(artist_totals, artist_genres, "artist_id")
        .groupBy("genre")
        .agg(
            weighted_sum("entries").alias("entries"),
            (unshared_count + countDistinct("shared_isrc")).alias("recordings"),
            *(
                (weighted_sum(scale) / (weighted_sum("entries") * LABEL_UNITS)).alias(
                    f"{scale}_score"
                )
                for scale in LABEL_SCALES
            ),
            (
                weighted_sum("male").cast("double")
                / PROBABILITY_UNITS
                / weighted_sum("male_terms")
            ).alias("male_score"),
        )
    )


def compute_monthly_genre_shares(
    plays: DataFrame, songs: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute each genre's share of plays per UTC month, along with its share in the previous month.

    Each play is split evenly across the artist's genres.
    """
    track_plays = count_plays(
        with_played_instant(plays),
        utc_month("played_instant").alias("month_start"),
        "track_id",
    )
    artist_plays = (
        track_plays.join(songs, "track_id")
        .groupBy("month_start", "artist_id")
        .agg(F.sum("play_count").alias("play_count"))
    )
    with_genre_count = artist_plays.join(
        genres.groupBy("artist_id").agg(count("*").alias("genre_count")), "artist_id"
    )
    monthly_totals = with_genre_count.groupBy("month_start").agg(
        F.sum("play_count").alias("month_plays")
    )
    genre_weights = (
        lookup(genres, with_genre_count, "artist_id")
        .groupBy("month_start", "genre")
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum(col("play_count") / col("genre_count")).alias("weight"),
        )
    )
    shares = lookup(genre_weights, monthly_totals, "month_start").select(
        "month_start",
        "genre",
        "play_count",
        (col("weight") / col("month_plays")).alias("genre_share"),
    )

    genre_window = Window.partitionBy("genre").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(genre_window) == add_months(
        "month_start", -1
    )
    return shares.withColumn(
        "previous_share",
        when(is_consecutive_month, lag("genre_share").over(genre_window)),
    )


def weekly_recording_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played recordings of each week, with the previous week's rank."""
    return rank_weekly_recordings(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def featured_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts by artist name, crediting both primary and featured artists."""
    return count_artist_credits(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, ARTIST_DATA)
    )


def release_decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening statistics by release decade."""
    return profile_decades(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def genre_sound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's play-weighted scores for all five audio classifiers."""
    return profile_genres(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, GENRES, AUDIO_FEATURES)
    )


def monthly_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of plays by month."""
    return compute_monthly_genre_shares(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA, GENRES)
    )
