"""Danceability prediction for songs that have no audio features after enrichment.

The model is a hierarchy of smoothed rates: an artist's rate of danceable recordings is shrunk toward the
rate of the artist's genres, and each genre rate toward the global rate. A recording is counted once, under
a single primary artist (``home``), however many songs share it, so its label can be subtracted exactly. Each
labelled song therefore gets a leave-one-out prediction that excludes its ISRC, from a single training pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from tunetrail.functions.scores import LABEL_SCALES
from tunetrail.functions.text import empty_to_null
from tunetrail.operators.joins import lookup
from tunetrail.schemas import AUDIO_FEATURES, GENRES, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables

_, DANCEABLE, NOT_DANCEABLE = LABEL_SCALES["danceability"]

# Prior weight at each level, as a pseudo-count of labelled recordings.
OVERALL_PRIOR = 2.0
GENRE_PRIOR = 5.0
ARTIST_PRIOR = 2.0


def label_recordings(songs: DataFrame, features: DataFrame) -> DataFrame:
    """Build the training set: each song ISRC with a definite ``known_label``, and its minimum artist ID as ``home``."""
    labelled_features = features.filter(
        col("danceability").isin(DANCEABLE, NOT_DANCEABLE)
    )
    primary_artists = songs.groupBy("isrc").agg(
        F.min(empty_to_null("artist_id")).alias("home")
    )
    return primary_artists.join(labelled_features, "isrc").select(
        "isrc", "home", col("danceability").alias("known_label")
    )


def _label_counts(danceable_count: Column, labelled_count: Column) -> Column:
    return struct(
        danceable_count.alias("danceable"), labelled_count.alias("labelled")
    ).alias("tally")


def _smoothed_rate(
    counts: Column, includes_own_label: Column, prior_rate: Column, prior_weight: float
) -> Column:
    """Return the danceable rate excluding the song's own recording, shrunk toward ``prior_rate``."""
    own_label = when(includes_own_label, col("known_label"))
    danceable_count = coalesce(counts["danceable"], lit(0)) - own_label.eqNullSafe(
        DANCEABLE
    ).cast("int")
    labelled_count = coalesce(counts["labelled"], lit(0)) - own_label.isNotNull().cast(
        "int"
    )
    return (danceable_count + prior_weight * prior_rate) / (
        labelled_count + prior_weight
    )


def estimate_danceability(
    songs: DataFrame, genres: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each song's ``known_label`` and a leave-one-out ``danceable_prob`` that never depends on that label.

    Songs are deduplicated on artist, primary artist and label (``case``) before the genre join to limit fan-out.
    """
    training = materialize(label_recordings(songs, features))
    label_counts = _label_counts(count_if(col("known_label") == DANCEABLE), count("*"))
    artist_counts = training.groupBy(col("home").alias("artist_id")).agg(label_counts)
    genre_counts = (
        lookup(genres.distinct(), artist_counts, "artist_id")
        .groupBy("genre")
        .agg(_label_counts(F.sum("tally.danceable"), F.sum("tally.labelled")))
    )
    overall_rate = _smoothed_rate(
        training.agg(label_counts).scalar(), lit(True), lit(0.5), OVERALL_PRIOR
    )

    songs = lookup(songs, training, "isrc", "left").withColumn(
        "case", struct("artist_id", "home", "known_label")
    )
    case_genres = lookup(
        songs.select("case").distinct().select("case", "case.*"), genres, "artist_id"
    )
    primary_artist_genres = genres.select(
        col("artist_id").alias("home"), "genre", lit(True).alias("at_home")
    )
    case_genres = lookup(
        lookup(case_genres, primary_artist_genres, ["home", "genre"], "left"),
        genre_counts,
        "genre",
        "left",
    )
    genre_rate = avg(
        _smoothed_rate(col("tally"), col("at_home"), overall_rate, GENRE_PRIOR)
    ).alias("genre_rate")

    song_stats = lookup(
        songs, case_genres.groupBy("case").agg(genre_rate), "case", "left"
    )
    song_stats = lookup(song_stats, artist_counts, "artist_id", "left")
    is_primary_artist = col("home") == col("artist_id")
    probability = _smoothed_rate(
        col("tally"),
        is_primary_artist,
        coalesce("genre_rate", overall_rate),
        ARTIST_PRIOR,
    )
    return song_stats.select(
        "track_id", "known_label", F.round(probability, 9).alias("danceable_prob")
    )


def predict_danceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each song is danceable, training on the enriched songs."""
    return estimate_danceability(
        *read_tables(spark, data_dir, SONG_DATA, GENRES, AUDIO_FEATURES)
    )
