"""Listener segmentation based on the audio features of played tracks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from tunetrail.functions.scores import LABEL_SCALES, label_mean
from tunetrail.operators.joins import lookup
from tunetrail.operators.ranking import with_row_number
from tunetrail.plans.history import count_plays, select_scored_tracks
from tunetrail.schemas import AUDIO_FEATURES, PLAYS, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables

TASTE_COLUMNS = [f"{scale}_score" for scale in LABEL_SCALES]

_SEEDS = range(5)


def compute_taste_profiles(
    plays: DataFrame, songs: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute each listener's four mean label scores over their plays with complete features."""
    scored_plays = lookup(
        count_plays(plays, "listener_id", "track_id"),
        select_scored_tracks(songs, features),
        "track_id",
    )
    return scored_plays.groupBy("listener_id").agg(
        *(
            label_mean(f"{scale}_units", "play_count").alias(score_col)
            for scale, score_col in zip(LABEL_SCALES, TASTE_COLUMNS)
        )
    )


def segment_listeners(profiles: DataFrame, num_segments: int = 8) -> DataFrame:
    """Add a zero-based k-means ``segment_id``. With at most ``num_segments`` distinct profiles, each gets its own.

    The model is fitted on distinct profiles weighted by listener count. This gives the same centroids as
    fitting on all listeners and avoids the cost of processing duplicate profiles.
    """
    profiles = materialize(profiles)
    distinct_profiles = materialize(
        profiles.groupBy(*TASTE_COLUMNS).agg(count("*").alias("listeners"))
    )
    if distinct_profiles.count() <= num_segments:
        assignments = with_row_number(
            distinct_profiles, TASTE_COLUMNS, "place"
        ).withColumn("segment_id", (col("place") - 1).cast("int"))
        return lookup(profiles, assignments, TASTE_COLUMNS).select(
            *profiles.columns, "segment_id"
        )

    feature_vector = array_to_vector(array(*TASTE_COLUMNS))
    k_means = KMeans(
        k=num_segments,
        weightCol="listeners",
        predictionCol="segment_id",
        maxIter=100,
        tol=1e-4,
    )
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(
            distinct_profiles.withColumn("features", feature_vector)
        )
        if sum(map(bool, model.summary.clusterSizes)) == num_segments:
            return model.transform(
                profiles.withColumn("features", feature_vector)
            ).drop("features")
    raise RuntimeError(
        f"each of {len(_SEEDS)} starts left one of the {num_segments} segments empty; ask for fewer"
    )


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by the audio features of the tracks they play."""
    return segment_listeners(
        compute_taste_profiles(
            *read_tables(spark, data_dir, PLAYS, SONG_DATA, AUDIO_FEATURES)
        )
    )
