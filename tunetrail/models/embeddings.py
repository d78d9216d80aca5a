"""Track embeddings learned from the order of plays within sessions, for similar-track search and radio.

Tracks played near each other form a weighted graph. Random vectors are multiplied a few times by its
normalized adjacency matrix; this power iteration moves them toward the leading eigenvectors, where tracks
with similar neighbours are close (Lin and Cohen, "Power Iteration Clustering"; Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection"). Each iteration is one join and one
aggregation, so unlike with word2vec no single node has to hold the vectors of the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tunetrail.functions.text import non_empty
from tunetrail.operators.grid import join_edge_values
from tunetrail.operators.joins import symmetrize_pairs
from tunetrail.operators.ranking import with_row_number
from tunetrail.plans.history import (
    count_plays,
    find_hot_tracks,
    with_next_plays,
    join_track_labels,
    is_same_session,
    with_played_instant,
)
from tunetrail.schemas import PLAYS
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables


def compute_context_weights(plays: DataFrame, window_size: int) -> DataFrame:
    """Compute co-occurrence weights for pairs with ``track < neighbour``. Plays ``n`` apart in a session add ``1 / n``."""
    contexts = []
    in_same_session = lit(True)
    previous_instant = "played_instant"
    for distance in range(1, window_size + 1):
        next_play = col(f"next_{distance}")
        in_same_session = in_same_session & is_same_session(
            previous_instant, next_play["played_instant"]
        )
        neighbour = when(in_same_session, next_play["track"])
        contexts.append(
            struct(neighbour.alias("neighbour"), lit(1 / distance).alias("weight"))
        )
        previous_instant = next_play["played_instant"]

    pairs = with_next_plays(plays, ["track"], window_size).select(
        "track", inline(array(*contexts))
    )
    edge_key = least("track", "neighbour").alias("track"), greatest(
        "track", "neighbour"
    ).alias("neighbour")
    return (
        pairs.filter(col("track") != col("neighbour"))
        .groupBy(*edge_key)
        .agg(F.sum("weight").alias("weight"))
    )


def train_embeddings(
    plays: DataFrame, dimensions: int = 32, window_size: int = 3, iterations: int = 3
) -> DataFrame:
    """Return every played track with its ``play_count`` and an L2-normalized ``embedding``.

    The dot product of two embeddings is their cosine similarity. A track that never shares a session with
    another gets the zero vector, which has zero similarity to every track.
    """
    tracks = with_row_number(
        count_plays(plays.filter(non_empty("track_id")), "track_id"),
        ["track_id"],
        "track",
    )
    indexed_plays = join_track_labels(
        with_played_instant(plays),
        tracks.select("track_id", "track"),
        find_hot_tracks(plays),
    )
    edges = symmetrize_pairs(
        materialize(compute_context_weights(indexed_plays, window_size)),
        "track",
        "neighbour",
    )
    degrees = edges.groupBy("track").agg(F.sum("weight").alias("degree"))
    axes = range(dimensions)
    track_count = tracks.count()

    def random_init(axis: int) -> Column:
        return (
            signum(xxhash64("track_id", lit(f"axis_{axis}"))) / sqrt("degree")
        ).cast("float")

    def weighted_neighbour_mean(axis: int) -> Column:
        return (F.sum(col("raw")[axis] * col("weight")) / F.sum("weight")).cast("float")

    vectors = degrees.join(tracks, "track").select(
        "track", array(*map(random_init, axes)).alias("raw")
    )
    mean_vector = array(*map(weighted_neighbour_mean, axes)).alias("raw")
    for _ in range(iterations):
        neighbour_vectors = join_edge_values(
            edges, vectors.toDF("neighbour", "raw"), "neighbour", "track", track_count
        )
        vectors = neighbour_vectors.groupBy("track").agg(mean_vector)

    zero_vector = array_repeat(lit(0).cast("float"), dimensions)
    tracks = tracks.join(vectors, "track", "left").withColumn(
        "raw", coalesce("raw", zero_vector)
    )
    unit_vector = transform(
        "raw", lambda value: coalesce(try_divide(value, "length"), lit(0)).cast("float")
    )
    return tracks.withColumn("length", sqrt(_dot_product("raw", "raw"))).select(
        "track_id", "play_count", unit_vector.alias("embedding")
    )


def find_nearest_tracks(
    embeddings: DataFrame, track_id: str, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` tracks most similar to a seed track, with their ``similarity``."""
    is_seed = col("track_id") == track_id
    candidates = embeddings.filter(~is_seed).withColumn(
        "seed", embeddings.filter(is_seed).select("embedding").scalar()
    )
    scored = candidates.select(
        "track_id", _dot_product("embedding", "seed").alias("similarity")
    ).dropna()
    return scored.orderBy(desc("similarity"), "track_id").limit(top_k)


def _dot_product(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each track from the order of plays within sessions."""
    return train_embeddings(*read_tables(spark, data_dir, PLAYS))
