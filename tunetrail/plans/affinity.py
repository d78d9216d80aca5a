"""Similarity and co-occurrence analyses for artists, genres and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    countDistinct,
    explode,
    get,
    greatest,
    least,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from tunetrail.functions.text import non_empty
from tunetrail.functions.times import utc_date
from tunetrail.operators.cooccurrence import (
    find_frequent_itemsets,
    count_frequent_pairs,
)
from tunetrail.operators.graphs import propagate_labels
from tunetrail.operators.joins import lookup
from tunetrail.operators.nearest import find_nearest_sets
from tunetrail.operators.similarity import find_similar_sets
from tunetrail.plans.history import (
    find_hot_tracks,
    select_song_artists,
    with_played_instant,
)
from tunetrail.schemas import GENRES, PLAYS, RECENT_PLAYS, SONG_DATA
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables


def compute_artist_similarity(
    plays: DataFrame, songs: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's most similar artists by the exact Jaccard similarity of their listener sets."""
    listener_tracks = lookup(
        plays.select("listener_id", "track_id").distinct(),
        select_song_artists(songs),
        "track_id",
    )
    artist_listeners = listener_tracks.select("artist_id", "listener_id").distinct()
    return find_nearest_sets(
        artist_listeners, "artist_id", "listener_id", top_n, min_shared
    ).select(
        col("a").alias("artist_id"),
        col("rank").alias("similar_rank"),
        col("b").alias("other_artist_id"),
        col("shared").alias("shared_listeners"),
        "similarity",
    )


def compute_genre_lift(genres: DataFrame) -> DataFrame:
    """Return pairs of genres that share artists, with their ``lift`` (observed over expected co-occurrence)."""
    total_artists = genres.select(countDistinct("artist_id").cast("double")).scalar()
    return count_frequent_pairs(genres.distinct(), ["artist_id"], "genre").select(
        least("a", "b").alias("genre_a"),
        greatest("a", "b").alias("genre_b"),
        col("shared").alias("artist_count"),
        (col("shared") * total_artists / (col("a_groups") * col("b_groups"))).alias(
            "lift"
        ),
    )


def mine_artist_sets(plays: DataFrame, songs: DataFrame, min_baskets: int) -> DataFrame:
    """Return artist pairs and triples found in at least ``min_baskets`` baskets (one per listener and UTC day)."""
    basket_keys = ["listener_id", "play_date"]
    dated_plays = with_played_instant(plays).withColumn(
        "play_date", utc_date("played_instant")
    )
    artist_plays = lookup(
        dated_plays, select_song_artists(songs), "track_id", hot=find_hot_tracks(plays)
    )
    basket_items = materialize(
        artist_plays.select(*basket_keys, "artist_id").distinct()
    )
    total_baskets = basket_items.select(countDistinct(*basket_keys)).scalar()
    return find_frequent_itemsets(
        basket_items, basket_keys, "artist_id", min_baskets
    ).select(
        get("items", 0).alias("artist_a"),
        get("items", 1).alias("artist_b"),
        coalesce(get("items", 2), lit("")).alias("artist_c"),
        col("shared").alias("basket_count"),
        (col("shared") / total_baskets).alias("support"),
    )


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.3, min_tracks: int = 10
) -> DataFrame:
    """Return listener pairs whose track sets reach a Jaccard similarity of ``threshold``; a few may be missed."""
    listener_tracks = (
        plays.filter(non_empty("track_id")).select("listener_id", "track_id").distinct()
    )
    pairs = find_similar_sets(
        listener_tracks, "listener_id", "track_id", threshold, min_tracks
    )
    return pairs.toDF("listener_a", "listener_b", "shared_tracks", "similarity")


def extract_artist_lineups(pages: DataFrame) -> DataFrame:
    """Return one row per lineup and artist. A lineup is a distinct set of two or more artists on a polled track."""
    track_artists = pages.select(
        explode("items.track.artists").alias("artists")
    ).filter(size("artists") > 1)
    artist_ids = sort_array(array_distinct(F.filter("artists.id", non_empty)))
    lineups = (
        track_artists.select(artist_ids.alias("ids")).distinct().filter(size("ids") > 1)
    )
    return lineups.select(sha2(to_json("ids"), 256).alias("lineup"), "ids").select(
        "lineup", explode("ids").alias("artist_id")
    )


def infer_genres(pages: DataFrame, genres: DataFrame) -> DataFrame:
    """Infer a genre for each collaborating artist without one, by label propagation from artists with known genres."""
    seeds = genres.select("artist_id", "genre").toDF("node", "label")
    return propagate_labels(
        extract_artist_lineups(pages).toDF("group", "node"), seeds
    ).select(
        col("node").alias("artist_id"),
        col("label").alias("genre"),
        col("wave").alias("round_no"),
        "votes",
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by listener overlap."""
    return compute_artist_similarity(*read_tables(spark, data_dir, PLAYS, SONG_DATA))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of genres that co-occur on the same artists."""
    return compute_genre_lift(*read_tables(spark, data_dir, GENRES))


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Return pairs and triples of artists that listeners often play on the same day."""
    return mine_artist_sets(
        *read_tables(spark, data_dir, PLAYS, SONG_DATA), min_baskets
    )


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listeners who play largely the same tracks."""
    return find_similar_listeners(*read_tables(spark, data_dir, PLAYS))


def spread_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing artist genres from the artists' collaborators."""
    return infer_genres(*read_tables(spark, data_dir, RECENT_PLAYS, GENRES))
