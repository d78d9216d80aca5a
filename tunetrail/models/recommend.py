"""Track recommendations from an item-to-item model of consecutive plays.

The model is the table of all edges between tracks. A candidate's score for a listener is the maximum over its edges
from tracks they have played, so scanning each track's edges by descending weight finds the exact top ten long before
reaching a popular track's many weak edges. The cost scales with the number of plays, not with listeners times tracks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tunetrail.functions.text import non_empty
from tunetrail.models.holdout import DEFAULT_CUTOFF, split_at_cutoff
from tunetrail.operators.joins import (
    anti_join,
    symmetrize_pairs,
    lookup,
    repartition_by_key,
    union_by_name,
)
from tunetrail.operators.ranking import with_row_number, top_n_per_key
from tunetrail.plans.history import (
    count_plays,
    find_hot_tracks,
    extract_transitions,
    join_track_labels,
)
from tunetrail.schemas import PLAYS
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import read_tables

# The model keys tracks by popularity rank (`place`), which is cheaper to shuffle than the track ID
# and breaks ties in favour of the more popular track.
_CANDIDATE_KEY = ["listener_id", "place"]

# Pseudo-count added to each track's transition total, so a single transition carries little weight.
_TRANSITION_PRIOR = 10

# Edges scanned per track in the first pass, before listeners have a score threshold. Does not affect results.
_FIRST_PASS_DEPTH = 4


def train_item_neighbours(indexed_plays: DataFrame) -> DataFrame:
    """Estimate the probability (``chance``) that a play adjacent to each track is of a given ``neighbour``.

    ``depth`` is the 1-based rank of each edge within its track, by descending weight.
    """
    edge_key = least("source", "target").alias("place"), greatest(
        "source", "target"
    ).alias("neighbour")
    transitions = extract_transitions(indexed_plays, "place").filter(
        col("source") != col("target")
    )
    transition_counts = symmetrize_pairs(
        transitions.groupBy(*edge_key).agg(count("*").alias("moves")),
        "place",
        "neighbour",
    )
    edges = with_row_number(
        transition_counts, ["place", desc("moves"), "neighbour"], "serial"
    )
    totals = edges.groupBy("place").agg(
        F.sum("moves").alias("total"), F.min("serial").alias("first")
    )
    return lookup(edges, totals, "place").select(
        "place",
        "neighbour",
        (col("moves") / (col("total") + _TRANSITION_PRIOR)).alias("chance"),
        (col("serial") - col("first") + 1).alias("depth"),
    )


def recommend(plays: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend up to ``top_k`` tracks that only others have played to each listener in the timestamped plays.

    An edge's ``score`` is its transition probability times the listener's play count for its source track. If the
    edges yield too few candidates, the list is backfilled with the most popular unplayed tracks, with negative scores.
    """
    play_counts = count_plays(
        plays.filter(non_empty("track_id")), "listener_id", "track_id"
    )
    popularity = play_counts.groupBy("track_id").agg(count("*").alias("listeners"))
    track_ranks = with_row_number(
        popularity, [desc("listeners"), "track_id"], "place"
    ).select("track_id", "place")
    indexed_plays = materialize(
        join_track_labels(plays, track_ranks, find_hot_tracks(plays))
    )
    interactions = materialize(
        count_plays(indexed_plays.dropna(subset="place"), *_CANDIDATE_KEY)
    )
    candidates = _top_neighbour_candidates(
        interactions, materialize(train_item_neighbours(indexed_plays)), top_k
    )

    excluded = anti_join(
        union_by_name([interactions, candidates]),
        candidates.filter(col("rec_rank") == top_k),
        "listener_id",
    )
    fallbacks = _first_available_ranks(
        materialize(excluded.select(*_CANDIDATE_KEY)), top_k
    ).withColumn("score", -col("place"))
    recommendations = lookup(
        _top_candidates(union_by_name([candidates, fallbacks]), top_k),
        track_ranks,
        "place",
    )
    return recommendations.select("listener_id", "rec_rank", "track_id", "score")


def _top_neighbour_candidates(
    interactions: DataFrame, edges: DataFrame, top_k: int
) -> DataFrame:
    """Return each listener's ``top_k`` highest-scoring unplayed tracks over all edges.

    The first pass scans each track's strongest edges and sets the listener's threshold (``bar``) to their k-th best
    score. Each later pass scans eight times deeper, but only for the listeners and tracks whose next edge could still
    enter the top k, and prunes candidates below the threshold before the shuffle.
    """
    score = col("play_count") * col("chance")
    threshold = col("bar")
    frontier = interactions.withColumn("bar", lit(0.0))
    previous_best = []
    scanned_depth = 0
    depth = _FIRST_PASS_DEPTH
    while True:
        expanded = lookup(
            frontier,
            edges.filter(col("depth").between(scanned_depth + 1, depth)),
            "place",
        ).filter(score >= threshold)
        candidates = union_by_name(
            [
                *previous_best,
                expanded.select(
                    "listener_id", col("neighbour").alias("place"), score.alias("score")
                ),
            ]
        )
        scored = (
            repartition_by_key(candidates, *_CANDIDATE_KEY)
            .groupBy(*_CANDIDATE_KEY)
            .agg(F.max("score").alias("score"))
        )
        best = materialize(
            _top_candidates(
                scored.join(interactions, _CANDIDATE_KEY, "left_anti"), top_k
            )
        )

        kth_best = best.filter(col("rec_rank") == top_k).selectExpr(
            "listener_id", "score AS bar", "place AS last_place"
        )
        next_edges = lookup(
            frontier.drop("bar"), edges.filter(col("depth") == depth + 1), "place"
        )
        with_thresholds = lookup(next_edges, kth_best, "listener_id", "left").fillna(
            0.0, "bar"
        )
        can_enter_top_k = (score > threshold) | (
            (score == threshold) & (col("neighbour") < col("last_place"))
        )
        frontier = materialize(
            with_thresholds.filter(can_enter_top_k).select(*interactions.columns, "bar")
        )
        if frontier.isEmpty():
            return best
        previous_best = [best]
        scanned_depth = depth
        depth = 8 * depth


def _top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["listener_id"], [desc("score"), "place"], top_k, "rec_rank"
    )


def _first_available_ranks(excluded: DataFrame, top_k: int) -> DataFrame:
    """Return a superset of each listener's first ``top_k`` popularity ranks that are not in ``excluded``.

    These lie in the first ``top_k`` gaps between excluded ranks, which avoids a cross join of listeners and tracks,
    even for a listener who has played almost everything. Returned ranks may exceed the number of tracks.
    """
    next_ranks = excluded.select(
        "listener_id", explode(array(lit(1), col("place") + 1)).alias("place")
    )
    gap_starts = top_n_per_key(
        next_ranks.subtract(excluded), ["listener_id"], ["place"], top_k, "gap"
    )
    candidate_ranks = gap_starts.select(
        "listener_id",
        explode(sequence("place", col("place") + top_k - 1)).alias("place"),
    )
    return candidate_ranks.subtract(excluded)


def recommend_tracks(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed tracks per listener from plays before the cutoff, and flag those played after it."""
    training, held_out = split_at_cutoff(*read_tables(spark, data_dir, PLAYS), cutoff)
    join_keys = ["listener_id", "track_id"]
    ground_truth = held_out.select(
        *join_keys, lit(True).alias("played_later")
    ).distinct()
    evaluated = (
        recommend(training)
        .join(ground_truth, join_keys, "left")
        .fillna(False, "played_later")
    )
    return evaluated.select(
        "listener_id", "rec_rank", "track_id", "score", "played_later"
    )
