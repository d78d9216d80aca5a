"""Tests for the models: holdout accuracy, data leakage, and sparse or edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.rows import START, at, frame, hours, collect_sorted_rows
from tunetrail.models import danceability, embeddings, forecast, recommend, segments
from tunetrail.models.holdout import DEFAULT_CUTOFF, split_at_cutoff
from tunetrail.plans.history import count_transitions
from tunetrail.schemas import AUDIO_FEATURES, GENRES, PLAYS, SONG_DATA
from tunetrail.sources.warehouse import read_tables


def libraries(plays) -> dict[int, set[str]]:
    tracks_by_listener = defaultdict(set)
    for listener, track in collect_sorted_rows(
        plays.filter("track_id <> ''").select("listener_id", "track_id").distinct()
    ):
        tracks_by_listener[listener].add(track)
    return tracks_by_listener


def check_recommendations(spark, data_dir) -> tuple[int, int]:
    """Validate the recommendations and return holdout hit counts for the model and a popularity baseline."""
    train_tracks, holdout_tracks = map(
        libraries, split_at_cutoff(*read_tables(spark, data_dir, PLAYS), DEFAULT_CUTOFF)
    )
    popularity = Counter(track for tracks in train_tracks.values() for track in tracks)
    ranked_tracks = sorted(popularity, key=lambda track: (-popularity[track], track))
    recommendations = defaultdict(list)
    for listener, *entry in collect_sorted_rows(
        recommend.recommend_tracks(spark, data_dir)
    ):
        recommendations[listener].append(entry)

    assert set(recommendations) <= set(train_tracks)
    hits = baseline_hits = 0
    for listener, tracks in train_tracks.items():
        unplayed = [track for track in ranked_tracks if track not in tracks]
        ranks, recommended, scores, played_later = (
            [entry[n] for entry in recommendations[listener]] for n in range(4)
        )
        assert ranks == list(range(1, len(unplayed[:10]) + 1))
        assert len(set(recommended) & set(unplayed)) == len(recommended)
        assert scores == sorted(scores, reverse=True)
        assert played_later == [
            track in holdout_tracks[listener] for track in recommended
        ]
        hits += sum(played_later)
        baseline_hits += len(holdout_tracks[listener].intersection(unplayed[:10]))
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    hits, baseline_hits = check_recommendations(spark, sample_dir)
    assert hits >= 2 * baseline_hits > 0


def test_recommendations_are_complete_for_listeners_with_few_unplayed_tracks(
    spark, awkward_dir
):
    check_recommendations(spark, awkward_dir)


def test_recommendations_fall_back_to_popularity_without_holdout_leakage(spark, tables):
    train_plays = [
        (listener, at(-60 * n - 1), f"t{n:02}")
        for n in range(14)
        for listener in range(14 - n)
    ]
    holdout_plays = [
        (listener, at(n), track)
        for listener in range(99)
        for n, track in enumerate(["t00", "t13", "new"])
    ]
    recs_df = recommend.recommend_tracks(
        spark, tables(plays=train_plays + holdout_plays), START
    ).filter("listener_id IN (0, 2, 13)")
    assert collect_sorted_rows(
        recs_df, "listener_id", "rec_rank", "track_id", "played_later"
    ) == [
        (2, 1, "t12", False),
        (2, 2, "t13", True),
        *((13, n, f"t{n:02}", False) for n in range(1, 11)),
    ]


def test_recommendations_consider_all_200_tied_neighbors_of_a_track(spark, tables):
    """Listener 1000 has played only the hub track; listener 1001 has also played all but its last ten neighbors."""
    hub_plays = [
        (n, at(-9 + step), track)
        for n in range(200)
        for step, track in enumerate(["hub", f"n{n:03}"])
    ]
    popular_plays = [
        (300 + listener, at(-60 * n - 1), f"hit{n}")
        for n in range(10)
        for listener in range(5)
    ]
    target_plays = [
        (1000, at(-1), "hub"),
        (1001, at(-1), "hub"),
        *((1001, at(-60 * n - 99), f"n{n:03}") for n in range(190)),
    ]
    recs_df = recommend.recommend_tracks(
        spark, tables(plays=hub_plays + popular_plays + target_plays), START
    )
    assert collect_sorted_rows(
        recs_df.filter("listener_id >= 1000"), "listener_id", "track_id"
    ) == [
        *((1000, f"n{n:03}") for n in range(10)),
        *((1001, f"n{n:03}") for n in range(190, 200)),
    ]


def test_clustering_raises_when_a_cluster_stays_empty(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [5] * 7 + [0]
    )
    with pytest.raises(RuntimeError, match="segments empty"):
        segments.listener_taste_clusters(spark, sample_dir)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_listeners_are_assigned_to_the_nearest_centroid(spark, request, folder):
    rows = np.array(
        collect_sorted_rows(
            segments.listener_taste_clusters(spark, request.getfixturevalue(folder))
        )
    )
    points = rows[:, 1:5]
    labels = rows[:, 5].astype(int)
    assert set(labels) == set(range(8))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        np.mean(
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-6
        )
        >= 0.99
    )


def test_each_distinct_profile_gets_its_own_cluster_when_fewer_than_k(spark, tables):
    data_dir = tables(
        plays=[
            (1, "a", "t1"),
            (2, "a", "t1"),
            (2, "b", "t1"),
            (3, "a", "t1"),
            (3, "b", "t2"),
            (4, "a", "t3"),
        ],
        song_data=[{"track_id": f"t{n}", "isrc": f"I{n}"} for n in (1, 2, 3)],
        audio_features=[
            ("I1", "m1", "danceable", "voice", None, None, None, "bright", None),
            ("I2", "m2", "unknown", "instrumental", None, None, None, "dark", "atonal"),
            ("I3", "m3", "danceable"),
        ],
    )
    assert collect_sorted_rows(segments.listener_taste_clusters(spark, data_dir)) == [
        (1, 1.0, 1.0, 0.0, 0.5, 1),
        (2, 1.0, 1.0, 0.0, 0.5, 1),
        (3, 0.75, 0.5, 0.5, 0.25, 0),
    ]


def test_danceability_auc_is_high_on_held_out_labels(spark, sample_dir):
    predictions = collect_sorted_rows(
        danceability.predict_danceability(spark, sample_dir)
    )
    positive_probs = np.array(
        [prob for _, label, prob in predictions if label == "danceable"]
    )
    negative_probs = np.array(
        [prob for _, label, prob in predictions if label == "not_danceable"]
    )
    assert np.mean(np.sign(positive_probs[:, None] - negative_probs) + 1) / 2 >= 0.85


def test_danceability_prediction_has_no_label_leakage_from_the_same_recording(
    spark, awkward_dir
):
    songs_df, genres_df, features_df = read_tables(
        spark, awkward_dir, SONG_DATA, GENRES, AUDIO_FEATURES
    )
    isrc_by_track = dict(collect_sorted_rows(songs_df, "track_id", "isrc"))
    before = collect_sorted_rows(
        danceability.estimate_danceability(songs_df, genres_df, features_df)
    )
    assert [track for track, _, _ in before] == sorted(isrc_by_track)
    assert all(0 < prob < 1 for _, _, prob in before)

    [(shared_isrc, song_count)] = Counter(
        isrc_by_track[track] for track, label, _ in before if label
    ).most_common(1)
    assert song_count > 1
    label = col("danceability")
    flipped_label = when(label == "danceable", "not_danceable").otherwise("danceable")
    flipped_df = features_df.withColumn(
        "danceability", when(col("isrc") == shared_isrc, flipped_label).otherwise(label)
    )
    after = collect_sorted_rows(
        danceability.estimate_danceability(songs_df, genres_df, flipped_df)
    )
    assert [old[2] == new[2] for old, new in zip(before, after)] == [
        isrc_by_track[track] == shared_isrc for track, _, _ in before
    ]


def test_forecast_beats_mean_baseline(spark, large_dir):
    train_df, holdout_df = split_at_cutoff(
        *read_tables(spark, large_dir, PLAYS), DEFAULT_CUTOFF
    )
    [(first_played_at, train_count)] = collect_sorted_rows(
        train_df.agg(F.min("played_instant"), count("*"))
    )
    baseline = train_count / np.ceil(
        (DEFAULT_CUTOFF - first_played_at) / timedelta(hours=1)
    )
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0)
        for (ts,) in collect_sorted_rows(holdout_df, "played_instant")
    )

    starts, actual, predicted = map(
        list,
        zip(*collect_sorted_rows(forecast.forecast_hourly_plays(spark, large_dir))),
    )
    assert starts == [DEFAULT_CUTOFF + timedelta(hours=n) for n in range(168)]
    assert actual == [hourly_counts[start] for start in starts]
    assert (
        np.abs(np.subtract(actual, predicted)).mean()
        <= 0.7 * np.abs(np.subtract(actual, baseline)).mean()
    )


@pytest.mark.parametrize(("hours_known", "expected"), [(0, 0), (30, 1), (400, 1)])
def test_forecast_extrapolates_constant_history_without_holdout_leakage(
    spark, hours_known, expected
):
    plays = [(1, at(-60 * n - 1), None) for n in range(hours_known)]
    plays += [(listener, at(0), None) for listener in range(50)]
    forecast_rows = collect_sorted_rows(
        forecast.forecast_week(frame(spark, PLAYS, plays), START)
    )
    assert forecast_rows == [
        (hours(n), 0 if n else 50, pytest.approx(expected)) for n in range(168)
    ]


def test_embeddings_rank_held_out_next_tracks_as_similar(spark, sample_dir):
    train_df, holdout_df = split_at_cutoff(
        *read_tables(spark, sample_dir, PLAYS), DEFAULT_CUTOFF
    )
    tracks, _, vectors = zip(
        *collect_sorted_rows(embeddings.train_embeddings(train_df))
    )
    index = {track: n for n, track in enumerate(tracks)}
    similarity = np.array(vectors) @ np.array(vectors).T
    transitions = collect_sorted_rows(count_transitions(holdout_df))
    index_pairs = [
        (index[a], index[b])
        for a, b, _ in transitions
        if a != b and a in index and b in index
    ]
    assert (
        np.mean([np.mean(similarity[a] < similarity[a, b]) for a, b in index_pairs])
        >= 0.75
    )


def test_embeddings_respect_session_boundaries(spark):
    sessions = [
        ["a1", "a2", "a3", "a1"],
        ["b1", None, "b2", "", "b3", "b1"],
        ["alone"],
        ["a2", "a1", "a3"],
    ]
    plays = [
        (1, at(100 * n + step), track)
        for n, tracks in enumerate(sessions)
        for step, track in enumerate(tracks)
    ]
    embeddings_df = embeddings.train_embeddings(
        frame(spark, PLAYS, [*plays, (1, "never", "undated")])
    )
    norms = {
        track: round(np.linalg.norm(vector), 5)
        for track, _, vector in collect_sorted_rows(embeddings_df)
    }
    assert norms == {
        **dict.fromkeys(["a1", "a2", "a3", "b1", "b2", "b3"], 1),
        "alone": 0,
        "undated": 0,
    }
    assert collect_sorted_rows(
        embeddings.find_nearest_tracks(embeddings_df, "a1", 2), "track_id"
    ) == [("a2",), ("a3",)]


@pytest.mark.parametrize(
    "query",
    [
        recommend.recommend_tracks,
        segments.listener_taste_clusters,
        danceability.predict_danceability,
        embeddings.track_embeddings,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
