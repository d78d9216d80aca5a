"""Test that approximate queries stay within their error bounds relative to exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tests.rows import at, frame, collect_sorted_rows
from tunetrail.jobs.reach import approx_rolling_reach, update_daily_reach
from tunetrail.plans import estimates
from tunetrail.plans.affinity import approx_similar_listeners
from tunetrail.plans.history import with_played_instant
from tunetrail.schemas import PLAYS, SONG_DATA
from tunetrail.sources.warehouse import Warehouse


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source(spark, request) -> Warehouse:
    return Warehouse(spark, request.getfixturevalue(request.param))


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def make_listener_plays(spark, num_listeners: int, track_id_col):
    """Generate one play per listener, for testing cardinalities beyond a sketch's capacity."""
    return spark.range(num_listeners).select(
        col("id").alias("listener_id"),
        lit(at(0)).alias("played_at"),
        track_id_col.cast("string").alias("track_id"),
    )


def test_artist_reach(spark, source):
    artist_by_track = dict(
        collect_sorted_rows(source.read(SONG_DATA), "track_id", "artist_id")
    )
    listeners_by_artist_month = defaultdict(list)
    for listener, _, track, timestamp in collect_sorted_rows(
        with_played_instant(source.read(PLAYS))
    ):
        if artist_by_track.get(track):
            listeners_by_artist_month[
                artist_by_track[track], timestamp.date().replace(day=1)
            ].append(listener)
    expected = [
        (*key, len(listeners), approx_count(len(set(listeners))))
        for key, listeners in sorted(listeners_by_artist_month.items())
    ]
    assert (
        collect_sorted_rows(estimates.approx_artist_reach(spark, source.root))
        == expected
    )


def test_high_cardinality_reach_is_accurate_and_unaffected_by_duplicates(spark):
    plays = make_listener_plays(spark, 100_000, lit("t"))
    songs = frame(spark, SONG_DATA, [{"track_id": "t", "artist_id": "a"}])
    baseline = estimates.estimate_monthly_reach(plays, songs).first()
    with_duplicates = estimates.estimate_monthly_reach(
        plays.union(plays).repartition(5), songs
    ).first()
    assert (
        with_duplicates.approx_listeners
        == baseline.approx_listeners
        == approx_count(100_000)
    )


def test_rolling_reach(spark, source):
    plays_by_date = defaultdict(list)
    for listener, _, track, timestamp in collect_sorted_rows(
        with_played_instant(source.read(PLAYS))
    ):
        plays_by_date[timestamp.date()].append((listener, track))
    expected = []
    for date in sorted(plays_by_date):
        window = [
            play
            for day, plays in plays_by_date.items()
            if 0 <= (date - day).days < 28
            for play in plays
        ]
        listeners, tracks = zip(*window)
        expected.append(
            (
                date,
                len(tracks),
                approx_count(len(set(listeners))),
                approx_count(len(set(tracks) - {None})),
            )
        )
    assert collect_sorted_rows(approx_rolling_reach(spark, source.root)) == expected


def test_daily_sketches_have_bounded_size_and_include_later_loads(spark, store):
    warehouse = store(plays=[(-1, at(0), None), (-1, at(-60), None)])
    update_daily_reach(warehouse)
    warehouse.table(PLAYS).append(
        make_listener_plays(spark, 100_000, floor(col("id") / 2))
    )
    sketches_df = update_daily_reach(warehouse)
    assert (
        max(
            len(sketch)
            for row in collect_sorted_rows(sketches_df, "listeners", "tracks")
            for sketch in row
        )
        < 70_000
    )
    reach = collect_sorted_rows(
        estimates.estimate_trailing_reach(sketches_df).drop("play_date")
    )
    assert reach == [(1, 1, 0), (100_002, approx_count(100_001), approx_count(50_000))]


def assert_heavy_hitters(plays):
    counts = Counter(
        track for (track,) in collect_sorted_rows(plays, "track_id") if track
    )
    total = counts.total()
    heavy_hitters = collect_sorted_rows(estimates.find_heavy_hitter_tracks(plays))
    assert {track for track, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for track, estimate, total_plays in heavy_hitters:
        assert counts[track] >= 0.001 * total
        assert abs(estimate - counts[track]) <= 0.0005 * total
        assert total_plays == total


def test_heavy_hitter_tracks(source):
    assert_heavy_hitters(source.read(PLAYS))


def test_heavy_hitters_when_track_cardinality_exceeds_sketch_capacity(spark):
    track_id_at_threshold = when(col("id") < 4000, floor(col("id") / 400)).otherwise(
        col("id")
    )
    assert_heavy_hitters(make_listener_plays(spark, 200_000, track_id_at_threshold))


def test_similar_listeners(spark, source):
    tracks_by_listener = defaultdict(set)
    for listener, _, track in collect_sorted_rows(
        source.read(PLAYS).filter("track_id <> ''")
    ):
        tracks_by_listener[listener].add(track)
    pairs = combinations(
        [
            (listener, tracks)
            for listener, tracks in tracks_by_listener.items()
            if len(tracks) >= 10
        ],
        2,
    )
    scored_pairs = (
        (
            a,
            b,
            len(tracks_a & tracks_b),
            len(tracks_a & tracks_b) / len(tracks_a | tracks_b),
        )
        for (a, tracks_a), (b, tracks_b) in pairs
    )
    expected = {pair for pair in scored_pairs if pair[3] >= 0.3}

    actual = collect_sorted_rows(approx_similar_listeners(spark, source.root))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
