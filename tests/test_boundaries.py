"""Boundary tests for the analytics queries, with hand-computed expected rows. ``at(0)`` is Tuesday, 9 January 2024."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.rows import (
    START,
    at,
    hours,
    item,
    page,
    recordings,
    make_artist_request,
    responses,
    collect_sorted_rows,
)
from tunetrail.plans import charts, habits, polls, sessions, worklists

MICROSECOND = 1 / 60_000_000


def make_song(
    track_id: str,
    artist_id: str | None = "a1",
    isrc: str | None = None,
    duration_sec: int = 100,
) -> dict:
    track_fields = {"track_id": track_id, "song_name": track_id.upper()}
    return track_fields | {
        "artist_id": artist_id,
        "isrc": isrc,
        "duration_sec": duration_sec,
    }


def at_minute(minutes: float):
    return START + timedelta(minutes=minutes)


CATALOG = {
    "song_data": [
        make_song("t1", "a1", "I1"),
        make_song("t2", "a2", "I2", 60),
        make_song("t3", "a2", "I3", 0),
        make_song("t4", "", "I1"),
    ],
    "artist_data": [("a1", "A1", None), ("a2", "A2", "ska, ska,")],
    "genres": [("a1", "pop"), ("a1", "Rock"), ("a2", "pop")],
    "audio_features": [
        ("I1", "m1", "danceable", "voice", 1, "male", 0.5, "bright", "tonal"),
        ("I2", "m2", "not_danceable", None, None, "female", 0.25, "Dark", "atonal"),
        ("I3", "m3", "danceable"),
    ],
}


def test_lookback_window_excludes_start_and_includes_end(spark, tables):
    minutes = [0, MICROSECOND, 600, 1440, 1440 + MICROSECOND]
    data_dir = tables(
        recent_plays=[
            page(
                1, *(item(at(minute), "t1") for minute in minutes), item(at(600), "t0")
            ),
            page(24),
        ]
    )
    assert collect_sorted_rows(polls.recent_lookback_plays(spark, data_dir)) == [
        (1, rank, at(minute), track, 1_704_758_400_000)
        for rank, minute, track in [
            (1, 1440, "t1"),
            (2, 600, "t0"),
            (3, 600, "t1"),
            (4, MICROSECOND, "t1"),
        ]
    ]
    assert collect_sorted_rows(
        polls.recent_lookback_plays(spark, data_dir, timedelta(hours=14)), "played_at"
    ) == [(at(1440),)]


def test_high_water_mark_is_latest_timestamp_not_lexicographic_max(spark, tables):
    timestamps = [
        "2024-01-09T10:00:00Z",
        "2024-01-09T11:00:00+01:00",
        "2024-01-09T12:00:00+05:00",
        "never",
    ]
    data_dir = tables(
        plays=[(1, played_at) for played_at in timestamps],
        recent_plays=[page(1, item(at(9999), "t1"), listener=2)],
    )
    assert collect_sorted_rows(polls.high_water_marks(spark, data_dir)) == [
        (1, 4, hours(10), timestamps[1]),
        (2, 0, None, None),
    ]


def test_play_at_high_water_mark_in_different_format_has_zero_lateness(spark, tables):
    reformatted = "2024-01-09T01:00:00Z"
    older = at(59 + MICROSECOND)
    pages = [
        page(3, item(older, "t1")),
        page(
            2,
            *(
                item(played_at, "t1")
                for played_at in (at(61), at(60), reformatted, older)
            ),
        ),
    ]
    assert collect_sorted_rows(
        polls.late_plays(spark, tables(plays=[(1, at(60), "t1")], recent_plays=pages))
    ) == [
        (1, older, "t1", hours(2), 59_999),
        (1, reformatted, "t1", hours(2), 0),
    ]


def test_only_key_conflicts_after_high_water_mark_block_load(spark, tables):
    first_page = page(
        1, item(at(5), "t1"), item(at(5), "t1"), item(at(6), "t1"), item(at(7), "t1")
    )
    data_dir = tables(
        plays=[(1, at(5))],
        recent_plays=[
            first_page,
            first_page,
            page(2, item(at(6), "t2"), item(at(7), "t1")),
        ],
    )
    assert collect_sorted_rows(polls.duplicate_play_keys(spark, data_dir)) == [
        (1, at(5), 1, 2, 1, False),
        (1, at(6), 2, 1, 2, True),
    ]


def test_gap_is_reported_only_for_full_page_without_overlap(spark, tables):
    minutes_by_poll = {1: range(10, 59), 2: range(60, 110), 3: range(109, 159), 4: ()}
    pages = [
        page(poll_id, *(item(at(minute), None) for minute in minutes))
        for poll_id, minutes in minutes_by_poll.items()
    ]
    assert collect_sorted_rows(
        polls.poll_coverage(spark, tables(plays=[(1, at(0))], recent_plays=pages))
    ) == [
        (1, 1, 49, at_minute(0), 49, None),
        (2, 1, 50, at_minute(58), 50, 120),
        (3, 1, 50, at_minute(109), 49, None),
        (4, 1, 0, at_minute(158), 0, None),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session_across_midnight(spark, tables):
    plays = [
        (1, at(-15), "t1"),
        (1, at(15), "t4"),
        (1, at(45), None),
        (1, at(75 + MICROSECOND), "t2"),
        (1, "x", "t1"),
    ]
    assert collect_sorted_rows(
        sessions.listening_sessions(spark, tables(plays=plays, **CATALOG))
    ) == [
        (1, 1, at_minute(-15), at_minute(45), 3, 1, 200),
        (1, 2, at_minute(75 + MICROSECOND), at_minute(75 + MICROSECOND), 1, 1, 60),
    ]


def test_playing_exactly_half_a_track_is_not_a_skip(spark, tables):
    play_events = [
        (0, "t2"),
        (0.5, "t2"),
        (1 - MICROSECOND, "t3"),
        (1, "t1"),
        (900, None),
        (901, "t2"),
    ]
    data_dir = tables(
        plays=[(1, at(minute), track) for minute, track in play_events], **CATALOG
    )
    assert collect_sorted_rows(sessions.track_skip_rates(spark, data_dir)) == [
        ("t1", 1, 0, 0.0),
        ("t2", 2, 1, 0.5),
    ]


def test_transitions_break_ties_by_track_id_and_total_includes_tracks_outside_top_n(
    spark, tables
):
    transitions = [
        ("z", 30),
        ("z", 1),
        ("b", 1),
        ("B", 1),
        ("c", 1),
        ("far", 30 + MICROSECOND),
        (None, 1),
    ]
    plays = [
        (listener, at(minute), track)
        for listener, (next_track, gap) in enumerate(transitions)
        for minute, track in [(0, "a"), (gap, next_track)]
    ]
    assert collect_sorted_rows(
        sessions.next_track_transitions(spark, tables(plays=[*plays, (6, at(2), "y")]))
    ) == [
        ("a", 1, "z", 2, 0.4),
        ("a", 2, "B", 1, 0.2),
        ("a", 3, "b", 1, 0.2),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark, tables):
    timestamps = [
        at(0),
        at(1),
        "2024-01-09T23:30:00-01:00",
        at(3 * 1440),
        at(4 * 1440),
        at(6 * 1440),
    ]
    assert collect_sorted_rows(
        habits.listening_streaks(
            spark, tables(plays=[(1, played_at) for played_at in timestamps])
        )
    ) == [(1, 5, 3, 2, date(2024, 1, 9), date(2024, 1, 15))]


def test_daylight_saving_skips_one_local_hour_and_repeats_another(spark, tables):
    timestamps = [
        "2024-03-31T00:59:59Z",
        "2024-03-31T01:00:00Z",
        "2024-10-27T00:30:00Z",
        "2024-10-27T01:30:00Z",
    ]
    data_dir = tables(
        plays=[(1, played_at, "t2") for played_at in timestamps], **CATALOG
    )
    cells = collect_sorted_rows(habits.local_time_heatmap(spark, data_dir))
    assert len(cells) == 168
    assert [cell for cell in cells if cell[2]] == [
        (0, 1, 1, 1, 60),
        (0, 2, 2, 1, 120),
        (0, 3, 1, 1, 60),
    ]
    utc_df = habits.local_time_heatmap(spark, data_dir, zone="UTC").filter(
        "play_count > 0"
    )
    assert collect_sorted_rows(utc_df, "local_hour", "play_count") == [(0, 2), (1, 2)]


def test_rolling_mood_window_spans_seven_calendar_days_including_inactive_days(
    spark, tables
):
    play_events = [
        (0, "t1"),
        (1, "t1"),
        (2, "t1"),
        (6 * 1440, "t2"),
        (7 * 1440, "t2"),
        (8 * 1440, "t3"),
    ]
    data_dir = tables(
        plays=[(1, at(minute), track) for minute, track in play_events], **CATALOG
    )
    assert collect_sorted_rows(habits.rolling_listener_mood(spark, data_dir)) == [
        (1, date(2024, 1, 9), 3, 3, 1.0, 1.0),
        (1, date(2024, 1, 15), 1, 4, 0.75, 0.875),
        (1, date(2024, 1, 16), 1, 2, 0.0, 0.5),
    ]


def test_rollup_distinct_counts_are_not_additive(spark, tables):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    plays = [
        (1, at(0), "t1"),
        (1, "2024-01-31T23:30:00-01:00", "t1"),
        (2, at(0), "t1"),
        (2, at(1), None),
    ]
    assert collect_sorted_rows(
        habits.listening_time_rollup(spark, tables(plays=plays, **CATALOG))
    ) == [
        ("listener", 1, None, 2, 200, 1, 1, 2),
        ("listener", 2, None, 2, 100, 1, 1, 1),
        ("listener_month", 1, january, 1, 100, 1, 1, 1),
        ("listener_month", 1, february, 1, 100, 1, 1, 1),
        ("listener_month", 2, january, 2, 100, 1, 1, 1),
        ("month", None, january, 3, 200, 1, 1, 1),
        ("month", None, february, 1, 100, 1, 1, 1),
        ("total", None, None, 4, 300, 1, 1, 2),
    ]


def test_tracks_played_before_an_inactive_week_are_not_counted_as_new(spark, tables):
    play_events = [
        (0, "t2"),
        (14 * 1440, "t2"),
        (14 * 1440 + 1, "t3"),
        (14 * 1440 + 2, "t4"),
        (14 * 1440 + 3, ""),
    ]
    data_dir = tables(
        plays=[
            *((1, at(minute), track) for minute, track in play_events),
            (2, at(-1441), "t2"),
        ],
        **CATALOG,
    )
    assert collect_sorted_rows(habits.weekly_discovery(spark, data_dir)) == [
        (1, date(2024, 1, 8), 1, 1, 1, 1, 1),
        (1, date(2024, 1, 22), 3, 3, 2, 0, 3),
        (2, date(2024, 1, 1), 1, 1, 1, 1, 1),
    ]


def test_chart_groups_reissues_by_isrc_and_has_null_previous_rank_after_missing_week(
    spark, tables
):
    play_events = [(0, "t2"), (0, "t2"), (0, "t4"), (0, "t1"), (1, "t2"), (3, "t2")]
    data_dir = tables(
        plays=[
            (listener, at(week * 7 * 1440), track)
            for listener, (week, track) in enumerate(play_events)
        ],
        **CATALOG,
    )
    assert collect_sorted_rows(charts.weekly_recording_chart(spark, data_dir)) == [
        (date(2024, 1, 8), 1, "I1", "T1", 2, 2, 2, None),
        (date(2024, 1, 8), 2, "I2", "T2", 2, 2, 1, None),
        (date(2024, 1, 15), 1, "I2", "T2", 1, 1, 1, 2),
        (date(2024, 1, 29), 1, "I2", "T2", 1, 1, 1, None),
    ]


def test_genre_share_splits_plays_across_genres_and_has_null_previous_share_after_missing_month(
    spark, tables
):
    play_events = [(-20, "t1"), (-19, "t2"), (0, "t2"), (60, "t2")]
    data_dir = tables(
        plays=[(1, at(day * 1440), track) for day, track in play_events], **CATALOG
    )
    assert collect_sorted_rows(charts.monthly_genre_share(spark, data_dir)) == [
        (date(2023, 12, 1), "Rock", 1, 0.25, None),
        (date(2023, 12, 1), "pop", 2, 0.75, None),
        (date(2024, 1, 1), "pop", 1, 1.0, 0.75),
        (date(2024, 3, 1), "pop", 1, 1.0, None),
    ]


def test_genre_sound_profile_is_weighted_by_play_count(spark, tables):
    data_dir = tables(
        plays=[
            (listener, "unread", track)
            for listener, track in enumerate(["t1", "t1", "t1", "t2", "t3"])
        ],
        **CATALOG,
    )
    assert collect_sorted_rows(charts.genre_sound_profile(spark, data_dir)) == [
        ("Rock", 3, 1, 1.0, 1.0, 0.0, 1.0, 0.5),
        ("pop", 4, 2, 0.75, 0.875, 0.125, 0.75, pytest.approx(0.3125)),
    ]


def test_worklist_contains_keys_without_a_conclusive_response(spark, tables):
    data_dir = tables(
        plays=[(listener, "unread", track) for listener, track in enumerate("ABCCD")],
        song_data=[make_song(isrc, isrc=isrc) for isrc in "ABCDE"],
        recording_responses=responses(
            ("B", 429, ""),
            ("B", 200, "{"),
            ("C", 200, recordings("m1")),
            ("D", 404, ""),
        ),
        feature_responses=responses(("m1", 429, None)),
    )
    assert collect_sorted_rows(worklists.lookup_worklist(spark, data_dir)) == [
        ("feature", "m1", 1, 2),
        ("recording", "A", 0, 1),
        ("recording", "B", 2, 1),
        ("recording", "E", 0, 0),
    ]


def test_artist_with_null_genres_counts_as_catalogued(spark, tables):
    pages = [
        page(1, item("noon", "t9", ["a2"]), item(at(0), "t1", ["a1", "guest"])),
        page(
            2,
            item(at(1), "t2", ["a2"]),
            item(at(2), "t2", ["a2"]),
            item(at(3), "t3", []),
        ),
    ]
    data_dir = tables(
        recent_plays=pages, artist_catalog=[make_artist_request(1, a1=None)]
    )
    assert collect_sorted_rows(worklists.uncatalogued_artists(spark, data_dir)) == [
        ("a2", 1, hours(2))
    ]
