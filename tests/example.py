"""A synthetic initial batch of nine items and the hand-computed warehouse tables expected after loading it."""

from __future__ import annotations

from datetime import datetime

from tests.rows import (
    make_highlevel_body,
    item,
    page,
    recordings,
    make_artist_request,
    responses,
    collect_sorted_rows,
)
from tunetrail.schemas import STORED_TABLES
from tunetrail.sources.warehouse import Warehouse

RUN_AT = datetime(2024, 1, 10, 6, 30)

LANDING_ROWS = {
    "recent_plays": [
        page(
            1,
            item(
                "2024-01-07T22:10:00.000Z",
                "t1",
                ["a1", "a2", "a3"],
                duration_ms=180_500,
                isrc="I1",
            ),
            item(
                "2024-01-07T22:20:00.000Z", "t2", ["a2"], duration_ms=181_500, isrc="I2"
            ),
            item(
                "2024-01-07T22:30:00Z",
                "t1",
                ["a1", "a2", "a3"],
                duration_ms=180_500,
                isrc="I1",
            ),
            item("2024-01-08T09:00:00.000Z", "t3", ["a3"], duration_ms=None, isrc="I3"),
            item("2024-01-08T09:05:00.000Z", "t4", ["a1"]),
            item("2024-01-08T09:10:00.000Z", None, ["a1"]),
            item(
                "2024-01-08T10:00:00.000Z", "t5", ["a2"], duration_ms=200_499, isrc="I5"
            ),
            item(
                "2024-01-08T10:05:00.000Z", "t6", ["a2"], duration_ms=200_501, isrc="I6"
            ),
            item("2024-01-08T10:10:00.000Z", "t7", ["a2"], duration_ms=1000, isrc="I7"),
        )
    ],
    "artist_catalog": [
        make_artist_request(
            1, a1=["rock", "indie"], a2=["rock"], a3=[], a4=["folk"], a5=["soul"]
        )
    ],
    "recording_responses": responses(
        ("I1", 200, recordings("m1", "x1")),
        ("I2", 200, recordings("m2")),
        ("I3", 200, recordings("m3")),
        ("I5", 200, recordings()),
        ("I6", 200, recordings("m6")),
        ("I7", 200, recordings("m7")),
    ),
    "feature_responses": responses(
        (
            "m1",
            200,
            make_highlevel_body(
                danceability=("danceable", 1),
                timbre=("bright", 1),
                gender=("male", 0.75),
            ),
        ),
        (
            "m2",
            200,
            make_highlevel_body(
                danceability=("not_danceable", 1),
                timbre=("bright", 1),
                gender=("female", 0.875),
            ),
        ),
        (
            "m3",
            200,
            make_highlevel_body(
                danceability=("unknown", 1),
                timbre=("dark", 1),
                gender=("female", 0.625),
            ),
        ),
        ("m6", 404, None),
        ("m7", 500, None),
    ),
}

EXPECTED_ROWS = {
    "plays": [
        (1, "2024-01-07T22:10:00.000Z", "t1"),
        (1, "2024-01-07T22:20:00.000Z", "t2"),
        (1, "2024-01-07T22:30:00Z", "t1"),
        (1, "2024-01-08T09:00:00.000Z", "t3"),
        (1, "2024-01-08T09:05:00.000Z", "t4"),
        (1, "2024-01-08T10:00:00.000Z", "t5"),
        (1, "2024-01-08T10:05:00.000Z", "t6"),
        (1, "2024-01-08T10:10:00.000Z", "t7"),
    ],
    "song_data": [
        ("t1", None, "A2, A3", None, None, 180, "a1", None, "I1"),
        ("t2", None, "", None, None, 182, "a2", None, "I2"),
        ("t3", None, "", None, None, 0, "a3", None, "I3"),
        ("t4", None, "", None, None, 200, "a1", None, None),
        ("t5", None, "", None, None, 200, "a2", None, "I5"),
        ("t6", None, "", None, None, 201, "a2", None, "I6"),
        ("t7", None, "", None, None, 1, "a2", None, "I7"),
    ],
    "artist_data": [("a1", "A1", None), ("a2", "A2", None), ("a3", "A3", None)],
    "genres": [("a1", "indie"), ("a1", "rock"), ("a2", "rock")],
    "audio_features": [
        ("I1", "m1", "danceable", None, None, "male", 0.75, "bright", None),
        ("I2", "m2", "not_danceable", None, None, "female", 0.875, "bright", None),
        ("I3", "m3", "unknown", None, None, "female", 0.625, "dark", None),
        ("I7", "m7", None, None, None, None, None, None, None),
    ],
    "failed_isrcs": [("I5", RUN_AT)],
    "invalid_mbids": [("m6", "I6", RUN_AT)],
}


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the sorted rows of every warehouse table, in the same format as ``EXPECTED_ROWS``."""
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec)) for spec in STORED_TABLES
    }
