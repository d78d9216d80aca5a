"""Tests for batch ingestion, using small synthetic polls."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from tests.example import LANDING_ROWS, EXPECTED_ROWS
from tests.rows import at, hours, item, page, make_artist_request, collect_sorted_rows
from tunetrail.jobs.audit import KEY_VIOLATIONS, audit_landing
from tunetrail.plans.polls import explode_page_items
from tunetrail.schemas import RECENT_PLAYS
from tunetrail.sources.landing import LandingZone

OVERLAPPING_BATCH = {
    "recent_plays": [
        page(
            2,
            item("2024-01-08T11:05:00Z", "t1", ["a2"], name="renamed"),
            item("2024-01-08T11:00:00Z", "t9", ["a5"]),
            item("2024-01-08T10:10:00.000Z", "t7", ["a2"]),
            item("2024-01-08T08:00:00Z", "t8", ["a4"]),
            item("2024-01-08T07:00:00Z", "t3", ["a3"]),
            item("soon", "t1"),
        )
    ],
    "artist_catalog": [
        *LANDING_ROWS["artist_catalog"],
        make_artist_request(2, a3=["dub", None, "dub"]),
    ],
}
EXPECTED_AFTER_OVERLAP = EXPECTED_ROWS | {
    "plays": [
        *EXPECTED_ROWS["plays"],
        (1, "2024-01-08T11:00:00Z", "t9"),
        (1, "2024-01-08T11:05:00Z", "t1"),
    ],
    "song_data": [
        *EXPECTED_ROWS["song_data"],
        ("t9", None, "", None, None, 200, "a5", None, None),
    ],
    "artist_data": [*EXPECTED_ROWS["artist_data"], ("a5", "A5", None)],
    "genres": [*EXPECTED_ROWS["genres"], ("a3", "dub"), ("a5", "soul")],
}


def test_json_pages_ignore_unknown_fields_and_read_missing_fields_as_null(
    spark, tmp_path
):
    (tmp_path / "recent_plays.json").write_text(
        '{"poll_id": 1, "polled_at": "2024-01-09T01:00:00", "next": "x",'
        ' "items": [{"track": {"id": "t", "x": 1}}, null]}'
    )
    items_df = explode_page_items(
        LandingZone(spark, str(tmp_path), "json").read(RECENT_PLAYS)
    )
    assert collect_sorted_rows(
        items_df,
        "item_pos",
        "polled_at",
        "played_at",
        "track_id",
        "album_name",
        "duration_sec",
    ) == [
        (0, hours(1), None, "t", None, 0),
        (1, hours(1), None, None, None, 0),
    ]


def test_truncated_json_file_raises(spark, tmp_path):
    # The truncation is synthetic.
    (tmp_path / "recent_plays.json").write_text('{"poll_id": 1, "items": [{"track": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        LandingZone(spark, str(tmp_path), "json").read(RECENT_PLAYS).collect()


def test_audit_records_each_key_violation_with_its_table_and_rule(land, store):
    warehouse = store(song_data=[("t1",)])
    audit_landing(
        land(
            recent_plays=[page(1, item(at(0), "t1", ["a"]), item(None, "t1", ["b"]))]
            * 2
        ),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(KEY_VIOLATIONS)) == [
        ("plays", "null_key", ["1", None], 1),
        ("song_data", "repeated_key", ["t1"], 2),
        ("song_data", "stored_key", ["t1"], 2),
    ]
