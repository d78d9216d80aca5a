"""Tests for loading bare pages, whose poll metadata comes from an envelope or the file path."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from tests.rows import at, frame, hours, item, page, collect_sorted_rows
from tunetrail.schemas import RECENT_PLAYS
from tunetrail.streaming.feed import read_feed, start_feed

PAGES = [
    page(1, item(at(20), "t2"), item(at(10), "t1"), None, item("noon", "t1")),
    page(2, item(at(30), "t3"), item(at(20), "t2"))
    | {"polled_at": hours(2) + timedelta(microseconds=7)},
    page(3, item(at(5), "t1"), item(at(5), "t2"), listener=-2),
    page(4),
    page(5) | {"items": None},
]


def save(folder: Path, pages: list[dict]) -> str:
    for record in pages:
        path = (
            folder
            / str(record["listener_id"])
            / f"{record['poll_id']}_{record['polled_at'].timestamp():.6f}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"limit": 50, "items": record["items"]}, indent=2))
    return str(folder)


def test_json_bodies_in_envelopes_are_parsed_into_full_pages(spark, land, tmp_path):
    envelope_rows = [
        record | {"body": json.dumps({"items": record["items"], "next": None})}
        for record in PAGES
    ]
    envelopes_df = frame(
        spark,
        "poll_id long, listener_id long, polled_at timestamp, body string",
        envelope_rows,
    )
    envelopes_df.write.parquet(f"{tmp_path}/pages")
    result = replace(land(), bare_pages=f"{tmp_path}/pages").read(RECENT_PLAYS)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        frame(spark, RECENT_PLAYS, PAGES)
    )


def test_stream_ingests_bare_pages(land, store, tmp_path):
    landing = replace(
        land(), format="json", bare_pages=save(tmp_path / "pages", PAGES[:2])
    )
    warehouse = store()
    start_feed(landing, warehouse).awaitTermination()
    assert collect_sorted_rows(read_feed(warehouse), "listener_id", "track_id") == [
        (1, "t1"),
        (1, "t2"),
        (1, "t3"),
    ]


def test_file_name_without_poll_metadata_fails_the_job(land, tmp_path):
    landing = replace(land(), format="json", bare_pages=save(tmp_path / "pages", PAGES))
    (tmp_path / "pages" / "latest.json").write_text('{"items": []}')
    with pytest.raises(Exception, match="latest.json is not named"):
        landing.read(RECENT_PLAYS).collect()
