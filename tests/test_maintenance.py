"""Tests for the maintenance jobs: resulting table contents and idempotency."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from tests.rows import at, frame, item, page, responses, collect_sorted_rows
from tunetrail.jobs.dated_plays import UNDATED_PLAYS, PartitionedPlays
from tunetrail.plans.worklists import lookup_worklist
from tunetrail.schemas import PLAYS, RECENT_PLAYS
from tunetrail.sources.landing import LandingZone


def test_merge_by_date_inserts_late_plays_without_touching_other_partitions(
    spark, store
):
    table = PartitionedPlays(
        store(
            plays=[
                (1, "2023-12-01T00:00:00Z", "t0"),
                (1, at(60), "kept"),
                (1, "never", "t0"),
            ]
        )
    )
    table.catch_up()
    table.catch_up()
    # Deliberately corrupt a file to verify that later writes do not read this partition.
    [old_file] = Path(table.path, "play_date=2023-12-01").glob("*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(bytes(len(original_bytes)))

    late_played_at = "2024-01-09T01:00:00+02:00"
    pages_df = frame(
        spark,
        RECENT_PLAYS,
        [
            page(
                1,
                item(at(60), "ignored"),
                item(late_played_at, "t2"),
                item(late_played_at, "t1"),
            )
        ],
    )
    assert [table.merge(pages_df).count() for _ in range(2)] == [1, 0]
    table.warehouse.table(PLAYS).append(
        frame(
            spark, PLAYS, [(1, late_played_at, "merged before"), (1, at(90), "loaded")]
        )
    )
    table.catch_up()

    old_file.write_bytes(original_bytes)
    table.warehouse.table(PLAYS).replace(table.warehouse.read(PLAYS))
    table.catch_up()
    assert collect_sorted_rows(table.read(), "play_date", "track_id") == [
        (date(2023, 12, 1), "t0"),
        (date(2024, 1, 8), "t1"),
        (date(2024, 1, 9), "kept"),
        (date(2024, 1, 9), "loaded"),
    ]
    assert collect_sorted_rows(table.warehouse.read(UNDATED_PLAYS)) == [
        (1, "never", "t0")
    ]
