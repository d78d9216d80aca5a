"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    physical_plan,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm.queries import shard_placements
from tunetrail.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(50), 5003)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert build_lookup_table([*reversed(range(50)), 7], 5003) == lookup_table


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {20})
    assert sum(old not in (new, 20) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "size"), [(3, 100), (0, 101), (102, 101), (1, 1)])
def test_rejects_invalid_shard_count_or_table_size(shards: int, size: int):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_edge_case_rows_are_written_to_the_shard_for_their_slot(spark, tmp_path):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a"), (None, "b")],
    )
    assigned_df = assign_shards(
        with_conflicting_columns(docs, "slot", "shard"), range(4), size=101
    )
    written_df = write_shards(assigned_df, f"{tmp_path}/shards")
    lookup_table = build_lookup_table(range(4), 101)
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs
    )
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_sorted_rows(written_df, "slot", "shard")
    )
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert write_shards(assigned_df.limit(0), f"{tmp_path}/none").isEmpty()


def test_shard_assignment_uses_broadcast_join_without_python_udf_or_shuffle(spark):
    plan = physical_plan(assign_shards(spark.range(10), range(4), key="id"))
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|partitioning", plan
    )


def test_documents_are_evenly_distributed_across_shards(spark, large_dir):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            shard_placements(spark, large_dir, shards=8).groupBy("shard").count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
