"""Tests for the distributed operators, checked against reference results computed in Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from tests.rows import frame, hours, collect_sorted_rows
from tunetrail.operators import (
    constraints,
    cooccurrence,
    graphs,
    joins,
    nearest,
    ranking,
    sequences,
    similarity,
)
from tunetrail.operators.overlaps import find_top_overlaps


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [(), ("hot", "unmatched", "absent")])
def test_lookup_matches_plain_join(spark, configure, how, hot):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = frame(
        spark,
        "key string, n int",
        list(product(["hot", "", "unmatched", None], range(40))) * 2,
    )
    right_df = frame(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("", "c"), (None, "d")],
    )
    assert collect_sorted_rows(
        joins.lookup(left_df, right_df, "key", how, hot)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup(frame(spark, "key int"), frame(spark, "key long"), "key")


def test_find_hot_keys_detects_skewed_keys(spark):
    key = when(col("id") < 30_000, -1).when(col("id") < 35_000, -2).otherwise(col("id"))
    assert joins.find_hot_keys(spark.range(90_000).select(key.alias("key")), "key") == [
        -1,
        -2,
    ]
    assert joins.find_hot_keys(spark.range(0), "id") == []


def test_row_numbers_are_global_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_row_number(
        spark.range(1000).repartition(5), [desc("id")], "place"
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


@pytest.fixture(scope="module")
def events():
    """Return sorted events for three owners, covering dense hours, single-event hours and tied timestamps."""
    rng = random.Random(1)
    offsets = [
        rng.choice([rng.randint(-8, 8) / 4, rng.randint(-300, 300)]) for _ in range(300)
    ]
    return sorted(
        (rng.randrange(3), hours(offset), n, rng.choice([None, n]))
        for n, offset in enumerate(offsets)
    )


EVENT_SCHEMA = "owner int, time timestamp, serial int, value int"


@pytest.mark.parametrize("depth", [1, 3])
def test_next_events_cross_time_bucket_boundaries(spark, events, depth):
    result_df = sequences.with_next_events(
        frame(spark, EVENT_SCHEMA, events),
        "owner",
        ["time", "serial"],
        ["serial"],
        depth,
    )
    expected = []
    for position, (owner, _, serial, _) in enumerate(events):
        next_serials = [
            event[2] for event in events[position + 1 :] if event[0] == owner
        ] + [None] * depth
        expected.append((serial, *next_serials[:depth]))
    assert collect_sorted_rows(
        result_df, "serial", *(f"next_{n + 1}.serial" for n in range(depth))
    ) == sorted(expected)


def test_preceding_max_crosses_time_bucket_boundaries(spark, events):
    result_df = sequences.with_preceding_max(
        frame(spark, EVENT_SCHEMA, events), "owner", ["time", "serial"], "value", "peak"
    )
    expected = [
        (
            serial,
            max(
                (e[3] for e in events[:position] if e[0] == owner and e[3] is not None),
                default=None,
            ),
        )
        for position, (owner, _, serial, _) in enumerate(events)
    ]
    assert collect_sorted_rows(result_df, "serial", "peak") == sorted(expected)


def test_sessionization_merges_intervals_that_are_nested_or_exactly_the_gap_apart(
    spark,
):
    intervals = [(0, 5), (1, 2), (4, 4), (5.5, 6), (6.5 + 1e-6, 7)]
    df = frame(
        spark,
        "owner int, started_at timestamp, ended_at timestamp",
        [(1, *map(hours, bounds)) for bounds in intervals],
    )
    sessions_df = sequences.assign_session_numbers(df, "owner", timedelta(minutes=30))
    assert [
        session_no
        for _, session_no in collect_sorted_rows(
            sessions_df, "started_at", "session_no"
        )
    ] == [1, 1, 1, 1, 2]


def test_key_stats_distinguish_null_duplicate_and_existing_keys(spark):
    candidates_df = frame(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (1, ""), (2, None), (2, None), (3, "null")],
    )
    existing_df = frame(spark, "a int, b string", [(1, ""), (1, ""), (2, "null")])
    stats_df = constraints.compute_key_stats(
        [constraints.KeyCheck("pairs", ["a", "b"], candidates_df, existing_df)]
    )
    assert collect_sorted_rows(stats_df.agg(*constraints.violation_aggregates())) == [
        (6, 2, 1, 1)
    ]


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = {
        **dict.fromkeys(range(1001, 1200), 1000),
        **dict.fromkeys([*range(101, 200), 500], 100),
        2: 1,
        3: 1,
    }
    assert collect_sorted_rows(
        graphs.find_connected_components(frame(spark, "a int, b int", edges))
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    "extra", [[], [(0, 3, 2), (1, 4, 1), (5, 0, 1)]], ids=["cycle", "dead ends"]
)
def test_page_rank_matches_power_iteration(spark, extra):
    edges = [(0, 1, 3), (1, 2, 1), (2, 0, 1), (0, 2, 1), *extra]
    num_nodes = max(max(edge[:2]) for edge in edges) + 1
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    edges_df = frame(
        spark,
        "source string, target string, weight long",
        [(f"n{s}", f"n{t}", w) for s, t, w in edges],
    )
    _, in_weights, ranks = zip(
        *collect_sorted_rows(graphs.page_rank(edges_df, steps=7))
    )
    assert list(in_weights) == list(weights.sum(axis=0))
    assert list(ranks) == pytest.approx(expected, rel=1e-12)


def test_labels_propagate_one_hop_per_iteration_with_one_vote_per_neighbor(spark):
    groups = ["axb", "ax", "axc", "xy", "yz", "pq"]
    members_df = frame(
        spark,
        "group string, node string",
        [(group, node) for group in groups for node in group],
    )
    seeds_df = frame(
        spark,
        "node string, label string",
        [("a", "alto"), ("b", "rock"), ("c", "rock"), ("c", "ska")],
    )
    assert collect_sorted_rows(
        graphs.propagate_labels(members_df, seeds_df), "node", "label", "wave", "votes"
    ) == [
        ("p", None, None, None),
        ("q", None, None, None),
        ("x", "rock", 1, 2),
        ("y", "rock", 2, 1),
        ("z", "rock", 3, 1),
    ]


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, a few that span several tiles, and two that contain every item."""
    rng = random.Random(3)
    return [
        sorted(rng.sample(range(24), size))
        for size in [24, 24, 15, 12, 12, 9, 6, *[1, 2, 3, 4, 5] * 8]
    ]


def make_membership_df(spark, groups):
    return frame(
        spark,
        "basket int, thing int",
        [(n, item) for n, group in enumerate(groups) for item in group],
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_pair_counts_are_exact_across_tiles_and_skipped_groups(
    spark, baskets, min_shared
):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = cooccurrence.count_frequent_pairs(
        make_membership_df(spark, baskets), ["basket"], "thing", min_shared, tile_size=5
    )
    actual = collect_sorted_rows(
        pairs_df.select(least("a", "b"), greatest("a", "b"), "shared")
    )
    assert actual == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )


@pytest.mark.parametrize("min_shared", [2, 4])
def test_frequent_itemsets_are_exact_across_tiles_and_skipped_groups(
    spark, baskets, min_shared
):
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    itemsets_df = cooccurrence.find_frequent_itemsets(
        make_membership_df(spark, baskets), ["basket"], "thing", min_shared, tile_size=5
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), count) for items, count in counts.items() if count >= min_shared
    )


def test_pair_counts_avoid_self_joining_an_oversized_group(spark):
    """Self-joining the 200,000 items in the oversized group would produce 20 billion pairs."""
    items_df = spark.range(200_000).select(col("id").alias("thing"))
    members_df = items_df.select(
        explode(array(lit(-1), floor(col("thing") / 2))).alias("basket"), "thing"
    )
    pairs_df = cooccurrence.count_frequent_pairs(
        members_df, ["basket"], "thing", min_shared=2
    )
    assert collect_sorted_rows(pairs_df.groupBy("shared").count()) == [(2, 100_000)]


def brute_force_neighbors(sets: dict[int, set[int]], k: int) -> list[tuple]:
    expected = []
    for a, set_a in sets.items():
        scored = [
            (b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
            for b, set_b in sets.items()
            if b != a
        ]
        top_k = sorted(
            (pair for pair in scored if pair[1] >= 2),
            key=lambda pair: (-pair[2], pair[0]),
        )[:k]
        expected += [(a, *pair, rank) for rank, pair in enumerate(top_k, start=1)]
    return sorted(expected)


def spark_neighbors(spark, sets: dict[int, set[int]], k: int) -> list[tuple]:
    members_df = frame(
        spark,
        "thing int, basket long",
        [(item, n) for item in sets for n in sets[item]],
    )
    return collect_sorted_rows(
        nearest.find_nearest_sets(members_df, "thing", "basket", k, min_shared=2)
    )


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_sets_match_brute_force(spark, baskets, size):
    groups = baskets + baskets[10:40]
    sets = {
        item: {n for n, group in enumerate(groups) if item in group}
        for item in range(24)
    }
    sets |= {item: {0, 1} for item in range(24, 34)} | {34: {0}, 35: {0, 1, 99}}
    rng = random.Random(size)
    sets |= {
        item: set(rng.sample(range(12), rng.randint(1, 7))) for item in range(36, 300)
    }
    assert spark_neighbors(spark, sets, size) == brute_force_neighbors(sets, size)


@pytest.mark.parametrize("seed", range(12))
def test_top_overlaps_are_exact_when_long_posting_lists_are_truncated(seed):
    rng, k = random.Random(seed), 1 + 4 * (seed % 3)
    sets = {
        set_id: {-n for n in range(1, 3 + seed % 4) if rng.random() < 0.9}
        | set(rng.sample(range(200), set_id % 5))
        for set_id in range(1, 700)
    }
    rows = [
        (set_id, len(elements), sorted(elements)[chunk::2])
        for chunk in range(2)
        for set_id, elements in sets.items()
        if elements
    ]
    block = pa.table(list(zip(*rows)), names=["number", "size", "elements"])
    actual = [
        (a, b, n, n / union)
        for a, b, n, union in zip(
            *find_top_overlaps(block, block, k, 2).to_pydict().values()
        )
    ]
    expected = brute_force_neighbors(
        {set_id: elements for set_id, elements in sets.items() if elements}, k
    )
    assert sorted(actual) == [row[:4] for row in expected]


def test_sets_chunked_across_rows_are_compared_in_full(spark):
    sets = {1: set(range(9000)), 2: set(range(3000, 13_000)), 3: {0, 1, 12_999}}
    assert spark_neighbors(spark, sets, 2) == brute_force_neighbors(sets, 2)


def test_frequent_elements_do_not_cause_candidate_pair_explosion(spark, monkeypatch):
    """Sets form clusters of six with cluster-specific elements; each set also has half of the 100 frequent elements."""
    rng = random.Random(0)
    original_meetings = nearest.meetings
    pair_counts = []
    sets = {}
    for cluster_id in range(120):
        frequent_elements = rng.sample(range(100), 54)
        cluster_elements = {100 + 30 * cluster_id + n for n in range(30)}
        sets |= {
            6 * cluster_id
            + n: cluster_elements.union(rng.sample(frequent_elements, 50))
            for n in range(6)
        }

    def record_pair_count(*args):
        pair_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(nearest, "meetings", record_pair_count)
    assert spark_neighbors(spark, sets, 3) == brute_force_neighbors(sets, 3)
    naive_pair_count = sum(
        sum(element in elements for elements in sets.values()) ** 2
        for element in range(100)
    )
    assert sum(pair_counts) < naive_pair_count / 25


def test_nearest_sets_avoid_self_joining_on_elements_common_to_all_sets(spark):
    """All five billion pairs of these sets meet the min_shared threshold."""
    elements = explode(array(lit(-1), lit(-2), lit(-3), floor(col("id") / 2)))
    members_df = spark.range(100_000).select("id", elements.alias("element"))
    neighbors_df = nearest.find_nearest_sets(
        members_df, "id", "element", size=2, min_shared=2
    )
    summary_df = neighbors_df.groupBy("rank", "shared", "similarity").agg(
        F.count("*"), F.max("b")
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 4, 1.0, 100_000, 99_999),
        (2, 3, 0.6, 100_000, 2),
    ]


def test_similar_sets_have_high_recall_near_the_threshold(spark):
    """Ten-element sets sharing five elements are just above the Jaccard threshold; those sharing four must not match."""
    sets = {}
    for n in range(400):
        overlap = 5 if n < 300 else 4
        sets[2 * n] = range(20 * n, 20 * n + 10)
        sets[2 * n + 1] = range(20 * n + 10 - overlap, 20 * n + 20 - overlap)
    members_df = frame(
        spark,
        "owner int, element int",
        [(set_id, e) for set_id in sets for e in sets[set_id]],
    )
    actual = collect_sorted_rows(
        similarity.find_similar_sets(
            members_df, "owner", "element", threshold=0.3, min_size=10
        )
    )
    assert set(actual) <= {(2 * n, 2 * n + 1, 5, 5 / 15) for n in range(300)}
    assert len(set(actual)) == len(actual) >= 285
