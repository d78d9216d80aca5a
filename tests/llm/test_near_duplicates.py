"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_words,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm import near_duplicates
from tunetrail.llm.corpus import MAX_BROADCAST_ROWS_KEY
from tunetrail.llm.lsh_forest import (
    LEAF_SIZE,
    TREES,
    compute_forest_keys,
    build_forest,
    neighbour_pairs,
)
from tunetrail.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tunetrail.llm.prefix_filter import (
    filter_viable_prefixes,
    generate_candidate_pairs,
    compute_prefixes,
)
from tunetrail.llm.shingles import compute_shingle_sets


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if component_ids[a] != component_ids[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component == max_id else component
                for component in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(component_ids)
    ]


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def generate_similar_texts(rng: Random) -> list[str]:
    """Generate edited copies and texts sharing a long passage, both above and below the similarity threshold."""
    texts = [
        apply_random_edits(make_numbered_words(0, 150, "c"), rng, rng.randint(1, 6))
        for _ in range(150)
    ]
    return texts + [
        f"{make_numbered_words(0, 104, 'p')} {make_numbered_words(0, rng.randint(9, 40), f'{n}_')}"
        for n in range(150)
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FEW_PAIRS", 100)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(LONG_TEXT, rng, 900),
    ]
    texts += ["ONE", "one two", "É", "é", "a b c d e", "A  b\nc d e"]
    texts += [make_numbered_words(0, end, "t") for end in (34, 44, 58)]
    texts += [
        make_numbered_words(start, start + 100, "chain") for start in range(0, 400, 10)
    ] + generate_similar_texts(rng)
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "size", "kept", "component_id"
    )
    assert collect_sorted_rows(group_near_duplicates(docs)) == brute_force_groups(texts)


def test_exact_search_recovers_edges_in_large_clusters_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure(
        {MAX_BROADCAST_ROWS_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    monkeypatch.setattr(
        near_duplicates,
        "neighbour_pairs",
        lambda forest: neighbour_pairs(forest).limit(0),
    )
    texts = generate_similar_texts(Random(1))
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, texts))
    ) == brute_force_groups(texts)


def test_lsh_forest_pairs_are_exhaustive_for_small_clusters_and_bounded_for_large_ones(
    spark,
):
    rng = Random(2)
    texts = [
        apply_random_edits(make_numbered_words(0, 300, "few"), rng, 1)
        for _ in range(LEAF_SIZE)
    ]
    texts += [
        apply_random_edits(make_numbered_words(0, 300), rng, 1) for _ in range(5000)
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    keys = pa.table(
        {
            "id": range(len(shingle_sets)),
            "size": list(map(len, shingle_sets)),
            **compute_forest_keys(shingle_sets),
        }
    )
    pairs = neighbour_pairs(build_forest(spark.createDataFrame(keys))).toArrow()
    candidates = set(zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()))
    assert {pair for pair in candidates if pair[0] < LEAF_SIZE} == set(
        combinations(range(LEAF_SIZE), 2)
    )
    assert 5000 < len(candidates) < 5000 * TREES * 3


def test_prefix_filter_finds_all_cross_component_edges(spark):
    rng = Random(3)
    rows = [(n, n % 7, rng.sample(range(14), rng.randint(1, 12))) for n in range(150)]
    shingles_df = frame(spark, "id long, component long, shingles array<long>", rows)
    prefixes_df = filter_viable_prefixes(compute_prefixes(shingles_df, 75))
    candidates = set(
        collect_sorted_rows(
            generate_candidate_pairs(prefixes_df, prefixes_df), "a", "b"
        )
    )
    cross_pairs = {
        (a[0], b[0]): is_near_duplicate(set(a[2]), set(b[2]))
        for a, b in combinations(rows, 2)
        if a[1] != b[1]
    }
    assert (
        {pair for pair, is_match in cross_pairs.items() if is_match}
        <= candidates
        <= cross_pairs.keys()
    )
    assert len(candidates) < len(cross_pairs) / 3


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_numbered_words(0, 50)
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text), (None, text)]
    rows += [(8, "a"), (8, "b"), (9, "b"), (2, None)]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "kept", "count", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        (2, None),
        (5, text),
        (8, "b"),
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
