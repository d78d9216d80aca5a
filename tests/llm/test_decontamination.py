"""Tests for the FM-index and benchmark contamination search, checked against brute-force implementations."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_words,
    physical_plan,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm.decontamination import find_contamination
from tunetrail.llm.fm_index import FMIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(max_examples=200)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 2**24]), max_size=70))
def test_suffix_array_matches_naive_sort(symbols: list[int]):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text: list[int], pattern: list[int]):
    index = FMIndex(np.array(text, int))
    [first], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def brute_force_contamination(
    text: str | None, items: list[tuple[int | None, str | None]], width: int
) -> tuple:
    def split_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(width, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}], ids=["whole", "in pieces"]
)
def test_contamination_matches_brute_force_regardless_of_shard_and_block_size(
    spark, sizes: dict[str, int]
):
    rng = Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" -\n")
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(12)]
    items += [
        (3, "b b b"),
        (None, "one"),
        (20, None),
        (21, " ... "),
        (22, LONG_TEXT[-80:]),
        (23, "same " * 5),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(60)) for _ in range(80))]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "n_hit", "item_id", "clean_text"
    )
    result_df = find_contamination(
        docs, frame(spark, BENCHMARK_SCHEMA, items + items[:2]), width=4, **sizes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_overlapping_matches_are_removed_as_one_span_and_never_cross_documents(spark):
    passage = make_numbered_words(3, 16).upper().replace(" ", ", ", 2)
    texts = [
        f"é\U0001f3b5 <{passage}> end",
        make_numbered_words(0, 9),
        make_numbered_words(9, 18),
        None,
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, [*enumerate(texts), (0, texts[0])]).coalesce(1)
    result_df = find_contamination(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, make_numbered_words(0, 20))])
    )
    span = {"first_word": 1, "end_word": 14, "start": 4, "end": 4 + len(passage)}
    assert collect_sorted_rows(result_df, "doc_id", "clean_text", "spans") == [
        *[(0, "é\U0001f3b5 <> end", [span])] * 2,
        *((doc_id, texts[doc_id], []) for doc_id in (1, 2, 3)),
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_handles_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(
            documents(spark, ["a b", ""]), frame(spark, BENCHMARK_SCHEMA)
        ),
        "n_hit",
    ) == [(0,), (0,)]
    assert find_contamination(
        documents(spark, []), frame(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
