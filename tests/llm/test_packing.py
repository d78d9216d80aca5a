"""Tests for sequence packing, checked against naive chunk-by-chunk packing and by exact token round trips."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm.made_up import prose
from tunetrail.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_splits,
    plan_packs,
    split_chunks,
)
from tunetrail.llm.queries import TOKENIZER_FILE, packed_pieces
from tunetrail.llm.tokens import TOKEN_ID_DTYPE, encoder_for


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name: str):
    rng = Random(0)
    fragments = [
        *"  \n\t\r\x1c\x85 ́eΣİ'1!.漢\U0001f3b5\x00",
        "'s",
        "Word",
        "<|endoftext|>",
        "ᄀ",
        "ᅡ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [
        "".join(rng.choices([*map(chr, range(0x180)), *" .,;:!?" * 9], k=200))
        for _ in range(500)
    ]
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    for _ in range(2):
        encoded = encoder_for(tokenizer_path(name)).encode(pa.array(texts))
        assert list(map(unpack, encoded)) == [encoding.ids for encoding in expected]


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_pack_plan_matches_naive_worst_fit_decreasing(histogram: dict[int, int]):
    pack_sizes: list[int] = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 20
        pack_sizes = sorted(
            [pack_sizes[0] + length, *pack_sizes[1:]] if fits else [length, *pack_sizes]
        )

    patterns = plan_packs(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.runs}
        )
    assert packed_counts == histogram
    assert (
        sorted(pattern.used for pattern in patterns for _ in range(pattern.packs))
        == pack_sizes
    )


def test_pack_plan_size_does_not_grow_with_chunk_count():
    assert (
        len(plan_packs({length: 10**12 // length for length in range(1, 513)}, 512))
        <= 2 * 512
    )
    with pytest.raises(ValueError):
        plan_packs({513: 1}, 512)


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = Random(0), 48
    texts = [*EDGE_CASE_TEXTS, "a " * (capacity - 1), "a " * capacity]
    texts += [prose(rng, rng.randrange(40)) for _ in range(99)]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, texts), "start", "piece"),
        tokenizer_path(),
        2,
        capacity,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "part", "piece", "count"),
        capacity,
    )
    sequences = dict(
        collect_sorted_rows(
            assemble_sequences(packed_df, capacity=capacity), "sequence_id", "ids"
        )
    )

    restored: list[list[int]] = [[] for _ in texts]
    layout = collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    )
    for doc_id, start, length, sequence_id, offset in layout:
        assert start == len(restored[doc_id])
        restored[doc_id] += unpack(sequences[sequence_id])[offset : offset + length]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert sorted(sequences) == list(range(len(sequences)))


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**9), max_size=12))
def test_split_plan_bounds_padding_for_any_length_distribution(
    histogram: dict[int, int],
):
    splits = plan_splits(histogram, 256)
    split_histogram = Counter()
    for length, count in histogram.items():
        assert sum(splits[length]) == length
        for split_length in splits[length]:
            split_histogram[split_length] += count
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(pattern.packs for pattern in plan_packs(split_histogram, 256)) * 256
        < 1.005 * total_tokens + 256
    )


def test_splits_only_lengths_that_pack_inefficiently():
    assert plan_splits({3000: 500, 1096: 500}) == {3000: [3000], 1096: [1096]}
    assert plan_splits({3000: 500, 1096: 500, 2112: 9000}) == {
        3000: [3000],
        1096: [1096],
        2112: [2048, 64],
    }
    assert plan_splits({2100: 1}) == {2100: [2100]} and plan_splits({}) == {}


def test_split_chunks_pack_efficiently_and_round_trip(spark):
    texts = [" ".join("abcdefghijklmnopqrstuvwxyzabcdefg")] * 300 + [
        None,
        "",
        "short",
        "a " * 200,
    ]
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(documents(spark, texts), tokenizer_path(), 2, 64),
        "kept",
        "skipped",
        "piece",
    )
    split_df = split_chunks(chunks_df, 64)
    assert (
        split_df.dtypes == chunks_df.dtypes
        and split_chunks(chunks_df.limit(0), 64).isEmpty()
    )

    restored: list[list[int]] = [[] for _ in texts]
    layout = collect_sorted_rows(
        pack_chunks(split_df, 64), "doc_id", "start", "length", "ids", "sequence_id"
    )
    for doc_id, start, length, ids, _ in layout:
        assert (start, length) == (len(restored[doc_id]), len(unpack(ids)))
        restored[doc_id] += unpack(ids)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert len({row[-1] for row in layout}) * 64 < 1.005 * sum(map(len, restored)) + 64


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks_df = frame(
        spark,
        "doc_id long, length long, ids binary",
        [(n, n, b"\7\0\0\0" * n) for n in (8, 9, 12)],
    )
    sequences_df = assemble_sequences(pack_chunks(chunks_df, 12), pad_id=1, capacity=12)
    assert [
        unpack(ids) for _, ids in collect_sorted_rows(sequences_df, "n_tokens", "ids")
    ] == [[7] * 8, [7] * 9 + [1] * 3, [7] * 12]


def test_skewed_lengths_fill_sequences_regardless_of_partitioning(spark):
    chunks_df = spark.range(6000).select(
        "id", when(col("id") < 5000, 10).otherwise(50).cast("long").alias("length")
    )
    layout = collect_sorted_rows(pack_chunks(chunks_df, 100))
    assert layout == collect_sorted_rows(pack_chunks(chunks_df.repartition(5), 100))
    assert (
        len({row[2:] for row in layout}) == 6000
        and len({row[2] for row in layout}) == 1000
    )


def test_handles_duplicate_rows_and_empty_tables(spark):
    docs = frame(spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    packed_df = pack_chunks(tokenize_and_chunk(docs, tokenizer_path(), 2))
    assert collect_sorted_rows(packed_df, "offset", "doc_id", "length") == [
        (0, 1, 2),
        (2, 1, 2),
        (4, None, 1),
    ]
    assert assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs.limit(0), tokenizer_path(), 2))
    ).isEmpty()


def test_sample_data_packs_contiguously_with_little_padding(spark, large_dir):
    layout = collect_sorted_rows(
        packed_pieces(spark, large_dir), "sequence_id", "offset", "length"
    )
    for _, chunks in groupby(layout, key=lambda chunk: chunk[0]):
        _, offsets, lengths = zip(*chunks)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= 4096
    assert sum(length for *_, length in layout) > 0.995 * 4096 * (layout[-1][0] + 1)
