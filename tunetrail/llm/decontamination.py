"""Benchmark decontamination: find and remove benchmark passages in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words and searches it for every
benchmark n-gram. Documents are never shuffled, and matching is exact because it compares words rather than hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tunetrail.llm.batches import (
    as_bytes,
    expand_ranges,
    apply_text_udf,
    with_struct_fields,
)
from tunetrail.llm.fm_index import FMIndex
from tunetrail.llm.words import TokenizedTexts, tokenize, build_translation_table
from tunetrail.sources.scratch import materialize

_WORD_RULE = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """Benchmark n-grams. N-gram ``i`` spans ``lengths[i]`` ``words`` from ``starts[i]`` and belongs to ``items[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, benchmark: pa.Table, width: int) -> _BenchmarkNgrams:
        words = tokenize(benchmark["text"].combine_chunks(), _WORD_RULE)
        ngram_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        items = np.repeat(np.arange(len(benchmark)), ngram_counts)
        starts = expand_ranges(words.offsets[:-1], ngram_counts)
        lengths = np.minimum(words.counts, width)[items]
        return cls(
            words.vocabulary,
            words.ids,
            starts,
            lengths,
            items,
            benchmark["item_id"].to_pylist(),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Search each document's full text for every ``width``-word n-gram in a benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``width`` forms a single n-gram. Adds ``n_words``; ``n_hit``, the number of words covered by a match; ``item_ids``,
    as sorted strings; ``spans``, the merged matches as word and code point offsets; and ``clean_text``, the text with
    those spans removed.

    Null or empty texts and items have no words and match nothing. A null item ID is reported as an empty string, and
    item IDs are deduplicated. Duplicate documents get identical results.

    The benchmark is broadcast in blocks of about ``block_bytes``, and each block takes one pass over the documents.
    """
    return_type = from_arrow_type(_RESULT_TYPE).simpleString()
    previous_results = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        docs = materialize(docs.drop("clean_text")) if previous_results else docs
        search = partial(
            _search_shard,
            docs.sparkSession.sparkContext.broadcast(_BenchmarkNgrams.of(block, width)),
        )
        docs = with_struct_fields(
            docs,
            apply_text_udf(
                search, return_type, "text", *previous_results, max_bytes=shard_bytes
            ),
        )
        previous_results = [struct("spans", "item_ids")]
    return docs.withColumn("clean_text", coalesce("clean_text", "text"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, "text").dropna()
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct().toArrow()


def _search_shard(
    windows: Broadcast[_BenchmarkNgrams],
    texts: pa.Array,
    earlier: pa.Array | None = None,
) -> pa.Array:
    words = tokenize(texts, _WORD_RULE)
    ranges, item_ids = _find_matches(words, windows.value)
    for doc, previous in enumerate(earlier.to_pylist() if earlier else ()):
        if previous["spans"]:
            ranges[doc] += [
                (span["first_word"], span["end_word"]) for span in previous["spans"]
            ]
            item_ids[doc].update(previous["item_ids"])

    results = [(n_words, 0, [], [], None) for n_words in words.counts.tolist()]
    for doc, doc_ranges in ranges.items():
        merged = _merge_ranges(doc_ranges)
        spans, clean_text = _remove_spans(
            as_bytes(texts[doc : doc + 1])[0], words.byte_ranges(doc), merged
        )
        results[doc] = (
            results[doc][0],
            sum(end - start for start, end in merged),
            sorted(item_ids[doc]),
            spans,
            clean_text,
        )
    return pa.array(results, _RESULT_TYPE)


def _find_matches(
    words: TokenizedTexts, windows: _BenchmarkNgrams
) -> tuple[dict[int, list[tuple[int, int]]], dict[int, set[str]]]:
    """Return the matched word ranges and benchmark item IDs for each document in the shard that has a match."""
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _BETWEEN_DOCUMENTS)
    )
    doc_starts = words.offsets + np.arange(len(words.offsets))
    shard_word_ids = (
        pc.index_in(windows.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    first_rows, counts = index.search(
        shard_word_ids[windows.words], windows.starts, windows.lengths
    )

    # Identical n-grams map to the same FM-index rows, so deduplicate them and locate each only once.
    items_by_ngram: dict[tuple[int, int, int], set[str]] = defaultdict(set)
    for i in np.flatnonzero(counts):
        items_by_ngram[first_rows[i], counts[i], windows.lengths[i]].add(
            windows.item_ids[windows.items[i]]
        )
    first_rows, counts, lengths = (
        np.array(list(items_by_ngram), np.int64).reshape(-1, 3).T
    )
    positions = index.locate(expand_ranges(first_rows, counts))
    ngram_ids = np.repeat(np.arange(len(counts)), counts)
    docs = np.searchsorted(doc_starts, positions, "right") - 1
    starts = positions - doc_starts[docs]

    ranges = defaultdict(list)
    item_ids = defaultdict(set)
    ngram_items = list(items_by_ngram.values())
    for doc, start, end, ngram_id in np.column_stack(
        [docs, starts, starts + lengths[ngram_ids], ngram_ids]
    ).tolist():
        ranges[doc].append((start, end))
        item_ids[doc] |= ngram_items[ngram_id]
    return ranges, item_ids


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    text: bytes, byte_ranges: np.ndarray, word_ranges: list[list[int]]
) -> tuple[list[tuple[int, ...]], str]:
    """Return the spans for the given word ranges, and the text with those spans removed."""
    spans = []
    clean_parts = []
    byte_offset = 0
    char_offset = 0
    for first_word, end_word in word_ranges:
        start = byte_ranges[first_word, 0]
        stop = byte_ranges[end_word - 1, 1]
        clean_parts.append(text[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(clean_parts[-1])
        byte_offset = stop
        char_offset = span_start + len(text[start:stop].decode(errors="replace"))
        spans.append((first_word, end_word, span_start, char_offset))
    return spans, "".join(clean_parts) + text[byte_offset:].decode(errors="replace")
