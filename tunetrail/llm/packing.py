"""Pack tokenized documents into fixed-length sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without Cross-contamination").
The plan is computed from a histogram of chunk lengths, whose size is bounded by the sequence length regardless of
corpus size. It maps each chunk, identified by its length and rank, to a position in a sequence.

Documents are kept whole where possible. Chunks are split further only if their length would cause heavy padding, for
example when a frequently duplicated text fills just over half a sequence.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tunetrail.llm.batches import apply_text_udf
from tunetrail.llm.tokens import TOKEN_ID_DTYPE, encoder_for
from tunetrail.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_PADDING_RATIO = 0.005

# Chunks of the same length are ranked across this many hash buckets, so a common length does not skew a single task.
_RANK_BUCKETS = 1024
_PLACEMENT_COLUMNS = (
    "length",
    "_first_rank",
    "_end_rank",
    "_per_pack",
    "_first_sequence",
    "_first_offset",
)


class PackingPattern(NamedTuple):
    """A layout of ``(length, copies)`` runs shared by ``packs`` sequences, each holding ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def plus(self, length: int, copies: int, packs: int) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + copies
        return PackingPattern(self.used + length * copies, tuple(runs.items()), packs)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids into chunks of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). A null or
    empty text yields only the EOS token. Every row is treated as a document, including duplicates and rows with a
    null id. Other columns are ignored.
    """
    eos = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()
    stride = capacity * TOKEN_ID_DTYPE.itemsize

    def chunk_ids(ids: bytes) -> list[tuple[int, bytes]]:
        return [
            (len(ids) // TOKEN_ID_DTYPE.itemsize, ids[i : i + stride])
            for i in range(0, len(ids), stride)
        ]

    def tokenize(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct({"doc_tokens": pa.int64(), "ids": pa.binary()})
        return pa.array(
            [chunk_ids(ids + eos) for ids in encoder_for(tokenizer_path).encode(texts)],
            pa.list_(chunk_type),
        )

    chunks = apply_text_udf(
        tokenize, "array<struct<doc_tokens: long, ids: binary>>", "text"
    )
    return (
        docs.select("doc_id", chunks.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("number", "piece"))
        .select(
            "doc_id",
            (col("number").cast("long") * capacity).alias("start"),
            (F.length("piece.ids") / TOKEN_ID_DTYPE.itemsize)
            .cast("long")
            .alias("length"),
            "piece.*",
        )
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_LENGTH
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest pack, opening a new pack when a chunk does not fit.

    Identical packs are represented as one pattern with a count. Each length splits at most one pattern or creates
    two, so there are never more than ``2 * capacity`` patterns.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest, copies = heapq.heappop(patterns), 1
                packs = min(shortest.packs, remaining)
                if packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - packs)
                    )
            else:
                # No existing pack has room, so fill each new pack with as many chunks of this length as fit.
                shortest = PackingPattern(0, (), 0)
                copies = min(capacity // length, remaining)
                packs = remaining // copies
            heapq.heappush(patterns, shortest.plus(length, copies, packs))
            remaining -= copies * packs
    return sorted(patterns, reverse=True)


def plan_splits(
    histogram: Mapping[int, int],
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
) -> dict[int, list[int]]:
    """Map each length to split sizes that keep padding within ``max_padding`` of the tokens plus one sequence.

    While padding exceeds this budget, the lengths that account for half of it are split into a power-of-two fraction
    of a sequence (1/2, 1/4, 1/8, ...) and a remainder. These fractions fill sequences exactly if ``capacity`` is a
    power of two; otherwise the bound may not be achievable.
    """
    padding_budget = (
        max_padding * sum(length * count for length, count in histogram.items())
        + capacity
    )
    lengths_to_split: set[int] = set()
    while True:
        splits = {
            length: _split_length(length, lengths_to_split, capacity)
            for length in histogram
        }
        counts = Counter()
        for length, sizes in splits.items():
            for size in sizes:
                counts[size] += histogram[length]
        patterns = plan_packs(counts, capacity)
        padding_by_length = _padding_by_length(patterns, capacity)
        if (
            not padding_by_length
            or sum((capacity - p.used) * p.packs for p in patterns) < padding_budget
        ):
            return splits
        padding_to_remove = padding_by_length.total() / 2
        for length, padding in padding_by_length.most_common():
            if padding_to_remove > 0:
                lengths_to_split.add(length)
            padding_to_remove -= padding


def split_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Further split the chunks from :func:`tokenize_and_chunk` whose lengths pack poorly. Usually there are none.

    The input is materialized to avoid tokenizing any text twice, and only the length counts are shuffled.
    Each split keeps the other columns of its source chunk, and duplicate rows are split identically.
    """
    chunks = materialize(chunks)
    splits = plan_splits(_length_histogram(chunks), capacity, max_padding)
    rows = (
        (length, *span)
        for length, sizes in splits.items()
        for span in zip(accumulate(sizes, initial=0), sizes)
    )
    split_plan = _broadcast_table(
        chunks.sparkSession, rows, "length", "skipped", "kept"
    )

    split_offset = col("skipped")
    split_size = col("kept")
    ids = substr(
        "piece.ids",
        split_offset * TOKEN_ID_DTYPE.itemsize + 1,
        split_size * TOKEN_ID_DTYPE.itemsize,
    )
    shifted = col("piece").withField("start", col("piece.start") + split_offset)
    split = shifted.withField("length", split_size).withField("ids", ids).alias("part")
    return (
        chunks.select("length", struct("*").alias("piece"))
        .join(split_plan, "length")
        .select(split)
        .select("part.*")
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and contiguous.

    The plan depends only on ``length``. The other columns are passed through and break ties between equal lengths, so
    the result does not depend on how the input is partitioned.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    patterns = plan_packs(_length_histogram(chunks), capacity)
    placements = _broadcast_table(
        chunks.sparkSession, _iter_placements(patterns), *_PLACEMENT_COLUMNS
    )

    relative_rank = col("_rank") - col("_first_rank")
    return (
        _rank_within_length(chunks)
        .join(placements, "length")
        .filter((relative_rank >= 0) & (col("_rank") < col("_end_rank")))
        .select(
            "piece.*",
            (col("_first_sequence") + floor(relative_rank / col("_per_pack"))).alias(
                "sequence_id"
            ),
            (
                col("_first_offset") + relative_rank % col("_per_pack") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, chunk ``offsets``, ``n_tokens`` before padding, and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _length_histogram(chunks: DataFrame) -> dict[int, int]:
    return dict(chunks.groupBy("length").count().collect())


def _broadcast_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], *column_names: str
) -> DataFrame:
    """Build a broadcast DataFrame from plan rows. The row count is bounded by the capacity, not the corpus size."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), column_names)))


def _floor_to_capacity_fraction(length: int, capacity: int) -> int:
    """Round ``length`` down to the nearest power-of-two fraction of ``capacity`` (1, 1/2, 1/4, ...)."""
    while capacity > length:
        capacity //= 2
    return capacity


def _split_length(
    length: int, lengths_to_split: Container[int], capacity: int
) -> list[int]:
    if length not in lengths_to_split:
        return [length]
    first = _floor_to_capacity_fraction(length, capacity)
    return [first, *_split_length(length - first, lengths_to_split, capacity)]


def _padding_by_length(
    patterns: Iterable[PackingPattern], capacity: int
) -> Counter[int]:
    """Attribute each pattern's padding to its longest length that is not a power-of-two fraction of ``capacity``."""
    padding: Counter[int] = Counter()
    for pattern in patterns:
        unaligned = [
            length
            for length, _ in pattern.runs
            if length != _floor_to_capacity_fraction(length, capacity)
        ]
        if unaligned and pattern.used < capacity:
            padding[max(unaligned)] += (capacity - pattern.used) * pattern.packs
    return padding


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position of each run in each pattern. A pattern has under sqrt(2 * capacity) runs."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.packs
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += pattern.packs


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0: the rank within a hash bucket plus the sizes of all preceding buckets."""
    chunk = struct("*")
    bucketed = chunks.select(
        "length",
        chunk.alias("piece"),
        pmod(xxhash64(chunk), lit(_RANK_BUCKETS)).alias("part"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "part")
        .count()
        .select("length", "part", bucket_offset.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("piece")) - 1
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(
        bucket_offsets, ["length", "part"]
    )
    return ranked.select(
        "length", "piece", (col("before") + col("place")).alias("_rank")
    )
