"""Readers for the corpus tables and their labels, and joins that avoid shuffling document text."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    crc32,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tunetrail.operators.joins import lookup, union_by_name
from tunetrail.sources import folders
from tunetrail.sources.scratch import materialize

MAX_BROADCAST_ROWS_KEY = "spark.tunetrail.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 1_000_000
# Above this many keys per 64-bit word, the Bloom filter's false positive rate exceeds 50%.
_BLOOM_MAX_KEYS_PER_WORD = 32
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table. A single small file would be read by one task, so it is repartitioned across all cores."""
    df = read_table(spark, data_dir, name)
    file_system, hadoop_path = folders.locate(spark, f"{data_dir}/{name}.parquet")
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split reserved for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one column of the labels table as ``(doc_id, label)``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(name).alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_examples`` labelled IDs, sampled by hash.

    Labels other than 0 and 1 are ignored, and an ID with both is labelled 1.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def join_metadata(
    df: DataFrame, metadata: DataFrame, on: str, how: str, folder: str | None = None
) -> DataFrame:
    """Join text rows to ``metadata`` with a few fixed-width columns. Supports inner, left, left_semi and left_anti.

    The metadata is materialized and counted. Up to ``spark.tunetrail.maxBroadcastRows`` rows (default one million) are
    broadcast to avoid shuffling the text. Larger inputs use a shuffle join that splits hot keys. If a Bloom filter
    within the same size limit can rule out most unmatched rows, those rows bypass the shuffle.
    """
    metadata = materialize(metadata, folder)
    n_rows = metadata.count()
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, str(_MAX_BROADCAST_ROWS))
    )
    if n_rows <= max_rows:
        return df.join(broadcast(metadata), on, how)
    if n_rows > _BLOOM_MAX_KEYS_PER_WORD * max_rows:
        return lookup(df, metadata, on, how)
    candidates, unmatched = _split_by_bloom_filter(df, metadata, on, n_words=max_rows)
    joined = lookup(candidates, metadata, on, how)
    return (
        union_by_name([joined, unmatched]) if how in ("left", "left_anti") else joined
    )


def _split_by_bloom_filter(
    df: DataFrame, metadata: DataFrame, on: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each join key sets three bits of one 64-bit word."""
    index_col, word_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    key_hash = xxhash64(on)
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(key_hash, lit(n_words))

    bloom_filter = metadata.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(word_col)
    )
    probed = df.withColumn(index_col, word_index).join(
        broadcast(bloom_filter), index_col, "left"
    )
    might_match = col(word_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(index_col, word_col), probed.filter(
        ~might_match
    ).drop(index_col, word_col)


def revise(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], new_text: str = "text"
) -> DataFrame:
    """Apply an operator that filters documents or rewrites their text into ``new_text``, keeping the input columns.

    The other columns are packed into a struct so the operator's output cannot overwrite them. If present,
    ``n_chars`` is recomputed for rows whose text changed.
    """
    wrapped = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    row = col("row").withField("text", col(new_text))
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col(new_text) != col("text"), length).otherwise(col("row.n_chars")),
        )
    return operator(wrapped).select(row.alias("row")).select("row.*")
