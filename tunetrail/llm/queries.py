"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from tunetrail.llm.corpus import (
    held_out,
    join_metadata,
    read_table,
    read_texts,
    read_training_labels,
)
from tunetrail.llm.decontamination import find_contamination
from tunetrail.llm.extraction import extract_main_text, starter_extractor
from tunetrail.llm.near_duplicates import group_near_duplicates
from tunetrail.llm.packing import tokenize_and_chunk, pack_chunks, split_chunks
from tunetrail.llm.pii import detect_pii, starter_tagger
from tunetrail.llm.pii_patterns import PII_KINDS
from tunetrail.llm.quality_classifier import fit_quality_model, score_quality
from tunetrail.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tunetrail.llm.sharding import assign_shards, write_shards
from tunetrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tunetrail.llm.warc import read_archives, resolve_revisits, write_archives
from tunetrail.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read back each record's metadata."""
    folder = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(read_texts(spark, data_dir, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder).drop("payload"))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "problem",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the training split and predict the probability that each document is high quality."""
    docs = read_texts(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the spans in a standard format."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(standard_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    standard_spans = F.filter("spans", lambda span: span.standard)
    pii_df = detect_pii(read_texts(spark, data_dir), starter_tagger())
    digest = sha2(format_spans(standard_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    overlap_df = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    return packing_layout(read_texts(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each chunk's ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = split_chunks(tokenize_and_chunk(docs, tokenizer_path, EOS_TOKEN_ID))
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(
        read_texts(spark, data_dir, "pages"), starter_extractor()
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept after deduplication."""
    return group_near_duplicates(read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and ``kept`` flag, using positive examples as the reference corpus."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    positive_ids = (
        read_training_labels(spark, data_dir, "quality")
        .filter(col("label") == 1)
        .select("doc_id")
    )
    result_df = apply_quality_rules(
        docs,
        fit_log_ratios(join_metadata(docs, positive_ids, "doc_id", "left_semi"), docs),
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def shard_placements(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """Write the documents to shards and return each document's shard and slot."""
    assigned_df = assign_shards(read_texts(spark, data_dir), range(shards))
    stored_df = write_shards(
        assigned_df, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return stored_df.select(
        "doc_id", "shard", "slot", octet_length("text").cast("long").alias("text_bytes")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the training split and return each document's toxicity score and matched terms."""
    docs = read_texts(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    terms = array_join("terms", ",").alias("terms")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "density", terms
    )
