"""Tests for SQL parity of the corpus queries and for the end-to-end pipeline. The injected email address is synthetic."""

from __future__ import annotations

import hashlib
import shutil

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.compare import assert_tables_equal, run_sql
from tests.llm.test_pii import find_reference_spans
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import frame, collect_sorted_rows
from tunetrail.definitions import load_query_sql
from tunetrail.llm import queries
from tunetrail.llm.corpus import read_table
from tunetrail.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query",
    [queries.warc_round_trip, queries.benchmark_overlap, queries.near_duplicate_groups],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_tables_equal(
        query(spark, sample_dir), run_sql(sample_dir, load_query_sql(query))
    )


def test_pii_counts_and_digest_match_reference(spark, sample_dir):
    text_by_id = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        queries.personal_data(spark, sample_dir)
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(text_by_id[doc_id])
        ]
        assert counts == [
            ",".join(expected).count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_df = read_table(spark, sample_dir, "documents")
    high_quality_df = sample_df.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    candidates_df = (
        high_quality_df.filter(
            length("text").between(1500, 4000) & ~col("text").rlike("[0-9]")
        )
        .select("text")
        .distinct()
    )
    first, second, third = (
        " ".join(reversed(text.split(" ")))
        for (text,) in collect_sorted_rows(candidates_df)[:30:10]
    )
    [(_, passage), *_] = collect_sorted_rows(read_table(spark, sample_dir, "benchmark"))
    injected_texts = [
        first,
        f"{first} again",
        f"{second} {passage}",
        f"{third} ann@example.org",
        "BUY!! NOW!! " * 50,
    ]
    rows = [
        (-5 + index, text, "en", "planted", len(text))
        for index, text in enumerate(injected_texts)
    ]
    sample_df.union(frame(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)

    cleaned_rows = [
        (-5, first),
        (-3, f"{second} {passage[len(passage.rstrip('.,')) :]}"),
        (-2, f"{third} [EMAIL]"),
    ]
    expected_df = queries.packing_layout(frame(spark, DOCUMENTS_SCHEMA, cleaned_rows))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(
        packed_df.filter("doc_id < 0"), "doc_id", "ids_crc32"
    ) == collect_sorted_rows(expected_df, "doc_id", "ids_crc32")
    assert 0.7 < packed_df.select("doc_id").distinct().count() / sample_df.count() < 0.9


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, sample_dir, name, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one", "en", "twice", 99)]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "predicted",
        "kept",
        "spans",
        "n_hit",
        "row",
    )
    result = materialize(stage(spark, docs, sample_dir))
    assert result.dtypes == docs.dtypes
    assert set(collect_sorted_rows(result)) <= set(collect_sorted_rows(docs))
    assert name == "quality_classifier" or result.count() == len(rows) - (
        name == "near_duplicates"
    )


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
