"""Tests for the tokenization, batching and join helpers shared by all operators."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm import corpus
from tunetrail.llm.batches import apply_text_udf
from tunetrail.llm.corpus import MAX_BROADCAST_ROWS_KEY, join_metadata
from tunetrail.llm.words import WHITESPACE, tokenize, build_translation_table


@settings(max_examples=200)
@given(st.lists(st.text("aB é\n\t\x00 ", max_size=12), max_size=5))
def test_tokenize_matches_whitespace_split(texts: list[str]):
    words = tokenize(
        pa.array(texts, pa.string()),
        build_translation_table(WHITESPACE, lower_case=True),
    )
    decoded_words = words.vocabulary.take(words.ids).to_pylist()
    for i, text in enumerate(text.encode().lower() for text in texts):
        assert decoded_words[words.offsets[i] : words.offsets[i + 1]] == text.split()
        assert [text[start:end] for start, end in words.byte_ranges(i)] == text.split()


def test_text_udf_receives_whole_texts_in_size_bounded_batches(spark):
    docs = documents(spark, ["aaaa", None, "bbbb", "c" * 30, "dd"]).coalesce(1)
    batch_col = apply_text_udf(
        lambda texts: pa.array(["|".join(texts.to_pylist())] * len(texts)),
        "string",
        "text",
        max_bytes=10,
    )
    assert collect_sorted_rows(docs.select(batch_col.alias("slice")).distinct()) == [
        ("aaaa||bbbb",),
        ("c" * 30,),
        ("dd",),
    ]


def test_metadata_is_broadcast_only_within_row_limit(spark, configure):
    docs = documents(spark, "abcde")
    for limit, is_broadcast in [(3, True), (2, False)]:
        configure(
            {
                MAX_BROADCAST_ROWS_KEY: str(limit),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        unmatched_df = join_metadata(
            docs, docs.filter("doc_id < 3").select("doc_id"), "doc_id", "left_anti"
        )
        assert (
            bool(re.search("Broadcast.*LeftAnti", physical_plan(unmatched_df)))
            == is_broadcast
        )
        assert collect_sorted_rows(unmatched_df) == [(3, "d"), (4, "e")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_above_broadcast_limit_shuffles_only_candidate_rows(
    spark, configure, monkeypatch, how
):
    configure(
        {MAX_BROADCAST_ROWS_KEY: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    docs = with_conflicting_columns(
        frame(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(["a"] * 4000), (0, "twice"), (None, "no id")],
        ),
        "word",
    )
    metadata_df = frame(
        spark,
        "doc_id long, fact int",
        [*((doc_id, 1) for doc_id in range(0, 4000, 20)), (0, 2), (None, 3)],
    )
    original_lookup = corpus.lookup
    shuffled_counts = []

    def lookup_spy(df, *args):
        shuffled_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(corpus, "lookup", lookup_spy)
    assert collect_sorted_rows(
        join_metadata(docs, metadata_df, "doc_id", how)
    ) == collect_sorted_rows(docs.join(metadata_df, "doc_id", how))
    assert 200 < sum(shuffled_counts) < 300
