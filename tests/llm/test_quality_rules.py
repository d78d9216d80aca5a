"""Test quality rule metrics and the likelihood ratio against pure Python reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_words,
    physical_plan,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows
from tunetrail.llm.corpus import held_out, read_table
from tunetrail.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tunetrail.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "A\t", "\n", " ", "<#>\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, texts), "kept", "n_words", "word", "window"
        ),
        [0],
    )
    assert collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert result.filter("kept = base_failed OR word != 'mine'").isEmpty()
    assert not re.search(
        "Python|Arrow|Exchange",
        physical_plan(apply_quality_rules(spark.sql("SELECT 'a' AS text"), [0])),
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text_with_repeat(n_words: int) -> str:
        return f"{make_numbered_words(0, n_words - 5)} {make_numbered_words(0, 5)}"

    docs = documents(
        spark,
        [
            make_numbered_words(0, 9),
            make_numbered_words(0, 10),
            make_text_with_repeat(49),
            make_text_with_repeat(50),
        ],
    )
    assert collect_sorted_rows(
        apply_quality_rules(docs.union(docs), [0]).filter("kept"), "doc_id"
    ) == [(1,), (1,), (3,), (3,)]


def test_log_ratio_matches_multinomial_reference(spark):
    def count_ngrams(texts: list[str]) -> Counter:
        return Counter(
            gram for text in texts for gram in [*text.split(), *pairwise(text.split())]
        )

    trusted_texts = ["a b c a b"] * 500
    num_buckets = 10_007
    prior = 100.07
    raw_texts = [*trusted_texts, *["x x x a"] * 500, "c"]
    trusted_counts = count_ngrams(trusted_texts)
    raw_counts = count_ngrams(raw_texts)

    def expected_log_ratio(text: str) -> float:
        raw_probs = {
            gram: (raw_counts[gram] + 1) / (raw_counts.total() + num_buckets)
            for gram in count_ngrams([text])
        }
        ratios = {
            gram: (trusted_counts[gram] + prior * prob)
            / (trusted_counts.total() + prior)
            / prob
            for gram, prob in raw_probs.items()
        }
        return (
            sum(math.log(ratios[gram]) for gram in count_ngrams([text]).elements())
            / count_ngrams([text]).total()
        )

    log_ratios = fit_log_ratios(
        documents(spark, trusted_texts),
        documents(spark, [*raw_texts, None]),
        num_buckets,
        smoothing=0.01,
    )
    actual = collect_sorted_rows(
        apply_quality_rules(documents(spark, set(raw_texts)), log_ratios),
        "text",
        "log_ratio",
    )
    assert dict(actual) == pytest.approx(
        {text: expected_log_ratio(text) for text in raw_texts}, abs=1e-5
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = documents(spark, [])
    assert (
        set(fit_log_ratios(empty_df, documents(spark, ["a b"])))
        == set(fit_log_ratios(empty_df, empty_df))
        == {0}
    )
    assert apply_quality_rules(empty_df, [0]).isEmpty()


def test_log_ratio_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, large_dir
):
    passed_df = quality_verdicts(spark, large_dir).filter(
        held_out() & ~col("base_failed")
    )
    labelled_df = passed_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99
