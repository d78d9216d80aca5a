"""Filter documents by heuristic rules and by n-gram similarity to a trusted corpus.

The similarity is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling": the log-likelihood ratio of two multinomials over hashed unigrams and bigrams. Here it is normalised by
the n-gram count and compared with a fixed threshold instead of used for resampling. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tunetrail.llm.batches import with_struct_fields

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Log ratios are stored as fixed-point integers (millionths), so that per-document sums are exact.
_LOG_RATIO_SCALE = 1_000_000


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = 32_768,
    smoothing: float = 20.0,
) -> list[int]:
    """Return the log ratio of trusted to raw n-gram probability for each hash bucket.

    All texts in both DataFrames are counted, and each task shuffles at most ``num_buckets`` rows. The trusted
    distribution is smoothed toward the raw one with ``smoothing`` pseudo-counts per bucket, so a small trusted corpus
    gives log ratios near zero, and an empty one gives zeros.
    """
    combined = trusted.select("text", lit(True).alias("trusted")).unionByName(
        raw.select("text", lit(False).alias("trusted"))
    )
    per_text = combined.select(
        "trusted", _hash_words(_words(col("text"))).alias("hashes")
    )
    per_word = per_text.select(
        "trusted", "hashes", posexplode_outer("hashes").alias("at", "word")
    )
    bigram_hash = _hash_bigram(col("word"), get("hashes", col("at") + 1))
    ngram_buckets = array(
        _bucket(col("word"), num_buckets), _bucket(bigram_hash, num_buckets)
    )
    ngrams = per_word.select("trusted", explode(ngram_buckets).alias("bucket")).dropna()
    counts = (
        ngrams.groupBy("bucket")
        .agg(count_if("trusted"), count_if(~col("trusted")))
        .collect()
    )

    trusted_counts = [0] * num_buckets
    raw_counts = [1] * num_buckets
    for bucket, n_trusted, n_raw in counts:
        trusted_counts[bucket] += n_trusted
        raw_counts[bucket] += n_raw
    raw_total = sum(raw_counts)
    prior = smoothing * num_buckets
    trusted_total = sum(trusted_counts) + prior
    ratios = (
        (n_trusted * raw_total / n_raw + prior) / trusted_total
        for n_trusted, n_raw in zip(trusted_counts, raw_counts)
    )
    return [round(_LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], threshold: float = -0.06
) -> DataFrame:
    """Add quality metrics and filter flags for each full text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``)
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once
    - ``log_ratio``: the mean log-likelihood ratio of the text's unigrams and bigrams, or 0 if it has no words
    - ``base_failed``: the text has fewer than ten words, or more than 20% of them are repeated
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``

    Null and empty texts get 0 for every metric and fail the base rules. Duplicate rows get the same result.
    """
    text = coalesce(col("text"), lit(""))

    def build_metrics(words: Column, hashes: Column, bigram_hashes: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words, bigram_hashes)
            .cast("long")
            .alias("n_repeat_words"),
            _mean_log_ratio(concat(hashes, bigram_hashes), log_ratios).alias(
                "log_ratio"
            ),
        )

    def compute_metrics(words: Column) -> Column:
        return _let(
            _hash_words(words),
            lambda hashes: _let(
                _hash_bigrams(hashes), partial(build_metrics, words, hashes)
            ),
        )

    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    with_metrics = with_struct_fields(
        docs, explode(transform(array(_words(text)), compute_metrics))
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_bigram(first: Column, second: Column) -> Column:
    return shiftrightunsigned(first, 17).bitwiseXOR(second)


def _hash_bigrams(hashes: Column) -> Column:
    return transform(
        _drop_last(hashes, 1), lambda first, i: _hash_bigram(first, hashes[i + 1])
    )


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def _bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return pmod(ngram_hash, lit(num_buckets))


def _mean_log_ratio(ngram_hashes: Column, log_ratios: Sequence[int]) -> Column:
    lookup_table = split(lit(",".join(map(str, log_ratios))), ",").cast("array<long>")

    def add_log_ratio(acc: Column, ngram_hash: Column) -> Column:
        return acc + lookup_table[_bucket(ngram_hash, len(log_ratios))]

    def compute_mean(hashes: Column) -> Column:
        return (
            aggregate(hashes, lit(0).cast("long"), add_log_ratio)
            / greatest(size(hashes), lit(1))
            / _LOG_RATIO_SCALE
        )

    return _let(ngram_hashes, compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _word_ngrams(words: Column) -> Column:
    first_words = _drop_last(words, WINDOW_WORDS - 1)
    offsets = range(1, WINDOW_WORDS)
    return transform(
        first_words,
        lambda first, i: concat_ws(
            " ", first, *(words[i + offset] for offset in offsets)
        ),
    )


def _count_repeated_words(words: Column, bigram_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting.

    Most texts have no duplicates, so a cheaper hash check runs first to skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    def hash_ngram(first: Column, i: Column) -> Column:
        second = bigram_hashes[i + 1]
        last = bigram_hashes[i + (WINDOW_WORDS - 2)]
        return first.bitwiseXOR(shiftleft(second, 1)).bitwiseXOR(shiftleft(last, 2))

    ngram_hashes = transform(_drop_last(bigram_hashes, WINDOW_WORDS - 2), hash_ngram)
    all_distinct = size(array_distinct(ngram_hashes)) > size(words) - WINDOW_WORDS
    indexed = transform(
        _word_ngrams(words),
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    return when(all_distinct, 0).otherwise(
        _let(_let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
