"""Detect and mask PII: email addresses, IP addresses, payment card numbers and phone numbers.

Regular expressions match the standard formats. A character-level tagger adds what they miss, such as national phone
numbers, obfuscated email addresses, IPv6 addresses and adjacent values that run together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tunetrail.llm.batches import as_strings, apply_text_udf, with_struct_fields
from tunetrail.llm.pii_examples import generate_synthetic_examples
from tunetrail.llm.pii_patterns import PII_KINDS, is_valid_span, find_standard_spans
from tunetrail.llm.tagger import Example, Span, Tagger, train_tagger

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "standard": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked_text": pa.string()})


@cache
def starter_tagger() -> Tagger:
    """Return a tagger trained on synthetic examples, for corpora without labelled spans. Training takes seconds."""
    return train_tagger(generate_synthetic_examples(6000, seed=0), PII_KINDS)


def fit_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_examples: int = 10_000,
    steps: int = 2000,
) -> Tagger:
    """Train on at most ``max_examples`` rows of ``text`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Rows with null text are dropped, as are spans of other kinds and spans that are empty or out of bounds.
    """

    def is_usable_span(span: Column) -> Column:
        in_bounds = (
            (span["start"] >= 0)
            & (span["start"] < span["end"])
            & (span["end"] <= length("text"))
        )
        return span["kind"].isin(*kinds) & in_bounds

    cleaned = labelled.dropna(subset="text").select(
        "text", F.filter("spans", is_usable_span).alias("spans")
    )
    sample = cleaned.orderBy(xxhash64("text", "spans")).take(max_examples)
    examples = [
        Example(text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample
    ]
    return train_tagger(examples, kinds, steps=steps)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and ``masked_text``, where each is replaced by ``[KIND]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``standard`` if a regex matched
    it. Spans are sorted by kind and then by start. Tagger spans are kept only if they overlap no standard span and
    pass validation for their kind. Standard spans of different kinds may overlap, and are then merged for masking.

    Null and empty texts have no spans and are left unchanged. Duplicate rows get the same result. No shuffle is needed.
    """
    detections = apply_text_udf(
        partial(_detect_pii_batch, tagger),
        from_arrow_type(_RESULT_TYPE).simpleString(),
        "text",
    )
    return with_struct_fields(docs, detections).withColumn(
        "masked_text", coalesce("masked_text", "text")
    )


def _detect_pii_batch(tagger: Tagger, batch: pa.Array) -> pa.Array:
    texts = as_strings(batch)
    kinds = [*PII_KINDS, *tagger.kinds]
    results = []
    for text, predicted in zip(texts, tagger.tag(texts)):
        standard = find_standard_spans(text)
        extra = [
            span
            for span in _exclude_overlapping_spans(_merge_spans(standard), predicted)
            if is_valid_span(text, span)
        ]
        spans = [(*span, True) for span in standard] + [
            (*span, False) for span in extra
        ]
        spans.sort(key=lambda span: (kinds.index(span[0]), span[1]))
        results.append(
            (
                spans,
                _mask_spans(text, _merge_spans(standard + extra)) if spans else None,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by position and merge overlapping ones, keeping the kind of the span that starts first."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _exclude_overlapping_spans(
    existing: list[Span], candidates: Iterable[Span]
) -> Iterable[Span]:
    for span in candidates:
        next_index = bisect_right(existing, span.start, key=lambda other: other.end)
        if next_index == len(existing) or existing[next_index].start >= span.end:
            yield span


def _mask_spans(text: str, spans: list[Span]) -> str:
    ends = [0, *(span.end for span in spans)]
    segments = (
        f"{text[end : span.start]}[{span.kind.upper()}]"
        for end, span in zip(ends, spans)
    )
    return "".join(segments) + text[ends[-1] :]
