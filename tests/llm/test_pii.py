"""Tests for PII patterns, tagging and masking. All addresses, phone numbers and card numbers are synthetic."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm import chain_crf
from tunetrail.llm.pii import detect_pii, fit_tagger, starter_tagger
from tunetrail.llm.pii_examples import generate_synthetic_examples
from tunetrail.llm.pii_patterns import find_standard_spans
from tunetrail.llm.tagger import init_weights, loss_and_gradient


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ _é1",
                "a@b.c",
                "@x.y",
                "1.2.",
                "256",
                "0007",
                "4111 1111 ",
                "+1 (23) ",
            ]
        )
    )
)
def test_standard_spans_match_reference_patterns(fragments: list[str]):
    assert find_standard_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_very_long_tokens_are_scanned_in_linear_time():
    assert (
        find_standard_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1 " + "7" * 10**6)
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in init_weights(rng, 5, 3, 4).items()
    }
    weights["gates"] += rng.normal(0, 0.4, weights["gates"].shape)
    symbols = rng.integers(8, size=(9, 4))
    labels = rng.integers(5, size=(9, 4))
    for name, gradient in loss_and_gradient(weights, symbols, labels)[1].items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            loss_and_gradient(weights | {name: weights[name] + delta}, symbols, labels)[
                0
            ]
            for delta in (step, -step)
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_on_candidate_positions_matches_exhaustive_search(seed: int):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (7, 3)) + [1.5, 0, 0]
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=7)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    path_transition_scores = chain_crf.transition_scores(transitions)[
        padded_paths[:, :-1], padded_paths[:, 1:]
    ]
    best_path = paths[
        np.argmax(
            scores[np.arange(7), paths].sum(axis=1) + path_transition_scores.sum(axis=1)
        )
    ]

    labels = np.zeros(7, int)
    positions = chain_crf.find_candidate_positions(
        scores[:, 1:].max(axis=1) - scores[:, 0]
    )
    labels[positions] = chain_crf.viterbi_decode(
        positions, scores[positions], transitions
    )
    assert labels.tolist() == best_path.tolist()


def test_starter_tagger_has_high_precision_and_recall_on_held_out_spans():
    examples = generate_synthetic_examples(800, seed=99)
    predicted_spans = starter_tagger().tag([example.text for example in examples])
    true_positives = sum(
        len(set(example.spans) & set(spans))
        for example, spans in zip(examples, predicted_spans)
    )
    assert true_positives > 0.92 * max(
        sum(len(example.spans) for example in examples), sum(map(len, predicted_spans))
    )


def test_spans_are_not_split_at_window_boundaries():
    phone_number = "(415) 555-0134"
    starts = range(290, 340)
    predicted_spans = starter_tagger().tag(
        [f"{LONG_TEXT[: start - 1]} {phone_number} and so on" for start in starts]
    )
    assert predicted_spans == [
        [("phone", start, start + len(phone_number))] for start in starts
    ]


def test_masks_standard_and_nonstandard_pii_without_false_positives(spark):
    expected_masked = {
        "\U0001f3b5 ann.lee@example.org from 192.0.2.1": "\U0001f3b5 [EMAIL] from [IP]",
        "call (415) 555-0134 or write to ann [at] example [dot] org today": "call [PHONE] or write to [EMAIL] today",
        "pay +1 (415) 555-0134 4111111111111111 now": "pay [PHONE] [CARD] now",
        "root@192.0.2.1": "[EMAIL]",
        f"{LONG_TEXT} +44 20 7946 0000": f"{LONG_TEXT} [PHONE]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0.1 of 2024-03-05 cost $12.50, order 4111111111111112 at 10:45, see 999.1.1.1",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected_masked, *clean_texts]), "spans", "masked_text"
    )
    result = detect_pii(docs, starter_tagger())
    assert dict(
        collect_sorted_rows(result, "text", "masked_text")
    ) == expected_masked | {text: text for text in clean_texts}
    spans = result.orderBy("doc_id").first().spans
    assert list(map(tuple, spans)) == [("email", 2, 21, True), ("ip", 27, 36, True)]


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = frame(spark, DOCUMENT_SCHEMA, [(None, "a@example.org")] * 2)
    assert (
        collect_sorted_rows(detect_pii(docs, starter_tagger()), "masked_text")
        == [("[EMAIL]",)] * 2
    )
    assert detect_pii(docs.limit(0), starter_tagger()).isEmpty()


def test_learns_custom_entity_type_from_labelled_rows(spark):
    spans = [("badge", 21, 27), ("other", 0, 3)]
    rows = [
        (f"{LONG_TEXT[n * 20 : n * 20 + 20]} #{n:04d}x ok", spans) for n in range(200)
    ]
    rows += [(None, None), ("short", [("badge", 3, 99)]), ("none", None)]
    labelled_df = frame(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    tagger = fit_tagger(labelled_df, ["badge"], steps=80)
    result = detect_pii(documents(spark, ["the guest #7351x left"]), tagger)
    assert collect_sorted_rows(result, "masked_text") == [("the guest [BADGE] left",)]
