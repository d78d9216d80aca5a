"""Tests for text normalization, lexicon matching and lexicon training. The insults and obfuscations are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.rows import frame, collect_sorted_rows
from tunetrail.llm.corpus import read_table
from tunetrail.llm.folding import normalize_texts
from tunetrail.llm.lexicon import Lexicon
from tunetrail.llm.made_up import prose
from tunetrail.llm.queries import toxicity_scores
from tunetrail.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You ID10T! St​úpid mоrοn", ["idiot*", "stupid", "moron"]),
        ("1o$er, p@thetic ｓｃｕｍ$$$ @clown", ["loser", "pathetic", "scum", "clown"]),
        ("an oxymoron, closer to Scunthorpe, 1 d 10 7", []),
        ("Empty the trash can, it is idiot-proof.", []),
        ("pond scum and scum", ["scum"]),
        ("shut\n  up, idiots", ["shut up", "idiot*"]),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text: str, terms: list[str]):
    assert Lexicon().terms_in(*normalize_texts([text])) == terms


def test_normalization_drops_numbers_and_preserves_text_boundaries():
    assert normalize_texts(["455 a55", "", "\n7", "x"]) == [" ass ", " ", " ", " x "]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(["a", "b", "c", "ab", "abc", "cab"]), max_size=10))
def test_matched_terms_equal_word_by_word_reference(words: list[str]):
    lexicon = Lexicon({"a": 1.0, "ab*": 2.0, "a b": 3.0}, exceptions=["c a"])
    expected = []
    for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
        if word.startswith("ab"):
            expected.append("ab*")
        elif word == "a" and (next_word == "b" or prev_word != "c"):
            expected.append("a b" if next_word == "b" else "a")
    assert lexicon.terms_in(*normalize_texts([" ".join(words)])) == expected


def test_score_is_length_normalized_and_edge_case_rows_get_minimum_score(spark):
    edge_cases = EDGE_CASE_TEXTS[:-1]
    insults = "stupid idiot"
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            *enumerate(edge_cases),
            *[(None, insults)] * 2,
            (9, "la " * 100_000 + insults),
        ],
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs, "score", "terms"), ToxicityModel()
    )
    matched_rows = collect_sorted_rows(
        scored_df.filter("density > 0"), "doc_id", "predicted", "terms"
    )
    assert matched_rows == [
        (doc_id, toxic, ["idiot*", "stupid"])
        for doc_id, toxic in [(None, 1), (None, 1), (9, 0)]
    ]
    assert collect_sorted_rows(scored_df.filter("density = 0"), "score") == [
        (pytest.approx(0.0067, abs=1e-4),)
    ] * len(edge_cases)


def test_learns_new_stem_but_ignores_words_from_duplicated_text(spark):
    rng = Random(0)
    clean_texts = [prose(rng, 80) for _ in range(200)]
    toxic_texts = [
        f"{prose(rng, 80)} zorbl{'aeiou'[n % 5]} zorbl{'kmnpt'[n // 5]}"
        for n in range(25)
    ]
    toxic_texts += [f"{prose(rng, 80)} quixotic zorbla zorblk"] * 40
    labels = frame(
        spark, LABEL_SCHEMA, enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))
    )
    model = fit_toxicity_model(documents(spark, clean_texts + toxic_texts), labels)
    assert model.lexicon.weights.keys() - Lexicon().weights.keys() == {"zorbl*"}


def test_empty_training_set_returns_default_model(spark):
    model = fit_toxicity_model(documents(spark, []), frame(spark, LABEL_SCHEMA))
    assert (
        model == ToxicityModel()
        and score_toxicity(documents(spark, []), model).isEmpty()
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labelled_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(labelled_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
