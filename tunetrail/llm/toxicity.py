"""Score toxicity by weighted term density, and learn the terms and weights from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    split,
    when,
)

from tunetrail.llm.batches import (
    as_strings,
    apply_text_udf,
    to_struct_array,
    with_struct_fields,
)
from tunetrail.llm.corpus import sample_labelled_docs
from tunetrail.llm.folding import normalize_texts
from tunetrail.llm.learning import Weights, minimize_adam, sigmoid
from tunetrail.llm.lexicon import Lexicon, density_factor
from tunetrail.llm.shingles import compute_shingle_sets
from tunetrail.operators.joins import repartition_by_key
from tunetrail.operators.ranking import first_per_key
from tunetrail.sources.scratch import materialize, working_folder

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Minimum log-likelihood ratio (LLR) for a candidate word or stem. About one in 20,000 reaches it by chance.
_MIN_LLR_SCORE = 7.5
# L1 penalty in log likelihood per unit of weight, and the weight below which a term is pruned.
_WEIGHT_PENALTY = 0.2
_MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with log odds ``bias + slope * log(1 + density)``. The defaults work without training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    bias: float = -5.0
    slope: float = 12.0

    def chance_toxic(self, density: np.ndarray) -> np.ndarray:
        return sigmoid(self.bias + self.slope * np.log1p(density))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        normalized = normalize_texts(as_strings(texts))
        matches = [self.lexicon.terms_in(text) for text in normalized]
        weights = np.array(
            [sum(map(self.lexicon.weights.get, terms)) for terms in matches]
        )
        density = weights * [density_factor(text) for text in normalized]
        terms = pa.array(
            [sorted(set(terms)) for terms in matches], pa.list_(pa.string())
        )
        return to_struct_array(
            score=self.chance_toxic(density), density=density, terms=terms
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the ``terms`` matched in each full text, their weight per 100 words (``density``) and a prediction.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 when ``score >= threshold``. Null and empty texts have density
    0 and therefore the lowest score. Duplicate rows get the same score. No shuffle is required.
    """
    scored_df = with_struct_fields(
        docs,
        apply_text_udf(
            model.assess, "score double, density double, terms array<string>", "text"
        ),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    max_examples: int = 20_000,
    max_new_terms: int = 1_000,
) -> ToxicityModel:
    """Extend a lexicon, in any language, and fit its term weights on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). Seed terms found in no example keep their weights.
    """
    seed_lexicon = seed_lexicon or Lexicon()
    with working_folder(docs.sparkSession, "toxicity") as folder:
        examples = materialize(
            _deduplicate_examples(sample_labelled_docs(docs, labels, max_examples)),
            folder,
        )
        candidates = _drop_overlapping_terms(
            seed_lexicon, _select_discriminative_terms(examples, max_new_terms, folder)
        )
        return _fit_term_weights(
            Lexicon(
                {**seed_lexicon.weights, **dict.fromkeys(candidates, 0.0)},
                seed_lexicon.exceptions,
            ),
            examples,
        )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Normalize the examples and keep one per label and minimum shingle hash.

    Without deduplication, every rare word in a heavily duplicated text would look discriminative.
    """

    def preprocess(texts: pa.Array) -> pa.StructArray:
        min_hashes = [
            shingles[:1].tobytes() for shingles in compute_shingle_sets(texts, width=5)
        ]
        return to_struct_array(
            text=pa.array(normalize_texts(as_strings(texts))),
            family=pa.array(min_hashes, pa.binary()),
        )

    normalized_df = with_struct_fields(
        sample_df, apply_text_udf(preprocess, "text string, family binary", "text")
    )
    unique_docs = first_per_key(normalized_df, ["doc_id"], ["text"])
    return repartition_by_key(
        first_per_key(unique_docs, ["family", "label"], ["doc_id"]).drop("family"),
        "doc_id",
    )


def _select_discriminative_terms(
    examples: DataFrame, limit: int, folder: str
) -> list[str]:
    """Return the words and stems most strongly associated with toxic examples, ranked by log-likelihood ratio."""
    word = col("word")
    words = examples.select(
        "label", explode(array_distinct(split("text", " "))).alias("word")
    )
    word_counts = (
        words.filter(F.length(word).between(2, _MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    sums = [F.sum(class_col).alias(class_col) for class_col in ("toxic", "clean")]
    totals = Observation()
    word_counts = materialize(word_counts.observe(totals, *sums), folder)
    if not all(totals.get.values()):
        return []

    def llr_component(class_col: str) -> Column:
        expected = (
            (col("toxic") + col("clean"))
            * totals.get[class_col]
            / sum(totals.get.values())
        )
        return coalesce(col(class_col) * log(col(class_col) / expected), lit(0.0))

    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    term_counts = (
        word_counts.withColumn("term", explode(array(word, *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sums)
    )
    llr = llr_component("toxic") + llr_component("clean")
    significant_terms = term_counts.filter(
        (llr_component("toxic") > 0) & (llr >= _MIN_LLR_SCORE)
    )
    most_specific_first = [col("term").endswith("*"), F.length("term").desc(), "term"]
    return [
        row.term
        for row in significant_terms.orderBy(llr.desc(), *most_specific_first).take(
            limit
        )
    ]


def _drop_overlapping_terms(
    seed_lexicon: Lexicon, candidates: Iterable[str]
) -> list[str]:
    """Drop candidates that match any word already matched by a seed term or a previously selected candidate."""
    seen_patterns = [
        pattern for _, pattern in seed_lexicon.patterns(seed_lexicon.weights)
    ]
    selected_terms = []
    for term, pattern in seed_lexicon.patterns(candidates):
        if not any(
            pattern.startswith(other) or other.startswith(pattern)
            for other in seen_patterns
        ):
            seen_patterns.append(pattern)
            selected_terms.append(term)
    return selected_terms


def _fit_term_weights(lexicon: Lexicon, examples: DataFrame) -> ToxicityModel:
    """Fit term weights by maximum likelihood. An L1 penalty on weight changes keeps most candidates at 0."""
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}

    def compute_term_rates(text: str) -> list[tuple[int, float]]:
        factor = density_factor(text)
        return [
            (term_to_id[term], count * factor)
            for term, count in Counter(lexicon.terms_in(text)).items()
        ]

    def match_terms(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct({"term": pa.int32(), "rate": pa.float64()})
        return pa.array(
            map(compute_term_rates, as_strings(texts)), pa.list_(entry_type)
        )

    matches = apply_text_udf(
        match_terms, "array<struct<term: int, rate: double>>", "text"
    )
    match_table = (
        examples.select("doc_id", "label", matches.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    labels, matches = (
        match_table["label"].to_numpy(),
        match_table["found"].combine_chunks(),
    )
    row_ids = pc.list_parent_indices(matches).to_numpy()
    term_ids, rates = (values.to_numpy() for values in matches.flatten().flatten())
    prior = np.array(list(lexicon.weights.values()))
    model = ToxicityModel()

    def compute_gradient(params: Weights) -> Weights:
        """Return the gradient with respect to ``params``, which are squared to keep the weights non-negative."""
        weights = np.square(params["terms"])
        density = np.bincount(row_ids, weights[term_ids] * rates, len(labels))
        d_density = (model.chance_toxic(density) - labels) * model.slope / (1 + density)
        grad = np.bincount(
            term_ids, d_density[row_ids] * rates, len(prior)
        ) + _WEIGHT_PENALTY * np.sign(weights - prior)
        return {"terms": 2 * params["terms"] * grad}

    params = minimize_adam(
        {"terms": np.sqrt(np.maximum(prior, _MIN_WEIGHT))},
        compute_gradient,
        steps=400,
        rate=0.03,
    )["terms"]
    weights = zip(lexicon.weights, np.square(params).round(2).tolist())
    retained_weights = {
        term: weight for term, weight in weights if weight >= _MIN_WEIGHT
    }
    return ToxicityModel(Lexicon(retained_weights, lexicon.exceptions))
