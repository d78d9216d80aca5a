"""A weighted lexicon of abusive terms, matched against normalized text with an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick

from tunetrail.llm.folding import normalize_texts

# Common English abusive terms that seed the lexicon, keyed by weight. A trailing * matches any suffix.
SEED_TERMS = {
    2.0: "kill yourself, go die, fuck you, piece of shit",
    1.0: "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecile*, moron, morons, moronic, scum, "
    "scumbag*, shithead*, slut, sluts, whore, whores",
    0.5: "clown, disgusting, dumb, jerk, loser, losers, pathetic, shut up, stupid, trash, ugly, worthless",
}
# Allowlist of benign phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
    "ugly duckling",
)

# Added to each text's word count so that a single mild term does not flag a short text.
_SMOOTHING_WORDS = 100


def seed_weights() -> dict[str, float]:
    return {
        term: weight
        for weight, terms in SEED_TERMS.items()
        for term in terms.split(", ")
    }


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that match whole words, or prefixes if they end in ``*``, except inside an exception phrase."""

    weights: Mapping[str, float] = field(default_factory=seed_weights)
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    @staticmethod
    def patterns(phrases: Iterable[str]) -> list[tuple[str, str]]:
        """Return ``(phrase, search pattern)`` pairs, skipping phrases that contain no letters."""
        phrases = list(phrases)
        normalized = (
            (phrase, _merge_confusables(text))
            for phrase, text in zip(phrases, normalize_texts(phrases))
            if text.strip()
        )
        return [
            (phrase, text.rstrip() if phrase.endswith("*") else text)
            for phrase, text in normalized
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each pattern to its term, or None for an exception. If terms share a pattern, the highest weight wins."""
        automaton = ahocorasick.Automaton()
        for term, pattern in self.patterns(sorted(self.weights, key=self.weights.get)):
            automaton.add_word(pattern, (pattern, term))
        for _, pattern in self.patterns(self.exceptions):
            automaton.add_word(pattern, (pattern, None))
        automaton.make_automaton()
        return automaton

    def terms_in(self, normalized_text: str) -> list[str]:
        """Return non-overlapping term matches from left to right, preferring the highest weight at each position."""
        matches = []
        for last_index, (pattern, term) in (
            self._automaton.iter(_merge_confusables(normalized_text))
            if len(self._automaton)
            else ()
        ):
            start = last_index + 1 - len(pattern)
            matches.append((start, start + len(pattern.rstrip()), term))
        matches.sort(
            key=lambda match: (match[0], -self.weights.get(match[2], math.inf))
        )

        terms, last_match_end, exception_end = [], 0, 0
        for start, end, term in matches:
            if term is None:
                exception_end = max(exception_end, end)
            elif start >= last_match_end and end > exception_end:
                terms.append(term)
                last_match_end = end
        return terms


def density_factor(normalized_text: str) -> float:
    """Return the factor that converts a text's total matched weight to a smoothed density per 100 words."""
    return 100 / (normalized_text.count(" ") - 1 + _SMOOTHING_WORDS)


def _merge_confusables(normalized_text: str) -> str:
    """Map ``l`` to ``i`` for matching, since ``1`` and ``I`` can be substituted for either letter."""
    return normalized_text.replace("l", "i")
