"""Generate synthetic filler text for the labelled examples used to train the starter models."""

from __future__ import annotations

from random import Random

_COMMON_WORDS = "a and as at by de der die en et for in is it la le me of on or that the to und was with y".split()
_ONSETS = (
    "b c ch d f g h j k l ll m n p qu r s sch sh st t th v w wh x z".split() + [""] * 8
)
_RHYMES = (
    "a an at e ea ed en er es i in ing ion o on or ot ou u um y nd nt é ö ñ".split()
)


def word(rng: Random) -> str:
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_RHYMES)
        for _ in range(rng.choice((1, 1, 2, 2, 3, 4)))
    )


def prose(rng: Random, n_words: int) -> str:
    words = (
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word(rng)
        for _ in range(n_words)
    )
    return " ".join(
        token + rng.choices(("", ",", "."), (12, 1, 1))[0] for token in words
    )
