"""Normalize obfuscated text: case, accents, homoglyphs, invisible characters and leetspeak."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

from tunetrail.llm.batches import code_points, sizes_to_offsets

# Cyrillic, Greek and phonetic letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "ВΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "l": "ӏłŁʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟøØᴏ",
    "p": "рРρΡᴘ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "ν",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SUBSTITUTIONS |= {"$": "s", "@": "a", "!": "i"}

_DROPPED = 0
_BETWEEN_TEXTS = ord("\n")
_SPACE = ord(" ")
_MAX_NORMALIZED_CODE_POINT = 0x1FFFF


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table from each code point to its context-independent normalized form."""
    glyph_to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalize_char(character: str) -> int:
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            return _DROPPED
        base = (
            glyph_to_latin.get(character) or unicodedata.normalize("NFKD", character)[0]
        )
        base = glyph_to_latin.get(base, base).lower()[0]
        return ord(base) if base.isalpha() or base in LEET_SUBSTITUTIONS else _SPACE

    return np.array(
        [normalize_char(chr(code)) for code in range(_MAX_NORMALIZED_CODE_POINT + 1)],
        np.uint32,
    )


def normalize_texts(texts: list[str]) -> list[str]:
    """Normalize each text to plain lowercase words separated by single spaces, with a leading and trailing space."""
    codes = _build_normalization_table().take(
        code_points("".join(f" {text}  " for text in texts)), mode="clip"
    )
    codes[sizes_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = _BETWEEN_TEXTS
    codes = codes[codes != _DROPPED]
    _decode_leetspeak(codes)
    is_space = codes == _SPACE
    codes = codes[~(is_space & np.roll(is_space, 1))]
    return codes.tobytes().decode("utf-32-le").split("\n")[:-1]


def _decode_leetspeak(codes: np.ndarray) -> None:
    """Replace digits and symbols in place: with letters if they are part of a word, otherwise with spaces.

    A run between two letters is decoded in full. At a word boundary, only digits and dollar signs in runs of up to
    two characters are decoded, while ``@`` and ``!`` are treated as punctuation.
    """
    positions = np.flatnonzero((codes > _SPACE) & (codes < ord("a")))
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    run_lengths = np.diff(run_starts, append=len(positions))
    after_letter = np.repeat(codes[positions[run_starts] - 1] > _SPACE, run_lengths)
    before_letter = np.repeat(
        codes[positions[run_starts] + run_lengths] > _SPACE, run_lengths
    )

    symbols = codes[positions]
    valid_at_boundary = (symbols >= ord("0")) & (symbols <= ord("9")) | (
        symbols == ord("$")
    ) & np.repeat(run_lengths <= 2, run_lengths)
    in_word = after_letter & before_letter | valid_at_boundary & (
        after_letter | before_letter
    )
    leet_table = np.array(
        [ord(LEET_SUBSTITUTIONS.get(chr(code), " ")) for code in range(ord("a"))]
    )
    codes[positions] = np.where(in_word, leet_table[symbols], _SPACE)
