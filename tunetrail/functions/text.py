"""String helpers for IDs, comma-separated lists and release dates. String comparisons are always exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

# Delimiter for featured artists and genres in tables that store them as a single string.
LIST_SEPARATOR = ", "


def non_empty(text: Column | str) -> Column:
    """Return true if the string is neither null nor empty, and false otherwise."""
    column = col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def join_list(values: Column | str) -> Column:
    """Join the non-null values of an array into one string. A null or empty array yields ``''``."""
    return coalesce(array_join(values, LIST_SEPARATOR), lit(""))


def genre_tokens(genre_text: Column | str) -> Column:
    """Split a genre string on each comma and any whitespace after it, keeping empty and duplicate tokens."""
    return split(genre_text, r"(?U),\s*")


def clean_genre_tokens(genre_text: Column | str) -> Column:
    """Return the distinct, non-empty tokens of a genre string, with surrounding whitespace trimmed."""
    trimmed = transform(
        genre_tokens(genre_text), lambda t: regexp_replace(t, r"(?U)\A\s+|\s+\z", "")
    )
    return array_distinct(array_remove(trimmed, ""))


def release_decade(release_date: Column) -> Column:
    """Return the decade (e.g. ``'1990s'``) of a date with year, month or day precision, else ``'unknown'``."""
    has_year = release_date.rlike(r"\A(?!0000)\d{4}(?:-\d\d){0,2}\z")
    return when(has_year, concat(substring(release_date, 1, 3), lit("0s"))).otherwise(
        "unknown"
    )
