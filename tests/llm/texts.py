"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import frame
from tunetrail.llm.made_up import prose

DOCUMENT_SCHEMA = "doc_id long, text string"
LONG_TEXT = prose(Random(0), 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "É́ \U0001f3b5   漢字\x00 İß",
    "same " * 400,
    LONG_TEXT,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
