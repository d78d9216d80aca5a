"""Primary-key and foreign-key checks, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    isnull,
    lit,
    when,
)

from tunetrail.operators.joins import union_by_name


class KeyCheck(NamedTuple):
    """A uniqueness check on the ``key`` columns, both within ``candidates`` and against ``stored``."""

    name: str
    key: Sequence[str]
    candidates: DataFrame
    stored: DataFrame


def compute_key_stats(checks: Iterable[KeyCheck]) -> DataFrame:
    """Return one row per ``check`` and distinct candidate ``key``, with ``copies``, ``has_null`` and ``is_stored``.

    Keys are cast to string arrays so that all checks share a single aggregation.
    """
    key_dfs = []
    for check in checks:
        casts_sql = ", ".join(f"CAST({name} AS STRING)" for name in check.key)
        columns = lit(check.name).alias("check"), expr(f"array({casts_sql}) AS key")
        key_dfs.append(check.candidates.select(*columns, lit(False).alias("is_stored")))
        key_dfs.append(check.stored.select(*columns, lit(True).alias("is_stored")))

    candidate_count = count_if(~col("is_stored")).alias("copies")
    key_counts = (
        union_by_name(key_dfs)
        .groupBy("check", "key")
        .agg(candidate_count, F.max("is_stored").alias("is_stored"))
    )
    has_null = exists("key", isnull).alias("has_null")
    return key_counts.filter(col("copies") > 0).select(
        "check", "key", "copies", has_null, "is_stored"
    )


def violation_conditions() -> dict[str, Column]:
    """Return the violation predicate for each rule, evaluated on the output of :func:`compute_key_stats`."""
    return {
        "null_key": col("has_null"),
        "repeated_key": ~col("has_null") & (col("copies") > 1),
        "stored_key": col("is_stored"),
    }


def violation_aggregates() -> list[Column]:
    """Return aggregates over :func:`compute_key_stats` for the candidate row count and violations per rule."""
    conditions = violation_conditions()
    return [
        coalesce(F.sum("copies"), lit(0)).alias("candidate_rows"),
        coalesce(F.sum(when(conditions["null_key"], col("copies"))), lit(0)).alias(
            "null_key_rows"
        ),
        count_if(conditions["repeated_key"]).alias("repeated_keys"),
        count_if(conditions["stored_key"]).alias("stored_keys"),
    ]


def find_missing_parent_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return each non-null foreign key in ``column`` with no parent row, as ``missing_key`` with its ``row_count``."""
    key_counts = (
        child_df.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    missing_keys = key_counts.join(
        parent_df.select(column).distinct(), column, "left_anti"
    )
    return missing_keys.withColumnRenamed(column, "missing_key")
