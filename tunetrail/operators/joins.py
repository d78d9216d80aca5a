"""Skew-resistant joins, plus union and partitioning helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    grouping,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_SALT = "_salt"
_SALTS_PER_PARTITION = 4

# A key is hot if it reaches both the minimum share and the minimum row count in a sample.
_HOT_KEY_MIN_SHARE = 0.01
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 10


def find_hot_keys(rows: DataFrame, column: str) -> list:
    """Return the values of ``column`` (at most 100) that each account for at least 1% of the rows.

    Hot keys only affect how a join is partitioned, never its result, so a sample is enough to find them.
    """
    counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .rollup(column)
        .agg(count("*"), grouping(column))
    )
    top = (
        counts.toDF("value", "rows", "is_total")
        .orderBy(desc("rows"))
        .take(round(1 / _HOT_KEY_MIN_SHARE) + 1)
    )
    return [
        row.value
        for row in top
        if not row.is_total
        and row.rows >= max(_HOT_KEY_MIN_SHARE * top[0].rows, _MIN_SAMPLE_COUNT)
    ]


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Sequence = (),
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a salted inner or left equi-join that tolerates skewed keys in ``rows``.

    Spark broadcasts a side that is small enough. Otherwise the join is shuffled on the join key and a salt.
    Rows whose first key column has one of the ``hot`` values are spread over many salts, and the matching rows
    of ``other`` are replicated for each salt. Other keys are salted with one bit of their own hash, which does
    not affect matches but gives the join its own shuffles. Adaptive query execution (AQE) needs this to split
    a skewed partition, as it will not do so when an aggregation before or after the join shares the partitioning.

    A hot row's salt is a hash of its ``scatter_by`` columns. The default is all columns, which prevents column
    pruning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the key {keys} must have the same types on both sides, or its hashes would differ"
        )
    left_salt = right_salts = xxhash64(*keys).bitwiseAND(1)
    if hot:
        num_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(rows)
        is_hot = col(keys[0]).isin(*hot)
        hot_salt = pmod(xxhash64(*(scatter_by or rows.columns)), lit(num_salts))
        right_salts = explode(
            when(is_hot, sequence(lit(0), lit(num_salts - 1))).otherwise(
                array(left_salt)
            )
        )
        left_salt = when(is_hot | isnull(keys[0]), hot_salt).otherwise(left_salt)
    salted = rows.withColumn(_SALT, left_salt)
    return salted.join(other.withColumn(_SALT, right_salts), [*keys, _SALT], how).drop(
        _SALT
    )


def sort_for_compression(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort within partitions before a join so that equal strings are adjacent and the shuffle compresses well."""
    # The optimizer removes a sort directly below a join, but not one below a generator.
    return rows.sortWithinPartitions(*sort_cols).select(
        inline(array(struct(*rows.columns)))
    )


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``, key columns first. Null keys never match."""
    return lookup(rows, other, on, "left_anti")


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``other``, key columns first."""
    return lookup(rows, other, on, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return each row twice: once unchanged and once with the values of the two columns swapped."""
    swapped = struct(col(second_col).alias(first_col), col(first_col).alias(second_col))
    other_cols = [name for name in pairs.columns if name not in (first_col, second_col)]
    return pairs.select(
        inline(array(struct(first_col, second_col), swapped)), *other_cols
    )


def repartition_by_key(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by key into ``at_least`` partitions or more, before a step that multiplies the row count.

    The partition count is explicit because AQE sizes tasks by their input and would otherwise coalesce
    these partitions.
    """
    return rows.repartition(max(_get_shuffle_partitions(rows), at_least), *keys)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
