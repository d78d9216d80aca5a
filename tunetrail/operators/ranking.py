"""Per-key and global row ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tunetrail.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most ``n`` rows
    of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, avoiding the single-task sort of an unpartitioned window.

    The rows are range-partitioned, sorted and materialized. A row's number is its position within its
    partition plus the row count of all preceding partitions.
    """
    sorted_df = df.orderBy(*order_by).select(
        "*",
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_serial"),
    )
    sorted_df = materialize(sorted_df)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    offset = lit(offsets).cast("array<long>")[col("_range")]
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )
