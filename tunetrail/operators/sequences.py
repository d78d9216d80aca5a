"""Skew-resistant window and sessionization operators over time-ordered events.

A window partitioned by key alone would sort a hot key's entire history in one task. These operators
work within short time buckets and then combine the buckets using a few rows from each, so the number
of rows a key sends to one task is bounded by the time range rather than by its total event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lead, row_number, struct, when

from tunetrail.functions.times import HOUR, to_micros, micros_between, period_index


def with_next_events(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    lead_cols: Sequence[str],
    depth: int = 1,
    bucket_duration: timedelta = HOUR,
) -> DataFrame:
    """Add ``next_1`` to ``next_<depth>``: structs holding the ``lead_cols`` of the key's next events.

    ``order_by`` must start with a timestamp column and have no ties. The structs are null past the last event.
    """
    lead_struct = struct(*lead_cols)
    bucket_window = Window.partitionBy(
        key, period_index(order_by[0], bucket_duration)
    ).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)

    def build_leads(window):
        return {
            f"next_{offset}": lead(lead_struct, offset).over(window)
            for offset in range(1, depth + 1)
        }

    with_leads = events.withColumns(
        {
            **build_leads(bucket_window),
            "_opens": row_number().over(bucket_window) <= depth,
        }
    )
    with_leads = with_leads.withColumn("_closes", col(f"next_{depth}").isNull())
    boundary_rows = with_leads.filter(col("_opens") | col("_closes")).withColumns(
        build_leads(key_window)
    )
    return (
        with_leads.filter(~col("_closes"))
        .unionByName(boundary_rows.filter("_closes"))
        .drop("_opens", "_closes")
    )


def with_preceding_max(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_duration: timedelta = HOUR,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the key's earlier events, or null if there are none.

    ``order_by`` must start with a timestamp column and have no ties.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = (
        Window.partitionBy(key).orderBy("_stretch").rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(key, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    bucketed = events.withColumn("_stretch", period_index(order_by[0], bucket_duration))
    prior_buckets_max = (
        bucketed.groupBy(key, "_stretch")
        .agg(F.max(value_col).alias("_peak"))
        .select(key, "_stretch", F.max("_peak").over(key_window).alias("_carried"))
    )
    return bucketed.join(prior_buckets_max, [key, "_stretch"]).select(
        *events.columns,
        greatest("_carried", F.max(value_col).over(bucket_window)).alias(output_col),
    )


def aggregate_time_slots(
    events: DataFrame, key: str, timestamp_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events into one interval per key and ``slot``, with ``started_at``, ``ended_at`` and ``events``.

    A slot is ``max_gap`` long, so no gap within it can end a session, and sessionization can use its
    interval in place of the individual events.
    """
    return events.groupBy(key, period_index(timestamp_col, max_gap).alias("slot")).agg(
        F.min(timestamp_col).alias("started_at"),
        F.max(timestamp_col).alias("ended_at"),
        count("*").alias("events"),
    )


def assign_session_numbers(
    intervals: DataFrame, key: str, max_gap: timedelta
) -> DataFrame:
    """Add a 1-based ``session_no``, shared by intervals that overlap or are at most ``max_gap`` apart.

    The intervals are time slots or existing sessions, so each key has at most one per ``max_gap``.
    """
    key_window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        micros_between(max_prior_end, "started_at") <= to_micros(max_gap), 0
    ).otherwise(1)
    session_no = F.sum("_opens").over(key_window)
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_no", session_no.cast("int"))
        .drop("_opens")
    )
