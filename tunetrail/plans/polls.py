"""Flatten landed poll pages and reconcile them with the stored plays.

A page is one poll's list of a listener's latest plays, and an item is one element of that list. An item
is valid if it has a track id and a parseable timestamp. Consecutive pages overlap, and a page can land twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    unix_millis,
    when,
    zip_with,
)

from tunetrail.functions.text import non_empty
from tunetrail.functions.times import DAY, instant_of, to_micros, whole_units_between
from tunetrail.functions.tracks import track_columns
from tunetrail.operators.joins import anti_join, find_hot_keys, lookup, union_by_name
from tunetrail.operators.ranking import top_n_per_key
from tunetrail.operators.sequences import with_preceding_max
from tunetrail.plans.history import with_played_instant
from tunetrail.schemas import PLAYS, RECENT_PLAYS
from tunetrail.sources.warehouse import read_tables

# Each poll returns at most PAGE_SIZE plays from within the LOOKBACK window.
PAGE_SIZE = 50
LOOKBACK = DAY


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item, with a zero-based ``item_pos`` and flattened track details."""
    page_cols = [name for name in pages.columns if name not in ("poll_id", "items")]
    played_at = col("item.played_at")
    return pages.select("*", posexplode("items").alias("item_pos", "item")).select(
        "poll_id",
        "item_pos",
        *page_cols,
        played_at,
        instant_of(played_at).alias("played_instant"),
        *track_columns(col("item.track")),
    )


def latest_repeat(items: Column) -> Column:
    """Return the latest timestamp whose ``played_at`` string is duplicated among a page's valid items, or null if none is."""
    sorted_played_at = sort_array(
        F.filter(items, lambda item: non_empty(item["track"]["id"]))["played_at"]
    )
    duplicates = zip_with(
        sorted_played_at,
        F.slice(sorted_played_at, 2, size(items)),
        lambda value, next_value: when(value == next_value, value),
    )
    return array_max(transform(duplicates, instant_of))


def rejection_reason() -> Column:
    """Return the reason a row from :func:`explode_page_items` cannot be loaded, or null if it is valid."""
    return (
        when(~non_empty("track_id"), "no_track_id")
        .when(col("played_at").isNull(), "no_time")
        .when(col("played_instant").isNull(), "bad_time")
    )


def extract_polled_plays(pages: DataFrame) -> DataFrame:
    """Extract the timestamp and track id of each valid item, avoiding a read of the other track fields."""
    plays = arrays_zip(
        col("items.played_at").alias("played_at"),
        col("items.track.id").alias("track_id"),
    )
    items = pages.select(
        "poll_id",
        "listener_id",
        "polled_at",
        posexplode(plays).alias("item_pos", "play"),
    )
    flattened = items.select(
        "poll_id",
        "item_pos",
        "listener_id",
        "polled_at",
        "play.played_at",
        "play.track_id",
    )
    return with_played_instant(flattened.filter(non_empty("track_id")))


def list_page_plays(pages: DataFrame) -> DataFrame:
    """Return the flattened items that have a track id, deduplicating pages that landed more than once."""
    return (
        explode_page_items(pages)
        .filter(non_empty("track_id"))
        .drop("polled_at")
        .distinct()
    )


def compute_high_water_marks(plays: DataFrame) -> DataFrame:
    """Return each listener's high-water mark, the timestamp of their latest stored play, as ``mark_instant``."""
    return (
        with_played_instant(plays)
        .groupBy("listener_id")
        .agg(F.max("played_instant").alias("mark_instant"))
    )


def join_listener_attributes(
    df: DataFrame, attributes: DataFrame, pages: DataFrame
) -> DataFrame:
    """Left join listener ``attributes`` to rows derived from ``pages``, salting skewed listener ids."""
    return lookup(
        df, attributes, "listener_id", "left", hot=find_hot_keys(pages, "listener_id")
    )


def is_after_high_water_mark(timestamp_col: str = "played_instant") -> Column:
    """Return whether a timestamp is strictly later than ``mark_instant``; true if there is no high-water mark."""
    return col("mark_instant").isNull() | (col(timestamp_col) > col("mark_instant"))


def summarize_high_water_marks(plays: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the stored play count and high-water mark for every stored or polled listener.

    The mark is the latest parsed timestamp. UTC offsets and omitted fractional seconds mean it may not be the maximum string.
    """
    stored_plays = plays.withColumn("instant", instant_of(col("played_at")))
    marks = (
        union_by_name([stored_plays, pages.select("listener_id")])
        .groupBy("listener_id")
        .agg(
            count("played_at").alias("stored_plays"),
            F.max(struct("instant", "played_at")).alias("latest"),
        )
    )
    return marks.select(
        "listener_id",
        "stored_plays",
        col("latest.instant").alias("mark_instant"),
        when(col("latest.instant").isNotNull(), col("latest.played_at")).alias(
            "mark_text"
        ),
    )


def find_conflicting_keys(items: DataFrame) -> DataFrame:
    """Find play keys among valid items that are duplicated within a page or map to more than one track.

    The same play appearing in several overlapping pages is not a conflict.
    """
    key_cols = ["listener_id", "played_at", "played_instant"]
    item_counts = (
        items.select(*key_cols, "poll_id", "item_pos", "track_id")
        .distinct()
        .groupingSets(
            [[*key_cols, "poll_id"], [*key_cols, "track_id"]],
            *key_cols,
            "poll_id",
            "track_id",
        )
        .agg(count("*").alias("items"))
    )
    key_stats = item_counts.groupBy(*key_cols).agg(
        count("poll_id").alias("page_count"),
        F.max(when(col("poll_id").isNotNull(), col("items"))).alias("max_in_page"),
        count("track_id").alias("track_count"),
    )
    return key_stats.filter((col("max_in_page") > 1) | (col("track_count") > 1))


def report_key_conflicts(pages: DataFrame, plays: DataFrame) -> DataFrame:
    """Return conflicting keys and whether each blocks a load; only items after the high-water mark are validated."""
    conflicts = lookup(
        find_conflicting_keys(extract_polled_plays(pages)),
        compute_high_water_marks(plays),
        "listener_id",
        "left",
    )
    return conflicts.withColumn("blocks_load", is_after_high_water_mark()).drop(
        "played_instant", "mark_instant"
    )


def find_late_plays(pages: DataFrame, plays: DataFrame) -> DataFrame:
    """Find polled plays at or before the listener's high-water mark that were never stored, with their lag behind it."""
    polled_plays = (
        extract_polled_plays(pages)
        .groupBy("listener_id", "played_at", "played_instant", "track_id")
        .agg(F.min("polled_at").alias("first_polled_at"))
    )
    late_candidates = join_listener_attributes(
        polled_plays, compute_high_water_marks(plays), pages
    ).filter(~is_after_high_water_mark())
    # Polls cover only the last few days, so most of the history can be filtered out before the join.
    recent_plays = plays.filter(
        col("played_at") >= polled_plays.select(F.min("played_at")).scalar()
    )
    return anti_join(late_candidates, recent_plays, PLAYS.key).select(
        "listener_id",
        "played_at",
        "track_id",
        "first_polled_at",
        whole_units_between(
            "played_instant", "mark_instant", timedelta(milliseconds=1)
        ).alias("behind_ms"),
    )


def select_recent_plays(
    pages: DataFrame, lookback: timedelta = LOOKBACK, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each listener's latest ``limit`` plays within ``lookback`` of their last poll."""
    last_polls = pages.groupBy("listener_id").agg(F.max("polled_at").alias("until"))
    bounds = last_polls.withColumn(
        "after", timestamp_micros(unix_micros("until") - to_micros(lookback))
    )
    plays = (
        extract_polled_plays(pages)
        .select("listener_id", "played_at", "played_instant", "track_id")
        .distinct()
    )
    played_instant = col("played_instant")
    recent_plays = join_listener_attributes(plays, bounds, pages).filter(
        (played_instant > col("after")) & (played_instant <= col("until"))
    )
    ranked = top_n_per_key(
        recent_plays,
        ["listener_id"],
        [played_instant.desc(), "played_at", "track_id"],
        limit,
        "recency_rank",
    )
    return ranked.select(
        "listener_id",
        "recency_rank",
        "played_at",
        "track_id",
        unix_millis("after").alias("after_ms"),
    )


def compute_poll_metrics(
    pages: DataFrame, plays: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the items in each poll that are newer than the listener's stored plays and earlier polls.

    A full page whose oldest item is still new indicates a coverage gap. ``gap_sec`` is the length of
    that gap, during which plays may have been missed.
    """
    poll_timestamps = pages.select(
        "poll_id", "listener_id", "polled_at", col("items.played_at").alias("texts")
    ).distinct()
    polls = poll_timestamps.select(
        "poll_id",
        "listener_id",
        "polled_at",
        coalesce(array_size("texts"), lit(0)).alias("item_count"),
        coalesce(array_compact(transform("texts", instant_of)), array()).alias(
            "instants"
        ),
    ).withColumn("latest", array_max("instants"))
    polls = with_preceding_max(
        polls, "listener_id", ["polled_at", "poll_id"], "latest", "polled_until"
    )

    known_until = greatest("mark_instant", "polled_until")
    earliest = array_min("instants")
    new_instants = F.filter(
        "instants", lambda instant: known_until.isNull() | (instant > known_until)
    )
    has_gap = (col("item_count") >= page_size) & (earliest > known_until)
    return join_listener_attributes(
        polls, compute_high_water_marks(plays), pages
    ).select(
        "poll_id",
        "listener_id",
        "item_count",
        known_until.alias("known_until"),
        size(new_instants).alias("fresh_items"),
        when(
            has_gap, whole_units_between(known_until, earliest, timedelta(seconds=1))
        ).alias("gap_sec"),
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's high-water mark, from which the next incremental load resumes."""
    return summarize_high_water_marks(
        *read_tables(spark, data_dir, PLAYS, RECENT_PLAYS)
    )


def duplicate_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting play keys in the landed pages, flagging those that block a load."""
    return report_key_conflicts(*read_tables(spark, data_dir, RECENT_PLAYS, PLAYS))


def late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving plays that the high-water mark filters out even though they were never stored."""
    return find_late_plays(*read_tables(spark, data_dir, RECENT_PLAYS, PLAYS))


def recent_lookback_plays(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = LOOKBACK,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return each listener's latest plays before their last poll (by default, up to 50 within one day)."""
    return select_recent_plays(
        *read_tables(spark, data_dir, RECENT_PLAYS), lookback, limit
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's new item count and any gap where the page size limit may have caused missed plays."""
    return compute_poll_metrics(*read_tables(spark, data_dir, RECENT_PLAYS, PLAYS))
