"""Streaming ingest that treats each page as a separate load against its listener's current high-water mark.

Each listener's pages must arrive in poll order. The result does not depend on how they are grouped into
micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunetrail.functions.times import HOUR, period_index
from tunetrail.jobs.ingest import LOAD_ORDER, load_changes, stored_marks
from tunetrail.jobs.publishing import validate_and_publish
from tunetrail.operators.joins import (
    anti_join,
    find_hot_keys,
    lookup,
    semi_join,
    union_by_name,
)
from tunetrail.operators.sequences import with_preceding_max
from tunetrail.plans.ingest import (
    QUARANTINE,
    item_status,
    loaded_items,
    marked_items,
    repeats_a_new_time,
)
from tunetrail.plans.polls import is_after_high_water_mark
from tunetrail.schemas import (
    ARTIST_CATALOG,
    BIGINT,
    PLAYS,
    RECENT_PLAYS,
    TEXT,
    TableSpec,
    record,
)
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.runner import for_each_batch, split_by_time, replay

PAGE_FAILED = "page_failed"
PAGE_ORDER = ("polled_at", "poll_id")

# Plays loaded by the stream, each with the ID of its source poll.
STREAMED_PLAYS = TableSpec(
    "streamed_plays",
    record(listener_id=BIGINT, played_at=TEXT, track_id=TEXT, poll_id=BIGINT),
    key=PLAYS.key,
)


def summarize_pages(items_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``marked_items`` to one row per page, with its ``latest`` valid play timestamp.

    A page flagged ``failed_before`` must fail again. Otherwise it would pass once later pages advance the high-water
    mark past its duplicate timestamp, and a replay or late redelivery would load plays that the first run rejected.
    """
    group_cols = ["listener_id", *PAGE_ORDER, "mark_instant", "latest_repeat"]
    pages = (
        items_df.filter(isnull("unusable"))
        .groupBy(*group_cols)
        .agg(F.max("played_instant").alias("latest"))
    )
    failed_df = quarantine_df.filter(col("reason") == PAGE_FAILED).select(
        "poll_id", lit(True).alias("failed_before")
    )
    return pages.join(failed_df.distinct(), "poll_id", "left")


def resolve_page_marks(pages: DataFrame, folder: str) -> DataFrame:
    """Return each summarized page's effective high-water mark (``mark_instant``) and validation result (``passes``).

    A page fails if it has a duplicate timestamp after the mark, which depends on which earlier pages passed. Advancing
    the mark with the pages that pass unconditionally resolves nearly all listeners. If that makes a page with
    duplicates pass, the effect can cascade, so only those listeners have their pages with duplicates evaluated
    sequentially. A dependency chain of any length therefore takes at most two passes.
    """
    pages = materialize(_advance_marks(pages), folder)
    unresolved_df = pages.filter(
        isnull("failed_before") & isnull("reach") & is_after_high_water_mark("latest")
    )
    cascade_keys_df = unresolved_df.filter(_passes_validation()).select("listener_id")
    if not cascade_keys_df.isEmpty():
        cascade_keys_df = materialize(cascade_keys_df.distinct(), folder)
        resolved_df = semi_join(pages, cascade_keys_df, "listener_id").join(
            _compute_effective_marks(
                semi_join(unresolved_df, cascade_keys_df, "listener_id")
            ),
            "poll_id",
            "left",
        )
        resolved_df = resolved_df.withColumn(
            "mark_instant", greatest("mark_instant", "met")
        ).drop("met")
        pages = union_by_name(
            [
                anti_join(pages, cascade_keys_df, "listener_id"),
                _advance_marks(materialize(resolved_df, folder)),
            ]
        )
    return pages.select("poll_id", "mark_instant", _passes_validation().alias("passes"))


def _passes_validation() -> Column:
    return isnull("failed_before") & ~repeats_a_new_time()


def _advance_marks(pages: DataFrame) -> DataFrame:
    """Advance each page's high-water mark to the latest play (``reach``) of earlier pages that currently pass."""
    validated_df = pages.withColumn("reach", when(_passes_validation(), col("latest")))
    running_max_df = with_preceding_max(
        validated_df, "listener_id", PAGE_ORDER, "reach", "reached"
    )
    return running_max_df.withColumn(
        "mark_instant", greatest("mark_instant", "reached")
    ).drop("reached")


def _compute_effective_marks(pages: DataFrame) -> DataFrame:
    """Compute the high-water mark (``met``) before each page with duplicates, scanning across hours, then within each."""

    def advance_by_page(mark: Column, page: Column) -> Column:
        effective_mark = greatest(mark, page["mark_instant"])
        return greatest(
            effective_mark,
            when(page["latest_repeat"] <= effective_mark, page["latest"]),
        )

    def advance_by_hour(mark: Column, hour_pages: Column) -> Column:
        return aggregate(hour_pages, mark, advance_by_page)

    def explode_with_marks(
        array_col: str,
        initial_mark: Column,
        advance: Callable[[Column, Column], Column],
    ) -> Column:
        def append_next_mark(acc: Column, element: Column) -> Column:
            return array_append(acc, advance(element_at(acc, -1), element))

        marks = aggregate(
            array_col,
            array(initial_mark).cast("array<timestamp_ltz>"),
            append_next_mark,
        )
        return inline(arrays_zip(col(array_col), F.slice(marks, 1, size(array_col))))

    sorted_pages = sort_array(
        collect_list(struct(*PAGE_ORDER, "mark_instant", "latest_repeat", "latest"))
    )
    hours_df = pages.groupBy("listener_id", period_index("polled_at", HOUR)).agg(
        sorted_pages.alias("hour")
    )
    listeners_df = hours_df.groupBy("listener_id").agg(
        sort_array(collect_list("hour")).alias("hours")
    )
    hours_df = listeners_df.select(
        explode_with_marks("hours", lit(None), advance_by_hour).alias("hour", "met")
    )
    return hours_df.select(
        explode_with_marks("hour", col("met"), advance_by_page).alias("page", "met")
    ).select("page.poll_id", "met")


def ingest_pages(
    landing: LandingZone,
    warehouse: Warehouse,
    pages: DataFrame,
    number: int,
    folder: str,
) -> None:
    """Load micro-batch ``number``. Retries are idempotent, even after a failure between two writes."""
    items_df = materialize(
        marked_items(
            pages, stored_marks(warehouse), find_hot_keys(pages, "listener_id")
        ),
        folder,
    )
    page_marks_df = resolve_page_marks(
        summarize_pages(items_df, warehouse.table(QUARANTINE).read()), folder
    )
    joined_df = lookup(items_df.drop("mark_instant"), page_marks_df, "poll_id", "left")
    classified_df = materialize(
        joined_df.withColumn("status", item_status(when(~col("passes"), PAGE_FAILED))),
        folder,
    )

    order_cols = (*PAGE_ORDER, "played_instant", "item_pos")
    changes = load_changes(
        warehouse,
        classified_df,
        landing.read(ARTIST_CATALOG),
        folder,
        "poll_id",
        order_cols,
    )
    streamed_plays_df = (
        loaded_items(classified_df).select(*STREAMED_PLAYS.columns).distinct()
    )
    warehouse.own_table(STREAMED_PLAYS).append(streamed_plays_df, number)
    validate_and_publish(warehouse, changes, known_new=[PLAYS])


def start_ingest(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that loads incoming pages with their songs, artists and genres, and quarantines invalid records."""
    warehouse.create_missing(LOAD_ORDER)
    handler = partial(ingest_pages, landing, warehouse)
    return for_each_batch(
        landing.stream(RECENT_PLAYS), handler, warehouse, "ingest", interval
    )


def stream_ingest_polls(
    spark: SparkSession, data_dir: str, num_splits: int = 2
) -> DataFrame:
    """Replay the polls through the streaming ingest and return the appended plays with their poll IDs."""
    source = LandingZone(spark, data_dir)
    warehouse = Warehouse.branch(spark, data_dir)
    splits_by_table = {
        ARTIST_CATALOG: [source.read(ARTIST_CATALOG)],
        RECENT_PLAYS: split_by_time(source.read(RECENT_PLAYS), "polled_at", num_splits),
    }
    replay(spark, splits_by_table, lambda landing: start_ingest(landing, warehouse))
    return warehouse.own_table(STREAMED_PLAYS).read()
