"""A deduplicated feed that holds each polled play exactly once, even with repeated or late-arriving pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunetrail.plans.polls import extract_polled_plays
from tunetrail.schemas import BIGINT, TIMESTAMP, RECENT_PLAYS, TEXT, TableSpec, record
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.warehouse import Warehouse
from tunetrail.streaming.runner import replay_unordered, start

PLAY_FEED = TableSpec(
    "play_feed",
    record(listener_id=BIGINT, played_at=TEXT, track_id=TEXT, played_instant=TIMESTAMP),
    key=("listener_id", "played_at", "track_id"),
)


def get_feed_path(warehouse: Warehouse) -> str:
    """Return the feed's folder, which other streams can read as a file source."""
    return f"{warehouse.root}/{PLAY_FEED.name}"


def start_feed(
    landing: LandingZone, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that deduplicates plays and appends them to the feed.

    There is no watermark because a play can arrive arbitrarily late, so the state store retains every key.
    """
    plays = (
        extract_polled_plays(landing.stream(RECENT_PLAYS))
        .select(*PLAY_FEED.columns)
        .dropDuplicates(list(PLAY_FEED.key))
    )
    writer = plays.writeStream.format("parquet").option(
        "path", get_feed_path(warehouse)
    )
    return start(writer, warehouse, PLAY_FEED.name, interval)


def read_feed(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(PLAY_FEED.schema).parquet(
        get_feed_path(warehouse)
    )


def stream_distinct_plays(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Replay the overlapping polls out of order and return the deduplicated feed."""
    return read_feed(
        replay_unordered(spark, data_dir, [RECENT_PLAYS], start_feed, parts)
    )
