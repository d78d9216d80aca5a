"""Helpers for starting streaming queries and replaying stored tables through them.

Checkpoints are stored under ``<warehouse>/checkpoints``, next to the output tables. Table loads are
numbered by micro-batch ID, so a checkpoint and its tables are only valid together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunetrail.schemas import TableSpec
from tunetrail.session import run_concurrently
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import working_folder
from tunetrail.sources.warehouse import Warehouse

# Called with the micro-batch DataFrame, its batch ID, and a scratch directory scoped to that batch.
BatchHandler = Callable[[DataFrame, int, str], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``, or processes available data and stops if unset.

    Unless the session configures a state store provider, RocksDB is used so that state is not limited by memory.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    )
    conf = warehouse.spark.conf
    if conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_SETTING)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. A batch may be retried after a failure."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(warehouse.spark, name) as folder:
            handler(batch_df, batch_id, folder)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), warehouse, name, interval
    )


def split_by_time(
    df: DataFrame, timestamp_col: str, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` consecutive time ranges with roughly equal row counts."""
    seconds = unix_seconds(timestamp_col).alias("seconds")
    probabilities = [i / num_splits for i in range(1, num_splits)]
    boundaries = set(
        df.select(seconds).approxQuantile("seconds", probabilities, 0.01)
        if probabilities
        else []
    )
    split_index = sum(
        ((seconds > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.filter(split_index == i) for i in range(len(boundaries) + 1)]


def split_by_hash(
    df: DataFrame, key: Sequence[str], num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` DataFrames by key hash, to simulate late and out-of-order data."""
    split_index = pmod(xxhash64(*key), lit(num_splits))
    return [df.filter(split_index == i) for i in range(num_splits)]


def replay(
    spark: SparkSession,
    splits_by_table: Mapping[TableSpec, Sequence[DataFrame]],
    start_stream: Callable[[LandingZone], StreamingQuery],
) -> None:
    """Write the tables to a landing zone one split at a time, running the stream to completion after each split."""
    with working_folder(spark, "landing") as folder:
        landing = LandingZone(spark, folder)
        for i in range(max(map(len, splits_by_table.values()))):
            current_splits = {
                spec: splits[i]
                for spec, splits in splits_by_table.items()
                if i < len(splits)
            }
            run_concurrently(
                spark,
                (
                    partial(landing.deliver, spec, df)
                    for spec, df in current_splits.items()
                ),
            )
            start_stream(landing).awaitTermination()


def replay_unordered(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    start_stream: Callable[[LandingZone, Warehouse], StreamingQuery],
    num_splits: int,
) -> Warehouse:
    """Replay tables from ``data_dir`` out of order into a branch of that warehouse, and return the branch."""
    warehouse = Warehouse.branch(spark, data_dir)
    splits_by_table = {
        spec: split_by_hash(warehouse.read(spec), spec.key, num_splits)
        for spec in specs
    }
    replay(spark, splits_by_table, lambda landing: start_stream(landing, warehouse))
    return warehouse
