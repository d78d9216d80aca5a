"""A plays table partitioned by UTC date that supports late-arriving data.

The main load relies on a high-water mark, whereas this table merges by key. Partitioning keeps that
cheap: a merge reads only the partitions of the incoming plays and adds files only to those with new plays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date
from pyspark.sql.types import DateType, StructField, StructType

from tunetrail.functions.times import instant_of, utc_date
from tunetrail.operators.joins import anti_join, union_by_name
from tunetrail.plans.history import count_plays, with_played_instant
from tunetrail.plans.polls import extract_polled_plays
from tunetrail.schemas import PLAYS, RECENT_PLAYS, TableSpec
from tunetrail.sources import folders
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse

PLAYS_BY_DATE = TableSpec(
    "plays_by_date",
    StructType([*PLAYS.schema.fields, StructField("play_date", DateType())]),
    PLAYS.key,
)
UNDATED_PLAYS = TableSpec("undated_plays", PLAYS.schema, PLAYS.key)


@dataclass(frozen=True)
class PartitionedPlays:
    """The ``plays_by_date/play_date=<date>`` partitions of a warehouse.

    Writes are idempotent: they insert only missing keys, so an interrupted write is completed by rerunning it.
    """

    warehouse: Warehouse

    @property
    def path(self) -> str:
        return f"{self.warehouse.root}/{PLAYS_BY_DATE.name}"

    def read(self) -> DataFrame:
        spark = self.warehouse.spark
        if not folders.exists(spark, self.path):
            return self.warehouse.table(PLAYS_BY_DATE).scan()
        return spark.read.schema(PLAYS_BY_DATE.schema).parquet(self.path)

    def catch_up(self) -> None:
        """Partition the plays loaded since the last call, routing unparseable timestamps to ``undated_plays``.

        That table is written last, under the latest load number of the plays table, so it acts as the checkpoint.
        """
        plays_table = self.warehouse.table(PLAYS)
        undated_table = self.warehouse.own_table(UNDATED_PLAYS)
        if new_loads := plays_table.loads(first=undated_table.next_load()):
            loaded_plays = plays_table.scan(*(load.path for load in new_loads))
            self._append(
                self._absent(_with_play_date(with_played_instant(loaded_plays)))
            )
            invalid_plays = loaded_plays.filter(instant_of(col("played_at")).isNull())
            undated_table.append(
                anti_join(invalid_plays, undated_table.read(), PLAYS.key),
                new_loads[-1].number,
            )

    def merge(self, pages: DataFrame) -> DataFrame:
        """Insert and return the polled plays with new keys. Duplicate keys resolve to the minimum ``track_id``."""
        plays_by_key = _with_play_date(extract_polled_plays(pages)).groupBy(
            *PLAYS.key, "play_date"
        )
        added_plays = materialize(
            self._absent(plays_by_key.agg(F.min("track_id").alias("track_id")))
        )
        self._append(added_plays)
        return added_plays

    def _absent(self, df: DataFrame) -> DataFrame:
        if not folders.exists(self.warehouse.spark, self.path):
            return df
        epoch_day = unix_date("play_date").alias("day")
        affected_days = [row.day for row in df.select(epoch_day).distinct().collect()]
        return anti_join(
            df, self.read().filter(epoch_day.isin(affected_days)), PLAYS.key
        )

    def _append(self, df: DataFrame) -> None:
        # Rebalance to avoid small files while still splitting skewed dates across several tasks.
        rebalanced = df.select(*PLAYS_BY_DATE.columns).hint("rebalance", "play_date")
        rebalanced.write.partitionBy("play_date").parquet(self.path, mode="append")


def _with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", utc_date("played_instant"))


def summarize_by_date(plays: DataFrame, added_plays: DataFrame) -> DataFrame:
    """Count total plays, newly added plays, distinct listeners and distinct tracks per date."""
    partial_aggregates = [
        count_plays(plays, "play_date", "listener_id"),
        plays.select("play_date", "track_id").distinct(),
        count_plays(added_plays, "play_date").withColumnRenamed(
            "play_count", "added_plays"
        ),
    ]
    return (
        union_by_name(partial_aggregates)
        .groupBy("play_date")
        .agg(
            F.sum("play_count").alias("play_count"),
            coalesce(F.sum("added_plays"), lit(0)).alias("added_plays"),
            count("listener_id").alias("listener_count"),
            count("track_id").alias("track_count"),
        )
    )


def update_dated_plays(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Sync the partitioned table with the stored plays, merge in the polled plays, and summarize each date."""
    table = PartitionedPlays(warehouse)
    table.catch_up()
    added_plays = table.merge(landing.read(RECENT_PLAYS))
    return summarize_by_date(table.read(), added_plays)


def merge_plays_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored plays by date, merge in the polled plays by key, and summarize each date."""
    return update_dated_plays(
        LandingZone(spark, data_dir), Warehouse.branch(spark, data_dir)
    )
