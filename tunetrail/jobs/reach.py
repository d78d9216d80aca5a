"""Persisted daily sketches for estimating reach over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType

from tunetrail.plans.estimates import (
    estimate_trailing_reach,
    merge_sketches,
    sketch_days,
)
from tunetrail.schemas import BIGINT, PLAYS, TableSpec, record
from tunetrail.sources.tables import IncrementalAggregate
from tunetrail.sources.warehouse import Warehouse

DAILY_REACH = TableSpec(
    "daily_reach",
    record(
        play_date=DateType(),
        play_count=BIGINT,
        listeners=BinaryType(),
        tracks=BinaryType(),
    ),
    key=("play_date",),
)


def update_daily_reach(warehouse: Warehouse) -> DataFrame:
    """Merge the plays loaded since the last update into the daily sketches and return all rows, one per date.

    Previously processed plays are never reread, even when new plays arrive for a date that already has a sketch.
    """
    daily_sketches = IncrementalAggregate(
        warehouse.table(DAILY_REACH), merge_sketches, max_loads=1
    )
    daily_sketches.follow(warehouse.table(PLAYS), sketch_days)
    return daily_sketches.read()


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily sketches and use them to estimate distinct listeners and tracks per trailing 28-day window."""
    return estimate_trailing_reach(
        update_daily_reach(Warehouse.branch(spark, data_dir))
    )
