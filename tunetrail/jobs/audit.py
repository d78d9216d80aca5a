"""Pre-load validation of landing zone data against the tables' key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tunetrail.plans.integrity import (
    compute_candidate_key_stats,
    count_violations,
    list_violations,
)
from tunetrail.schemas import BIGINT, STORED_TABLES, TEXT, TableSpec, record
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.scratch import materialize
from tunetrail.sources.warehouse import Warehouse

KEY_VIOLATIONS = TableSpec(
    "key_violations",
    record(table_name=TEXT, rule=TEXT, key=ArrayType(TEXT), copies=BIGINT),
    key=("table_name", "rule", "key"),
)


def audit_landing(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Record null, duplicate and already stored keys in the landing data, and return the counts per table."""

    def read_table(spec: TableSpec) -> DataFrame:
        return (
            warehouse.table(spec).read()
            if spec in STORED_TABLES
            else landing.read(spec)
        )

    key_stats = materialize(compute_candidate_key_stats(read_table))
    warehouse.table(KEY_VIOLATIONS).replace(list_violations(key_stats))
    return count_violations(key_stats)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the unfiltered landing data against the key constraints of all seven tables."""
    return audit_landing(
        LandingZone(spark, data_dir), Warehouse.branch(spark, data_dir)
    )
