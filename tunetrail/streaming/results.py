"""A streaming result table that supports upserts and deletes across micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, StructType

from tunetrail.operators.joins import union_by_name
from tunetrail.operators.ranking import first_per_key
from tunetrail.schemas import BIGINT, TableSpec, record
from tunetrail.sources.tables import IncrementalAggregate
from tunetrail.sources.warehouse import Warehouse

_CHANGELOG_SCHEMA = record(batch_no=BIGINT, withdrawn=BooleanType(), position=BIGINT)


class UpsertTable:
    """A merge-on-read table. Each micro-batch writes only changed keys, and reads return the latest row per key.

    Each change is stored with ``position``, an integer sort key used in compaction so that filters on it can skip
    most of each file. It is an integer because Parquet keeps no statistics for timestamps as Spark writes them.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, position: Column | None = None
    ) -> None:
        self._position = lit(0) if position is None else position
        self.spec = spec
        changelog_spec = replace(
            spec, schema=StructType(spec.schema.fields + _CHANGELOG_SCHEMA.fields)
        )
        self._changes = IncrementalAggregate(
            warehouse.own_table(changelog_spec), self._compacted
        )

    def revise(
        self, batch_id: int, upserts_df: DataFrame, withdrawn: DataFrame
    ) -> None:
        """Apply a micro-batch idempotently: delete the keys in ``withdrawn``, then upsert ``upserts_df``."""
        changes_df = union_by_name(
            [
                upserts_df.withColumn("withdrawn", lit(False)),
                withdrawn.withColumn("withdrawn", lit(True)),
            ]
        )
        self._changes.add(
            changes_df.withColumns(
                {"batch_no": lit(batch_id), "position": self._position}
            ),
            batch_id,
        )

    def compact(self) -> DataFrame:
        """Compact the changelog into files that contain only the current rows, and return those rows."""
        self._changes.compact()
        return self.read()

    def read(
        self, filter_changes: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. If ``filter_changes`` keeps any change for a key, it must keep the latest one."""
        return self._current(filter_changes(self._changes.table.read())).select(
            *self.spec.columns
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(
            changes_df, self.spec.key, [desc("batch_no"), "withdrawn"]
        ).filter(~col("withdrawn"))

    def _compacted(self, changes_df: DataFrame) -> DataFrame:
        return self._current(changes_df).sortWithinPartitions("position")
