"""Table-backed streaming state, bucketed so that a micro-batch reads little more than the keys it looks up."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tunetrail.operators.joins import semi_join
from tunetrail.schemas import INT, TableSpec, record
from tunetrail.sources.tables import IncrementalAggregate
from tunetrail.sources.warehouse import Warehouse

_NUM_BUCKETS = 4096


class BucketedState:
    """An incremental aggregate with files sorted by a hash bucket of ``key`` to enable Parquet data skipping."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._key, self._combine = key, combine
        self._bucket = pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")
        bucketed_spec = replace(
            spec, schema=StructType(spec.schema.fields + record(bucket=INT).fields)
        )
        self._summary = IncrementalAggregate(
            warehouse.own_table(bucketed_spec), self._laid_out
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the state, unless ``batch_id`` has already been applied."""
        self._summary.add(self._laid_out(df), batch_id)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the aggregated state for the keys in ``keys_df``."""
        bucket_ids_sql = ", ".join(
            map(str, keys_df.select(collect_set(self._bucket)).first()[0])
        )
        state_df = self._summary.table.read().filter(
            f"bucket IN ({bucket_ids_sql})" if bucket_ids_sql else "false"
        )
        return self._combine(
            semi_join(state_df, keys_df.select(self._key).distinct(), self._key).drop(
                "bucket"
            )
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df)
            .withColumn("bucket", self._bucket)
            .sortWithinPartitions("bucket")
        )
