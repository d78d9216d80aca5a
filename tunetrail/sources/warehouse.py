"""The warehouse: a folder of tables, identified only by its path."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunetrail.schemas import STORED_TABLES, TableSpec, record
from tunetrail.session import run_concurrently
from tunetrail.sources import folders
from tunetrail.sources.scratch import create_scratch_folder
from tunetrail.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the tables under ``root``. Every call reads the current state from storage."""

    spark: SparkSession
    root: str
    origin: str | None = None

    @classmethod
    def branch(cls, spark: SparkSession, origin: str) -> Warehouse:
        """Create a temporary shallow clone of the tables in ``origin`` for a dry run.

        The branch shares the origin's files and stores only its own writes, so no data is copied.
        The origin must not be written to while the branch is in use.
        """
        return cls(spark, create_scratch_folder(spark, "warehouse"), origin)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec, self.origin)

    def own_table(self, spec: TableSpec) -> Table:
        """Return a table that does not inherit from the origin, because its loads are tied to a stream's checkpoint."""
        return Table(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table. Raises ``FileNotFoundError`` if it does not exist."""
        table = self.table(spec)
        loads = table.loads()
        if not loads:
            raise FileNotFoundError(
                f"no table {spec.name} in {self.origin or self.root}"
            )
        return table.scan(*(load.path for load in loads))

    def create_missing(
        self,
        specs: Iterable[TableSpec] = STORED_TABLES,
        get_seed_rows: Callable[[TableSpec], DataFrame] | None = None,
    ) -> list[TableSpec]:
        """Create the missing tables, empty or seeded by ``get_seed_rows``, and return their specs."""
        missing_tables = [
            table for table in map(self.table, specs) if not table.exists()
        ]
        seed_dfs = [
            get_seed_rows(table.spec) if get_seed_rows else table.read()
            for table in missing_tables
        ]
        run_concurrently(
            self.spark,
            (
                partial(table.append, seed_df)
                for table, seed_df in zip(missing_tables, seed_dfs)
            ),
        )
        return [table.spec for table in missing_tables]

    def superseded_versions(self) -> list[str]:
        """List the old version folders of all tables, including streaming ones. They can be deleted once active reads end."""
        table_names = sorted(
            folder.rpartition("/")[2]
            for folder in folders.matching(self.spark, f"{self.root}/*")
        )
        return [
            folder
            for name in table_names
            for folder in self.own_table(TableSpec(name, record(), ())).superseded()
        ]

    def sql(self, statement: str) -> DataFrame:
        """Register a snapshot of each stored table as a temp view of the same name, then run a Spark SQL statement."""
        for spec in STORED_TABLES:
            self.table(spec).read().createOrReplaceTempView(spec.name)
        return self.spark.sql(statement)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read tables from a warehouse folder or from a folder of ``<table>.parquet`` files."""
    return [Warehouse(spark, data_dir).read(spec) for spec in specs]
