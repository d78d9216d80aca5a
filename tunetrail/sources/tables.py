"""Versioned Parquet tables with atomic writes.

Each write creates one folder, ``<root>/<table>/version=<v>/load=<n>-<token>``, and is committed once its marker
file exists. An append adds a load to the current version. A rewrite starts a new version and leaves the
old one in place, so files never change under a running query. A plain ``<root>/<table>.parquet`` is read
as load 0 and must also be immutable; this makes any folder of such files a valid starting point.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunetrail.schemas import TableSpec
from tunetrail.sources import folders
from tunetrail.sources.scratch import working_folder

_COMMIT_MARKER = "_PUBLISHED"
_LOAD_PATH_PATTERN = re.compile(
    rf"(?P<path>.*/load=(?P<number>\d+)-\w+)/{_COMMIT_MARKER}"
)


class Load(NamedTuple):
    number: int
    path: str


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match the table's schema exactly. Missing columns are filled with null."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in spec.columns
    }
    cast_exprs = (
        f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in spec.schema
    )
    return df.selectExpr(*cast_exprs)


def staging_folder(spark: SparkSession, root: str) -> AbstractContextManager[str]:
    """Provide a temporary folder for uncommitted writes, on the same file system as the tables under ``root``."""
    return working_folder(spark, "write", parent=f"{root}/staging")


@dataclass(frozen=True)
class Table:
    """A table under ``root``. If ``origin`` is set, it inherits its initial rows from the same table there."""

    spark: SparkSession
    root: str
    spec: TableSpec
    origin: str | None = None

    def loads(self, first: int = 0) -> list[Load]:
        """Return the table's committed loads in order, starting at load number ``first``."""
        version, own_loads = self._current_version()
        return [
            load
            for load in (own_loads if version else self._inherited_loads() + own_loads)
            if load.number >= first
        ]

    def next_load(self) -> int:
        """Return the next load number, or 0 if the table does not exist."""
        loads = self.loads()
        return loads[-1].number + 1 if loads else 0

    def exists(self) -> bool:
        return bool(self.loads())

    def was_rewritten(self) -> bool:
        """Return whether rows may have been updated or deleted since the table was created."""
        version = self._current_version()[0]
        return bool(
            version
            or self.origin
            and Table(self.spark, self.origin, self.spec).was_rewritten()
        )

    def superseded(self) -> list[str]:
        """Return the folders of earlier versions, which new reads no longer access."""
        current_version = self._current_version()[0]
        version_folders = folders.matching(self.spark, f"{self._folder}/version=*")
        return sorted(
            folder
            for folder in version_folders
            if int(folder.rpartition("=")[2]) < current_version
        )

    def read(self, first_load: int = 0) -> DataFrame:
        """Read a snapshot of the table; later writes are not visible. A missing table reads as empty."""
        return self.scan(*(load.path for load in self.loads(first_load)))

    def append(self, df: DataFrame, load_number: int | None = None) -> None:
        """Append rows. For idempotency, the write is skipped if the table has already reached ``load_number``."""
        self._write(df, load_number, rewrite=False)

    def replace(self, df: DataFrame, load_number: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, load_number, rewrite=True)

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact all loads into one to speed up reads, keeping the latest load number."""
        loads = self.loads()
        if len(loads) > 1:
            with staging_folder(self.spark, self.root) as folder:
                self.publish(
                    self.stage(combine(self.read()), folder),
                    loads[-1].number,
                    rewrite=True,
                )

    def stage(self, df: DataFrame, folder: str) -> str:
        """Write rows to a staging path that is not visible to the table's readers, and return the path."""
        path = f"{folder}/{self.spec.name}"
        conform_to_schema(df, self.spec).write.parquet(path)
        return path

    def publish(
        self, staged_path: str, load_number: int | None = None, rewrite: bool = False
    ) -> DataFrame:
        """Commit staged rows as a load and return them."""
        load_number = self.next_load() if load_number is None else load_number
        version = load_number if rewrite else self._current_version()[0]
        path = f"{self._folder}/version={version:09d}/load={load_number:09d}-{uuid.uuid4().hex[:8]}"
        folders.move(self.spark, staged_path, path)
        folders.touch(self.spark, f"{path}/{_COMMIT_MARKER}")
        return self.scan(path)

    def scan(self, *paths: str) -> DataFrame:
        """Read staged or committed folders with the table's schema."""
        if not paths:
            return conform_to_schema(self.spark.range(0).limit(0), self.spec)
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    @property
    def _folder(self) -> str:
        return f"{self.root}/{self.spec.name}"

    def _write(self, df: DataFrame, load_number: int | None, rewrite: bool) -> None:
        if load_number is None or load_number >= self.next_load():
            with staging_folder(self.spark, self.root) as folder:
                self.publish(self.stage(df, folder), load_number, rewrite)

    def _current_version(self) -> tuple[int, list[Load]]:
        for folder in folders.matching(self.spark, f"{self._folder}/version=*"):
            markers = map(
                _LOAD_PATH_PATTERN.fullmatch,
                folders.matching(self.spark, f"{folder}/load=*/{_COMMIT_MARKER}"),
            )
            loads = sorted(
                Load(int(marker["number"]), marker["path"]) for marker in markers
            )
            if loads:
                return int(folder.rpartition("=")[2]), loads
        return 0, []

    def _inherited_loads(self) -> list[Load]:
        if self.origin:
            return Table(self.spark, self.origin, self.spec).loads()
        parquet_path = f"{self._folder}.parquet"
        return (
            [Load(0, parquet_path)] if folders.exists(self.spark, parquet_path) else []
        )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate stored as a table of partial aggregates, so that an update's cost depends only on its input.

    A partial aggregate has one row per key, and ``combine`` merges any union of them back to one row per key.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_loads: int = 32

    def add(self, partial_aggregate: DataFrame, load_number: int) -> None:
        """Append a partial aggregate unless ``load_number`` is already committed; compact beyond ``max_loads`` loads."""
        self.table.append(partial_aggregate, load_number)
        if len(self.table.loads()) > self.max_loads:
            self.compact()

    def compact(self) -> None:
        self.table.compact(self.combine)

    def follow(
        self, source: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Refresh incrementally from the new loads of ``source``. A rewrite of the source triggers a full refresh."""
        loads = source.loads()
        next_load_number = self.table.next_load()
        if new_loads := [load for load in loads if load.number >= next_load_number]:
            write = self.table.replace if new_loads == loads else self.add
            write(
                aggregate(source.scan(*(load.path for load in new_loads))),
                new_loads[-1].number,
            )

    def read(self) -> DataFrame:
        df = self.table.read()
        return self.combine(df) if len(self.table.loads()) > 1 else df
