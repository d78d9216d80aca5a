"""Write-audit-publish for multi-table updates: stage every write, validate them all, then publish."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tunetrail.operators.constraints import (
    KeyCheck,
    violation_aggregates,
    compute_key_stats,
)
from tunetrail.schemas import TableSpec
from tunetrail.session import run_concurrently
from tunetrail.sources.tables import staging_folder
from tunetrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Called for each table as soon as its write completes.
ProgressCallback = Callable[[TableSpec], None]

_KEY_CHECKS = ("null_key_rows", "repeated_keys", "stored_keys")


class ConstraintViolation(Exception):
    """Raised when rows would violate a key or foreign key constraint. No table has been modified."""


@dataclass(frozen=True)
class WriteResult:
    """The rows a run wrote to one table, read back from that table."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class RunResult:
    """The per-table write results and reported metrics of a run."""

    written: Mapping[TableSpec, WriteResult]
    counts: Mapping[str, int]


def validate_and_publish(
    warehouse: Warehouse,
    changes: Mapping[TableSpec, DataFrame],
    rewrite: Collection[TableSpec] = (),
    known_new: Collection[TableSpec] = (),
    on_progress: ProgressCallback | None = None,
) -> dict[TableSpec, WriteResult]:
    """Append each DataFrame to its table, in the given order, if all of them satisfy their constraints.

    Tables in ``rewrite`` are overwritten instead. For tables in ``known_new``, the caller guarantees that
    none of the keys exist yet, which avoids a table scan. Empty appends are skipped.
    """
    tables = {spec: warehouse.table(spec) for spec in changes}
    results = {}
    with staging_folder(warehouse.spark, warehouse.root) as folder:
        staging_tasks = (
            partial(tables[spec].stage, df, folder) for spec, df in changes.items()
        )
        paths = dict(zip(changes, run_concurrently(warehouse.spark, staging_tasks)))
        counts = _check_constraints(
            warehouse,
            {spec: tables[spec].scan(paths[spec]) for spec in changes},
            rewrite,
            known_new,
        )

        for spec, table in tables.items():
            should_publish = counts[spec] or spec in rewrite
            df = (
                table.publish(paths[spec], rewrite=spec in rewrite)
                if should_publish
                else table.scan()
            )
            results[spec] = WriteResult(df, counts[spec])
            log.info("%s: wrote %d rows", spec.name, counts[spec])
            if on_progress:
                on_progress(spec)
    return results


def _check_constraints(
    warehouse: Warehouse,
    staged: Mapping[TableSpec, DataFrame],
    rewrite: Collection[TableSpec],
    known_new: Collection[TableSpec],
) -> dict[TableSpec, int]:
    """Check all constraints in a single Spark action and return the row count of each staged DataFrame."""

    def read_retained(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        return table.scan() if spec in rewrite else table.read()

    key_checks, fk_checks = [], []
    for spec, df in staged.items():
        existing_df = df.limit(0) if spec in known_new else read_retained(spec)
        for key in [spec.key, *((column,) for column in spec.unique)]:
            key_checks.append(KeyCheck(_format_key(spec, key), key, df, existing_df))
        if parent := spec.parent:
            parent_df = (
                read_retained(parent).unionByName(staged[parent])
                if parent in staged
                else read_retained(parent)
            )
            fk_checks.append(
                KeyCheck(f"{spec.name} -> {parent.name}", parent.key, df, parent_df)
            )

    orphan_count = count_if(~col("is_stored") & ~col("has_null")).alias(
        "missing_parents"
    )
    results = (
        compute_key_stats(key_checks + fk_checks)
        .groupBy("check")
        .agg(*violation_aggregates(), orphan_count)
        .collect()
    )
    totals = defaultdict(Counter, {row["check"]: row for row in results})

    rules = [
        *product(key_checks, _KEY_CHECKS),
        *product(fk_checks, ["missing_parents"]),
    ]
    violations = [
        f"{check.name}: {totals[check.name][rule]} {rule.replace('_', ' ')}"
        for check, rule in rules
        if totals[check.name][rule]
    ]
    if violations:
        raise ConstraintViolation("; ".join(violations))
    return {
        spec: totals[_format_key(spec, spec.key)]["candidate_rows"] for spec in staged
    }


def _format_key(spec: TableSpec, key: tuple[str, ...]) -> str:
    return f"{spec.name}({', '.join(key)})"
