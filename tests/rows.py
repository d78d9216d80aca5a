"""Helpers for building small test tables. All rows here and in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetrail.schemas import LANDED_TABLES, STORED_TABLES, TableSpec

TABLE_SPECS = {spec.name: spec for spec in STORED_TABLES + LANDED_TABLES}
START = datetime(2024, 1, 9, tzinfo=timezone.utc)


def to_arrow(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[tuple | dict] = ()
) -> DataFrame:
    struct = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(to_arrow(struct, rows), struct)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write a Parquet file for every stored and landed table and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SPECS | tables:
        pq.write_table(
            to_arrow(TABLE_SPECS[name].schema, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def at(minutes: float) -> str:
    """Return a valid ISO 8601 ``played_at`` string for ``minutes`` after ``START``."""
    return (START + timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def item(
    played_at: str | None,
    track_id: str | None,
    artists: Sequence[str] | None = ("a1",),
    *,
    name: str | None = None,
    duration_ms: int | None = 200_000,
    isrc: str | None = None,
) -> dict:
    """Build a polled play item. Each artist's name is its ID in upper case."""
    track = {
        "id": track_id,
        "name": name,
        "duration_ms": duration_ms,
        "artists": artists
        and [{"id": artist_id, "name": artist_id.upper()} for artist_id in artists],
        "external_ids": {"isrc": isrc},
    }
    return {"played_at": played_at, "track": track}


def page(poll_id: int, *items: dict | None, listener: int = 1) -> dict:
    """Build a page polled ``poll_id`` hours after ``START``."""
    return {
        "poll_id": poll_id,
        "listener_id": listener,
        "polled_at": hours(poll_id),
        "items": list(items),
    }


def make_artist_request(request_id: int, **genres_by_artist: list[str] | None) -> dict:
    artists = [
        {"id": artist_id, "genres": genres}
        for artist_id, genres in genres_by_artist.items()
    ]
    return {
        "request_id": request_id,
        "fetched_at": hours(request_id),
        "artists": artists,
    }


def responses(*entries: tuple[str, int, str | None]) -> list[tuple]:
    """Build lookup response rows from ``(key, status, body)`` tuples, fetched an hour apart."""
    return [(index, *entry, hours(index)) for index, entry in enumerate(entries)]


def recordings(*mbids: str | None) -> str:
    return json.dumps({"recordings": [{"id": mbid} for mbid in mbids]})


def make_highlevel_body(**results: tuple[str | None, float | None]) -> str:
    highlevel = {
        name: {"value": value, "probability": probability}
        for name, (value, probability) in results.items()
    }
    return json.dumps({"highlevel": highlevel})


def hours(count: float) -> datetime:
    return START + timedelta(hours=count)
