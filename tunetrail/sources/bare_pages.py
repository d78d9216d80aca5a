"""Reader for raw API response pages: ``{"items": [...]}`` documents with no listener or poll metadata.

In ``json`` format, each page is a file ``<listener_id>/<poll_id>_<poll time in Unix seconds>.json`` at any depth of
the folder, which suits a fetcher with few listeners. In ``parquet`` format, the documents are in the ``body`` column,
alongside the three metadata columns, which avoids writing one small file per poll at scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tunetrail.schemas import BIGINT, TIMESTAMP, RECENT_PLAYS, TEXT, record

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]

DOCUMENT_SCHEMA = record(items=RECENT_PLAYS.schema["items"].dataType)
ENVELOPE_SCHEMA = record(
    poll_id=BIGINT, listener_id=BIGINT, polled_at=TIMESTAMP, body=TEXT
)

_PAGE_FILE_PATTERN = r"/(-?\d+)/(-?\d+)_(-?\d+(?:\.\d{1,6})?)\.json$"


def read_raw_pages(
    reader_factory: ReaderFactory, folder: str, format: str
) -> DataFrame:
    """Read raw pages into the ``recent_plays`` schema. A malformed document or an invalid file name fails the job."""
    if format == "parquet":
        items = from_json("body", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})["items"]
        return (
            reader_factory()
            .load(folder, format, ENVELOPE_SCHEMA)
            .withColumn("items", items)
            .select(*RECENT_PLAYS.columns)
        )

    path = col("_metadata.file_path")
    invalid_path_error = raise_error(
        concat(path, lit(" is not named <listener_id>/<poll_id>_<seconds>.json"))
    )
    validated_path = when(path.rlike(_PAGE_FILE_PATTERN), path).otherwise(
        invalid_path_error
    )
    listener_id, poll_id, epoch_seconds = (
        regexp_extract(validated_path, _PAGE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    documents = reader_factory().load(
        folder,
        format,
        DOCUMENT_SCHEMA,
        mode="FAILFAST",
        multiLine=True,
        recursiveFileLookup=True,
    )
    return documents.select(
        poll_id.cast("long").alias("poll_id"),
        listener_id.cast("long").alias("listener_id"),
        timestamp_seconds(epoch_seconds.cast("decimal(18, 6)")).alias("polled_at"),
        "items",
    )
