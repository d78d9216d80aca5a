"""Write pages to WARC archives and read them back. Each task processes one file at a time.

Executors stream files through Arrow's file systems (local, HDFS, S3, GCS), so an archive is never fully in memory.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tunetrail.llm.batches import ship_library
from tunetrail.llm.corpus import join_metadata
from tunetrail.llm.warc_records import (
    WarcRecord,
    encode_record,
    compute_digest,
    read_records,
)
from tunetrail.operators.joins import lookup
from tunetrail.sources import folders
from tunetrail.sources.scratch import materialize, working_folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``(page_id, url, html)`` to ``*.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the highest ``page_id`` is written as a response and the others as revisit records. A null id or
    URL is omitted from the header, whitespace in a URL is percent-encoded, and duplicate rows produce duplicate
    records. Other columns are ignored.

    Each task attempt writes its own files to a staging folder, and only files from attempts that Spark accepts are
    committed. The ``_SUCCESS`` marker is written last.
    """
    spark = pages.sparkSession
    ship_library(spark)
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with working_folder(spark, "_attempts", folder) as staging_dir:
        write = partial(
            _write_files,
            folder=_qualify_uri(spark, staging_dir),
            date=date,
            archive_bytes=archive_bytes,
        )
        staged_files = _with_original_ids(
            pages, min_revisit_bytes, staging_dir
        ).mapInArrow(write, "name string")
        commit = partial(
            _move_files,
            source=_qualify_uri(spark, staging_dir),
            target=_qualify_uri(spark, folder),
        )
        materialize(staged_files, staging_dir).mapInArrow(commit, "name string").count()
    folders.touch(spark, f"{folder}/_SUCCESS")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder, returning one row per record with the columns of ``RECORD_SCHEMA``.

    ``payload`` is the record block without its HTTP headers, and ``payload_digest`` is its hex SHA-1; both are null for
    revisits. ``problem`` is null if the framing and declared digests are valid. A corrupt record does not prevent
    later records from being read.
    """
    ship_library(spark)
    archives = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return archives.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in the payload columns, adding the response's page id as ``refers_to``.

    Drop ``payload`` first if only sizes and digests are needed. Revisits with no response are flagged in ``problem``.
    """
    records = materialize(records)
    payload_cols = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit & col("problem").isNull()).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    revisits = lookup(
        revisits,
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    missing_response_error = when(
        col("payload_digest").isNull(), "the revisited record is missing"
    )
    revisits = revisits.withColumn(
        "problem", coalesce("problem", missing_response_error)
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI by replacing the ``s3a`` and ``s3n`` connector schemes with ``s3``."""
    return re.sub(r"\As3[an]:", "s3:", uri)


def _qualify_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = folders.locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _with_original_ids(pages: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Add ``original``, the id of the page that stores a duplicated payload. Only hashes are shuffled to find it."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    large_pages = hashed_pages.where(length("payload") >= min_bytes)
    copy_counts = large_pages.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    originals = copy_counts.where(col("copies") > 1).drop("copies")
    return join_metadata(hashed_pages, originals, "content", "left", scratch_dir).drop(
        "content"
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = compute_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original in (None, page_id):
        return encode_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
    }
    return encode_record(headers | revisit_headers, http_headers.encode())


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(to_arrow_uri(folder))
    records = (
        _encode_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            bytes_written = archive.write(first_record)
            while bytes_written < archive_bytes and (record := next(records, None)):
                bytes_written += archive.write(record)
        yield pa.record_batch({"name": [name]})


def _move_files(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    file_system, source_path = FileSystem.from_uri(to_arrow_uri(source))
    _, target_path = FileSystem.from_uri(to_arrow_uri(target))
    for batch in batches:
        for name in batch["name"].to_pylist():
            if (
                file_system.get_file_info(f"{target_path}/{name}").type
                == FileType.NotFound
            ):
                file_system.move(f"{source_path}/{name}", f"{target_path}/{name}")
        yield batch


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        file_system, path = FileSystem.from_uri(to_arrow_uri(uri))
        with io.BufferedReader(
            file_system.open_input_file(path), _BATCH_BYTES
        ) as archive:
            for record in read_records(archive):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(archive_uri: str, record: WarcRecord) -> dict[str, object]:
    get_header = record.headers.get
    payload = record.payload
    id_match = re.fullmatch("-?[0-9]{1,19}", get_header("page-id", ""))
    return {
        "archive": archive_uri,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "refers_to_record": get_header("warc-refers-to"),
        "captured_at": get_header("warc-date"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": get_header("warc-target-uri"),
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            None if payload is None else hashlib.sha1(payload).hexdigest()
        ),
        "problem": record.problem,
    }
