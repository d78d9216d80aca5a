"""The landing zone, where fetchers write raw responses from the music and lookup services."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunetrail.schemas import RECENT_PLAYS, TableSpec
from tunetrail.sources.bare_pages import ReaderFactory, read_raw_pages

# Fail fast on malformed JSON lines; in permissive mode they would be indistinguishable from empty pages.
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST", "timeZone": "UTC"}}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}

FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class LandingZone:
    """Raw responses, stored per type at ``<root>/<name>.<format>`` as a single file or a folder of files.

    JSON files hold one document per line. Unknown fields are ignored and missing ones are read as null.
    ``max_batch_bytes`` limits the input size of a micro-batch; remaining files are deferred to later batches.
    If ``bare_pages`` is set, polls are read from that folder instead; see :mod:`tunetrail.sources.bare_pages`.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    max_batch_bytes: int | None = None
    bare_pages: str | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"landed files must be one of {FORMATS}, not {self.format!r}"
            )

    def path(self, spec: TableSpec) -> str:
        return (
            self.bare_pages
            if self._is_bare(spec)
            else f"{self.root}/{spec.name}.{self.format}"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._load(lambda: self.spark.read, spec)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream a folder's files as they arrive, oldest first."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return self._load(
            lambda: self.spark.readStream.options(**rate_limit_options), spec
        )

    def deliver(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to the landing zone as new files, simulating a fetcher."""
        df.write.save(
            self.path(spec), self.format, "append", **_WRITE_OPTIONS[self.format]
        )

    def _is_bare(self, spec: TableSpec) -> bool:
        return spec == RECENT_PLAYS and self.bare_pages is not None

    def _load(self, reader_factory: ReaderFactory, spec: TableSpec) -> DataFrame:
        if self._is_bare(spec):
            return read_raw_pages(reader_factory, self.path(spec), self.format)
        return reader_factory().load(
            self.path(spec), self.format, spec.schema, **_READ_OPTIONS[self.format]
        )
