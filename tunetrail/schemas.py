"""Schemas and keys of the warehouse tables and the raw service responses in the landing zone.

An ISRC is a recording's industry code. An MBID is the same recording's ID in the lookup services.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints.

    ``unique`` lists additional columns with a unique constraint. ``parent`` declares a foreign key: the
    parent's key columns also appear in this table and must match a parent row.
    """

    name: str
    schema: StructType = field(repr=False, compare=False)
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    parent: TableSpec | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Warehouse tables.

PLAYS = TableSpec(
    "plays",
    record(listener_id=BIGINT, played_at=TEXT, track_id=TEXT),
    key=("listener_id", "played_at"),
)
SONG_DATA = TableSpec(
    "song_data",
    record(
        track_id=TEXT,
        song_name=TEXT,
        featured_artists=TEXT,
        album_name=TEXT,
        release_date=TEXT,
        duration_sec=INT,
        artist_id=TEXT,
        track_url=TEXT,
        isrc=TEXT,
    ),
    key=("track_id",),
)
ARTIST_DATA = TableSpec(
    "artist_data",
    record(artist_id=TEXT, artist_name=TEXT, artist_genre=TEXT),
    key=("artist_id",),
)
GENRES = TableSpec(
    "genres",
    record(artist_id=TEXT, genre=TEXT),
    key=("artist_id", "genre"),
    parent=ARTIST_DATA,
)
AUDIO_FEATURES = TableSpec(
    "audio_features",
    record(
        isrc=TEXT,
        mbid=TEXT,
        danceability=TEXT,
        instrumentality=TEXT,
        instrumentality_prob=FLOAT,
        gender=TEXT,
        gender_prob=FLOAT,
        timbre=TEXT,
        tonality=TEXT,
    ),
    key=("isrc",),
    unique=("mbid",),
)
FAILED_ISRCS = TableSpec(
    "failed_isrcs", record(isrc=TEXT, last_attempt=TIMESTAMP_NTZ), key=("isrc",)
)
INVALID_MBIDS = TableSpec(
    "invalid_mbids",
    record(mbid=TEXT, isrc=TEXT, last_attempt=TIMESTAMP_NTZ),
    key=("mbid",),
)

STORED_TABLES = (
    PLAYS,
    SONG_DATA,
    ARTIST_DATA,
    GENRES,
    AUDIO_FEATURES,
    FAILED_ISRCS,
    INVALID_MBIDS,
)

# ISRCs that a correction removed from a failure table, each with the MBID that overrides the failed lookup.
RELEASED_ISRCS = TableSpec(
    "released_isrcs", record(isrc=TEXT, mbid=TEXT), key=("isrc",)
)

# Landing zone tables. A row can be delivered more than once; rows with the same key are exact duplicates.

_TRACK = record(
    id=TEXT,
    name=TEXT,
    duration_ms=BIGINT,
    album=record(name=TEXT, release_date=TEXT),
    artists=ArrayType(record(id=TEXT, name=TEXT)),
    external_urls=record(web=TEXT),
    external_ids=record(isrc=TEXT),
)
RECENT_PLAYS = TableSpec(
    "recent_plays",
    record(
        poll_id=BIGINT,
        listener_id=BIGINT,
        polled_at=TIMESTAMP,
        items=ArrayType(record(played_at=TEXT, track=_TRACK)),
    ),
    key=("poll_id",),
)
ARTIST_CATALOG = TableSpec(
    "artist_catalog",
    record(
        request_id=BIGINT,
        fetched_at=TIMESTAMP,
        artists=ArrayType(record(id=TEXT, genres=ArrayType(TEXT))),
    ),
    key=("request_id",),
)
RECORDING_RESPONSES = TableSpec(
    "recording_responses",
    record(response_id=BIGINT, isrc=TEXT, status=INT, body=TEXT, fetched_at=TIMESTAMP),
    key=("response_id",),
)
FEATURE_RESPONSES = TableSpec(
    "feature_responses",
    record(response_id=BIGINT, mbid=TEXT, status=INT, body=TEXT, fetched_at=TIMESTAMP),
    key=("response_id",),
)

LANDED_TABLES = (RECENT_PLAYS, ARTIST_CATALOG, RECORDING_RESPONSES, FEATURE_RESPONSES)

# Response body schemas, limited to the fields that the jobs read.

_CLASSIFIER = record(value=TEXT, probability=DOUBLE)
RECORDING_BODY = record(recordings=ArrayType(record(id=TEXT)))
FEATURE_BODY = record(
    highlevel=record(
        danceability=_CLASSIFIER,
        voice_instrumental=_CLASSIFIER,
        gender=_CLASSIFIER,
        timbre=_CLASSIFIER,
        tonal_atonal=_CLASSIFIER,
    )
)
