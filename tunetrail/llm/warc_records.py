"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record and its byte ``offset`` in the archive. Header names are lowercased."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of an archive in order, keeping one record in memory at a time.

    A record with a digest mismatch is yielded with ``problem`` set. Each contiguous corrupt region also yields one
    record with ``problem`` set, after which reading resumes at the next gzip member.
    """
    offset, buffer, in_corrupt_region = 0, b"", False
    while buffer := buffer or archive.read(_CHUNK_BYTES):
        reader = _GzipMemberReader(archive, buffer)
        try:
            headers, block = _parse_record(reader)
        except (MalformedRecordError, zlib.error) as error:
            if not in_corrupt_region:
                yield WarcRecord(offset, problem=str(error))
            offset, buffer, in_corrupt_region = (
                _seek_next_member(archive, offset + 1),
                b"",
                True,
            )
        else:
            yield _build_verified_record(offset, headers, block)
            offset, buffer, in_corrupt_region = (
                archive.tell() - len(reader.beyond),
                reader.beyond,
                False,
            )


class _GzipMemberReader:
    """Incrementally decompresses a single gzip member, producing only the requested bytes."""

    def __init__(self, archive: BinaryIO, start: bytes):
        self._archive, self._input = archive, start
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def beyond(self) -> bytes:
        """The unused bytes read from the archive past the end of this member."""
        return self._inflater.unused_data

    def read(self, size: int) -> bytes:
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self._input or self._archive.read(_CHUNK_BYTES)
            if not compressed:
                raise MalformedRecordError("the archive ends inside a record")
            chunks.append(self._inflater.decompress(compressed, size))
            self._input = self._inflater.unconsumed_tail
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Parse the headers and block. The block must be exactly ``Content-Length`` bytes and fill the rest of the member."""
    prefix = reader.read(_CHUNK_BYTES)
    if _HEADER_TERMINATOR not in prefix:
        prefix += reader.read(_MAX_HEADER_BYTES)
    header_bytes, terminator, body = prefix.partition(_HEADER_TERMINATOR)
    if not (terminator and header_bytes.startswith(b"WARC/")):
        raise MalformedRecordError("no WARC header")
    lines = _FOLDED_LINE.sub(" ", header_bytes.decode(errors="replace")).split("\r\n")[
        1:
    ]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }

    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise MalformedRecordError("no valid Content-Length")
    length = int(headers["content-length"])
    body += reader.read(length + len(_HEADER_TERMINATOR) + 1 - len(body))
    if body[length:] != _HEADER_TERMINATOR:
        raise MalformedRecordError("the block does not have its Content-Length")
    return headers, body[:length]


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> WarcRecord:
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        boundary = _END_OF_HTTP_HEADERS.search(block)
        payload = block[boundary.end() :] if boundary else b""
    if headers.get("warc-type") == "revisit":
        payload = None

    # Skip the payload digest of revisit and truncated records: it covers content that the record does not contain.
    parts_to_verify = {
        "block": block,
        "payload": None if "warc-truncated" in headers else payload,
    }
    for part, content in parts_to_verify.items():
        expected_digest = headers.get(f"warc-{part}-digest")
        if (
            expected_digest
            and content is not None
            and not _digest_matches(expected_digest, content)
        ):
            return WarcRecord(
                offset, headers, payload, f"the {part} digest does not match"
            )
    return WarcRecord(offset, headers, payload)


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _seek_next_member(archive: BinaryIO, position: int) -> int:
    """Seek to the first gzip header at or after ``position``, or to EOF, and return the new offset."""
    while True:
        archive.seek(position)
        chunk = archive.read(_CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return archive.seek(position + magic_index)
        if len(chunk) < _CHUNK_BYTES:
            return position + len(chunk)
        position += len(chunk) - len(_GZIP_MAGIC) + 1
