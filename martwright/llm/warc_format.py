"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20


class DamagedRecord(ValueError):
    """Raised when a record is truncated, is malformed, or fails digest verification."""


@dataclass
class Record:
    """A record parsed at byte `offset` of an archive. Header names are lower-cased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    damage: str | None = None


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Compress a record into one gzip member, adding the block's length and digest headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in all_headers.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", level, _GZIP
    )


def read_records(archive: BinaryIO, with_payloads: bool = True) -> Iterator[Record]:
    """Stream an archive's records in a single pass, holding at most one in memory.

    A corrupt record is yielded with the error in `damage`, and reading resumes at the next gzip
    member. A decompression error stops reading, because the next member cannot be located.
    """
    offset, unread = 0, b""
    while unread := unread or archive.read(_CHUNK_BYTES):
        member = _GzipMemberReader(archive, unread)
        record = Record(offset)
        stream = io.BufferedReader(member)
        try:
            try:
                _parse_record(stream, record, with_payloads)
            except DamagedRecord as error:
                record.damage = str(error)
                while stream.read(_CHUNK_BYTES):
                    pass
        except (zlib.error, EOFError) as error:
            yield Record(
                offset, record.headers, damage=f"unreadable from here on: {error}"
            )
            return
        yield record
        unread = member.surplus
        offset += member.consumed - len(unread)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, start: bytes):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP)
        self._pending = start
        self.consumed = len(start)

    @property
    def surplus(self) -> bytes:
        """Bytes read from the archive past the end of this member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            chunk = self._inflater.decompress(self._pending, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if chunk or self._inflater.eof:
                buffer[: len(chunk)] = chunk
                return len(chunk)
            self._pending = self._archive.read(_CHUNK_BYTES)
            self.consumed += len(self._pending)
            if not self._pending:
                raise EOFError("the archive ends inside a gzip member")
        return 0


def _parse_record(stream: BinaryIO, record: Record, with_payload: bool) -> None:
    version, _, header_text = (
        _read_header(stream, _MAX_HEADER_BYTES)
        .decode(errors="replace")
        .partition("\r\n")
    )
    if not version.startswith("WARC/1.") or not header_text.endswith("\r\n\r\n"):
        raise DamagedRecord("no WARC header")
    header_lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").rstrip().split("\r\n")
    )
    pairs = (line.partition(":") for line in header_lines)
    headers = record.headers = {name.lower(): value.strip() for name, _, value in pairs}
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise DamagedRecord("no valid Content-Length")

    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(headers.get("warc-payload-digest"))
    is_http = headers.get("content-type", "").startswith("application/http")
    http_header = (
        _read_header(stream, min(int(length), _MAX_HEADER_BYTES)) if is_http else b""
    )
    block_verifier.update(http_header)
    record.payload_bytes = int(length) - len(http_header)
    payload_chunks = []
    for chunk in _read_exactly(stream, record.payload_bytes):
        block_verifier.update(chunk)
        payload_verifier.update(chunk)
        if with_payload:
            payload_chunks.append(chunk)
    if stream.read(5) != b"\r\n\r\n":
        raise DamagedRecord("the member does not end where Content-Length says")

    block_verifier.verify("block")
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        payload_verifier.verify("payload")
    record.payload_digest = (
        payload_verifier.declared or payload_verifier.computed()
    ).hex()
    record.payload = b"".join(payload_chunks) if with_payload else None


class _DigestVerifier:
    """Checks an incrementally computed hash against a header's base32 or hex digest."""

    def __init__(self, digest_header: str | None):
        algorithm, _, value = (digest_header or "sha1:").partition(":")
        try:
            hasher = hashlib.new(algorithm.lower().replace("-", ""))
            is_hex = len(value.rstrip("=")) == 2 * len(hasher.digest())
            padded = value.upper() + "=" * (-len(value) % 8)
            self.declared = bytes.fromhex(value) if is_hex else base64.b32decode(padded)
        except (ValueError, TypeError) as error:
            raise DamagedRecord(f"unreadable digest {digest_header}") from error
        self.update = hasher.update
        self.computed = hasher.digest

    def verify(self, part_name: str) -> None:
        if self.declared and self.declared != self.computed():
            raise DamagedRecord(f"the {part_name} does not match its digest")


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, 1 << 20))
        if not chunk:
            raise DamagedRecord("the block is shorter than Content-Length says")
        length -= len(chunk)
        yield chunk
