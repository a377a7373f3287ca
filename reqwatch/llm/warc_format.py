"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**15
_DIGESTS = {"md5", "sha1", "sha256", "sha384", "sha512"}


class CorruptRecordError(ValueError):
    pass


class Record(NamedTuple):
    """A parsed WARC record. ``offset`` and ``size`` refer to the compressed bytes. Header names are lowercase."""

    offset: int
    size: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, omitting None headers and adding the content length and block digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    A corrupt record is yielded with an ``error`` and no payload, and reading resumes at the next gzip member.
    """
    for offset, size, content in _iter_gzip_members(stream):
        headers = {}
        try:
            if content is None:
                raise CorruptRecordError("broken or truncated gzip member")
            headers, body = _split_headers(content)
            yield Record(
                offset,
                size,
                headers,
                _extract_verified_payload(headers, _extract_block(headers, body)),
                None,
            )
        except CorruptRecordError as exc:
            yield Record(offset, size, headers, None, str(exc))


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield each gzip member's offset, compressed size and content (None for a byte range that fails to decompress)."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        try:
            while pending:
                chunks.append(decompressor.decompress(pending))
                pending = b"" if decompressor.eof else stream.read(_CHUNK_BYTES)
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            pending = decompressor.unused_data
        else:
            pending = _seek_next_member(stream, offset + 1)
        end = stream.tell() - len(pending)
        yield offset, end - offset, b"".join(chunks) if decompressor.eof else None
        offset = end


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` for the next gzip header and return the buffered bytes starting at that header."""
    stream.seek(position)
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _extract_block(headers: Mapping[str, str], body: bytes) -> bytes:
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length) or body[int(length) :] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not frame the block")
    return body[: int(length)]


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records lack the full payload, so their payload digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    if field not in headers:
        return
    label, _, expected = headers[field].lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGESTS:
        raise CorruptRecordError(f"{field} has an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise CorruptRecordError(f"{field} does not match")
