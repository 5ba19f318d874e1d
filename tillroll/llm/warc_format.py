"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are ``None``."""
    header = _format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _CRLF * 2, compresslevel=1, mtime=0)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record in a plain or gzipped file, lowercasing field names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline():
            if first_line.isspace():
                continue
            if not first_line.startswith(b"WARC/"):
                raise FormatError("a record does not start with a version")
            fields = _read_fields(stream)
            yield fields, _read_sized_block(
                stream, fields.get("content-length", ""), 10
            )
    except (EOFError, OSError, zlib.error) as error:
        raise FormatError(f"damaged compression: {error}") from error


def format_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize a chunked HTTP response, or only its header if ``payload`` is ``None``."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    header = _format_head("HTTP/1.1 200 OK", fields)
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(message: bytes) -> bytes:
    """Return the body of an HTTP response without chunk sizes, chunk extensions or trailers."""
    stream = io.BytesIO(message)
    if not stream.readline().startswith(b"HTTP/"):
        raise FormatError("a response does not start with a status line")
    if "chunked" not in _read_fields(stream).get("transfer-encoding", "").lower():
        return stream.read()
    chunks = []
    while chunk := _read_sized_block(stream, stream.readline().partition(b";")[0], 16):
        chunks.append(chunk)
        if stream.readline() not in (_CRLF, b"\n"):
            raise FormatError("a chunk is longer than its size")
    return b"".join(chunks)


def _format_head(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline()) not in (_CRLF, b"\n"):
        if not line:
            raise FormatError("a header is cut off")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _read_sized_block(stream: BinaryIO, raw_size: str | bytes, base: int) -> bytes:
    try:
        size = int(raw_size, base)
    except ValueError as error:
        raise FormatError("a length is not a number") from error
    # A Spark row must be smaller than 2 GiB.
    if not 0 <= size < 2**31 or len(content := stream.read(size)) < size:
        raise FormatError("there are fewer bytes than a length states")
    return content
