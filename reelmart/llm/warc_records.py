"""Serialize and parse WARC (ISO 28500) records. Content blocks are decoded lazily.

Each compressed record is written as one gzip member, with the member size in the `sl` extra field. That field lets
readers seek past a block, as in an uncompressed file. Other gzip files must be decompressed to find the next record.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Gzip header prefix with one 8-byte `sl` extra field. The member size and uncompressed size follow it.
_SIZED_GZIP_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SIZED_HEADER_BYTES = len(_SIZED_GZIP_PREFIX) + 8
_GZIP_FORMAT, _BARE_DEFLATE = 31, -15
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_MAX_HEADER_BYTES = 1 << 24

Record = tuple[dict[str, str], Callable[[], bytes]]


def format_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record, gzipped at `level` (uncompressed if None). Line breaks in headers are percent-encoded."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}\r\n\r\n"]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    if level is None:
        return record
    compressed = zlib.compress(record, level, _BARE_DEFLATE)
    sizes = struct.pack("<II", _SIZED_HEADER_BYTES + len(compressed) + 8, len(record))
    return b"".join(
        [
            _SIZED_GZIP_PREFIX,
            sizes,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and a block reader that is valid until the next record.

    A truncated or non-WARC file raises `ValueError` or the underlying decompression error.
    """
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(_SIZED_HEADER_BYTES)
        file.seek(offset)
        if (
            prefix[:4] != _SIZED_GZIP_PREFIX[:4]
            or prefix[10:16] != _SIZED_GZIP_PREFIX[10:]
        ):
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=file) if prefix[:2] == b"\x1f\x8b" else file
            )
            return
        member_size = int.from_bytes(prefix[16:20], "little")
        if not _SIZED_HEADER_BYTES < member_size <= file_size - offset:
            raise ValueError("a record is cut short")
        offset += member_size
        yield _read_sized_record(file, offset)


def _read_sized_record(file: BinaryIO, end_offset: int) -> Record:
    decompressor, buffer = zlib.decompressobj(_GZIP_FORMAT), b""
    while not (separator := _BLANK_LINE.search(buffer)):
        if file.tell() >= end_offset or len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError("a record's header does not end")
        buffer += decompressor.decompress(
            file.read(min(512 + len(buffer), end_offset - file.tell()))
        )
    headers = _parse_headers(buffer[: separator.start()])

    def read_block() -> bytes:
        content = buffer[separator.end() :] + decompressor.decompress(
            file.read(end_offset - file.tell())
        )
        return _validate_block_length(
            content[: int(headers["content-length"])], headers
        )

    return headers, read_block


def _read_sequential_records(stream: BinaryIO) -> Iterator[Record]:
    while raw_headers := stream.readline(_MAX_HEADER_BYTES):
        if not raw_headers.strip():
            continue
        while len(raw_headers) <= _MAX_HEADER_BYTES and (
            line := stream.readline(_MAX_HEADER_BYTES)
        ).strip(b"\r\n"):
            raw_headers += line
        headers = _parse_headers(raw_headers)
        length = int(headers["content-length"])
        end_offset = stream.tell() + length
        yield headers, lambda: _validate_block_length(stream.read(length), headers)
        stream.seek(end_offset)
        if stream.read(1) not in (b"\r", b"\n"):
            raise ValueError("a record is cut short")


def _parse_headers(data: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\n[ \t]+", " ", data.decode(errors="replace").replace("\r", "").rstrip()
    ).split("\n")
    headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    return headers


def _validate_block_length(block: bytes, headers: dict[str, str]) -> bytes:
    if len(block) != int(headers["content-length"]):
        raise ValueError("a record is cut short")
    return block


def split_block(headers: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (None if not HTTP) and payload, decoding any chunked transfer encoding."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    stripped_head, is_chunked = re.subn(
        rb"(?i)\r?\ntransfer-encoding:[ \t]*chunked", b"", head
    )
    if is_chunked and (decoded_body := _decode_chunked_body(body)) is not None:
        head, body = stripped_head, decoded_body
    return head.decode(errors="replace"), body


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked body. Return None if it is not chunked, e.g. when a crawler decoded it but kept the header."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return None
