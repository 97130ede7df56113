"""Serialize and parse WARC 1.1 records, framed according to "Zstandard Compression for WARC Files 1.0".

A ``.warc.zst`` file starts with a skippable frame containing a compression dictionary. Each record is stored in its
own frame to allow random access by offset, while the dictionary compresses content shared across records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers for the dictionary frame, the first of the 16 skippable frame types, and a data frame.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAME = 0x184D2A50
_DATA_FRAME = zstandard.FRAME_HEADER

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"%s%s%s" % (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
        block,
        _BLANK_LINE,
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a single WARC record into its headers and content block."""
    headers, body = parse_message(record)
    if not record.startswith(b"WARC/") or len(body) != int(
        headers.get("content-length", -1)
    ) + len(_BLANK_LINE):
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, body[: -len(_BLANK_LINE)]


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def dictionary_frame(dictionary: bytes) -> bytes:
    return skippable_frame(
        DICTIONARY_FRAME,
        zstandard.ZstdCompressor(write_checksum=True).compress(dictionary),
    )


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each data frame."""
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic & ~0xF == SKIPPABLE_FRAME:
            content = archive[offset + 8 : offset + 8 + size]
            offset = offset + 8 + size
            if magic == DICTIONARY_FRAME:
                dictionary = (
                    zstandard.decompress(content)
                    if content.startswith(_DATA_FRAME)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            size = _frame_size(view[offset:])
            yield offset, size, decompressor.decompress(view[offset : offset + size])
            offset += size


def _frame_size(frame: memoryview) -> int:
    """Compute a frame's compressed size by scanning its block headers.

    Each header is three bytes: one bit for the last-block flag, two for the block type and the rest for its size.
    """
    size = zstandard.frame_header_size(frame)
    is_last_block = False
    while not is_last_block:
        if size + 3 > len(frame):
            raise ValueError("the archive ends within a frame")
        header = int.from_bytes(frame[size : size + 3], "little")
        is_last_block = header & 1
        size += 3 + (1 if header >> 1 & 3 == _RUN_LENGTH_BLOCK else header >> 3)
    return size + 4 * zstandard.get_frame_parameters(frame).has_checksum
