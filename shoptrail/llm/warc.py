"""Write pages to dictionary-compressed WARC archives and read them back."""

from __future__ import annotations

import math
import re
import string
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.filesystem import FileSystem
from shoptrail.llm import warc_format
from shoptrail.llm.batches import BATCH_BYTES, Columns, map_partitions
from shoptrail.llm.tables import bounded_sample, deduplicate_by_key
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10
MAX_SAMPLE_RECORDS = 1_000
MAX_SAMPLE_RECORD_BYTES = 128 << 10

_NO_URL = "about:blank"
_RECORD_ID = re.compile(r"<urn:shoptrail:page:(-?\d+)>")
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary, archive string, offset bigint, stored_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
    max_sample_records: int = MAX_SAMPLE_RECORDS,
) -> None:
    """Write one WARC record per page to a new ``output_dir``, in files of up to roughly ``archive_bytes``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest ID becomes a response record and the rest become revisit records
    that refer to it. A null URL is stored as ``about:blank``, and characters invalid in a URI are percent-encoded.
    Rows with a null ID are dropped and duplicate rows are archived once. The compression dictionary is trained on
    at most ``max_sample_records`` records.

    Output goes through Spark's writer, so any file system is supported and failed tasks leave no partial files.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(pages, date, max_sample_records)
    pack = partial(
        _pack_archives,
        date=date,
        dictionary=dictionary,
        level=level,
        archive_bytes=archive_bytes,
    )
    records = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    archives = map_partitions(records, pack, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, lineSep="\n")
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names_in(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir``, returning one row per response or revisit record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response a revisit refers to),
    ``payload_bytes`` and ``payload_digest`` (of the full payload), ``payload`` (null for a revisit), and the record's
    location: ``archive``, ``offset`` and ``stored_bytes``. Each response is verified against its digest, and a
    corrupt archive fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    return map_partitions(
        files.select("path", "content"), _unpack_archives, _RECORD_SCHEMA
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page_id`` with a duplicate payload to the ``original`` page's ID and URL.

    Shuffles digests rather than payloads.
    """
    large_pages = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    first_page = F.min(F.struct("page_id", "url"))
    originals = digests.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests.drop("url"), originals.filter("pages > 1"), "digest"
    )
    return materialize(
        duplicates.filter("page_id != original.page_id").select("page_id", "original")
    )


def _train_dictionary(pages: DataFrame, date: str, max_records: int) -> bytes:
    sample = bounded_sample(pages, max_records, "page_id").filter(
        F.length("payload") <= MAX_SAMPLE_RECORD_BYTES
    )
    records = [
        _build_record(date, *page) for page in sample.collect() or [(0, None, b"")]
    ]
    # Dictionary training fails with too few samples but accepts duplicates, so pad by repeating them.
    records *= math.ceil(32 / len(records))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=1024, d=8, split_point=1.0
    ).as_bytes()


def _build_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return warc_format.format_record(
        headers, http_head if original else http_head + payload
    )


def _format_record_id(page_id: int) -> str:
    return f"<urn:shoptrail:page:{page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    return int(match[1]) if (match := _RECORD_ID.fullmatch(record_id)) else None


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _pack_archives(
    batches: Iterator[pa.RecordBatch],
    date: str,
    dictionary: bytes,
    level: int,
    archive_bytes: int,
) -> Iterator[Columns]:
    """Yield one row per archive, ending in a skippable frame that absorbs the text writer's trailing newline."""
    header = warc_format.dictionary_frame(dictionary)
    trailer = warc_format.skippable_frame(
        warc_format.SKIPPABLE_FRAME, b"\n"
    ).removesuffix(b"\n")
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = bytearray()
    for page in (page for batch in batches for page in batch.to_pylist()):
        frames += compressor.compress(_build_record(date, **page))
        if len(frames) >= archive_bytes:
            yield {"archive": [b"".join((header, frames, trailer))]}
            frames.clear()
    if frames:
        yield {"archive": [b"".join((header, frames, trailer))]}


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        for row in _iter_archived_pages(**archive):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"") + row["stored_bytes"]
            if buffered_bytes >= BATCH_BYTES:
                yield {name: [row[name] for row in rows] for name in rows[0]}
                rows, buffered_bytes = [], 0
    if rows:
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _iter_archived_pages(path: str, content: bytes) -> Iterator[dict]:
    try:
        for offset, size, record in warc_format.read_frames(content):
            headers, block = warc_format.parse_record(record)
            if headers["warc-type"] in ("response", "revisit"):
                yield _record_to_row(headers, block) | {
                    "archive": path,
                    "offset": offset,
                    "stored_bytes": size,
                }
    except (KeyError, ValueError, struct.error, zstandard.ZstdError) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = warc_format.parse_message(block)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and digest != warc_format.payload_digest(payload):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(headers["warc-record-id"]),
        "url": (
            None
            if headers["warc-target-uri"] == _NO_URL
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
