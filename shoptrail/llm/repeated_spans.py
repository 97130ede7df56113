"""Exact substring deduplication: keep the first occurrence of every long byte string and remove the later ones.

A *window* is the first ``length`` bytes of a suffix. Equal windows are adjacent in a suffix array, but the array for
a whole corpus does not fit in one task. It is therefore sharded so that equal windows are always co-located:

1. A window's *anchor* is the minimum hash of its short substrings (a minimizer), so equal windows have equal anchors.
   Consecutive windows usually share an anchor and are shuffled together as one *segment* of text.
2. A segment whose anchor occurs only once in the corpus cannot be a duplicate, so its bytes are not sent to a shard.
3. The remaining segments are sharded by anchor, and :mod:`shoptrail.llm.suffix_sort` sorts each shard's suffixes.

Hashes are used only for partitioning; windows are always compared byte for byte. Batches are formed in id order,
so a task retried after an executor failure assigns every row to the same shard as the first attempt.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    python_values,
    concat_ranges,
    run_start_mask,
    utf8_bytes,
)
from shoptrail.llm.batches import Columns, map_batches, map_groups
from shoptrail.llm.suffix_sort import BUCKET_KEY_BYTES, SuffixSorter
from shoptrail.llm.tables import (
    freeing_shuffles,
    deduplicate_by_key,
    unique_column_name,
)
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize, materialize_with_metrics, shuffle_partitions

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 1 << 20
MAX_ANCHOR_BYTES = 32
# Anchors are chosen for this many windows at a time, which keeps the working arrays in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
# An anchor with fewer segments than this causes no significant skew, even in a small corpus.
_MIN_HOT_SEGMENTS = 256
_PERIODS_PER_SEGMENT = 64


def find_repeated_spans(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find all bytes covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Occurrences may overlap
    but never cross documents. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``spans`` (the sorted, maximal duplicate byte
    ranges, as ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes). A null or short text has no spans.
    Rows with a null id are dropped, and rows are deduplicated by id first so a document never matches its own copy.
    """
    return _with_spans(
        deduplicate_by_key(documents.select("doc_id", "text")), length, shard_bytes
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans("text", "spans", whole_characters=False).alias("kept"),
    )


def remove_repeated_spans(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document's ``text``.

    A character partially covered by a span is removed entirely, and a document with no text left is dropped. Null
    and empty input texts pass through unchanged.
    """
    documents = deduplicate_by_key(documents)
    spans_col = unique_column_name(documents, "spans")
    spans_df = _with_spans(
        documents.select("doc_id", "text"), length, shard_bytes
    ).withColumnRenamed("spans", spans_col)
    cleaned_df = spans_df.join(documents.drop("text"), "doc_id").withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            _remove_spans("text", spans_col, whole_characters=True).cast("string"),
        ),
    )
    return cleaned_df.filter((F.size(spans_col) == 0) | (F.col("text") != "")).select(
        *(f"`{name}`" for name in documents.columns)
    )


def _with_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Add the ``spans`` column. Both joins read the same columns of ``texts``, so Spark shuffles them only once."""
    if length < BUCKET_KEY_BYTES:
        raise ValueError(f"repeats must be at least {BUCKET_KEY_BYTES} bytes long")
    segments_df, num_shards = _find_shared_segments(texts, length, shard_bytes)
    doc_segments_df = segments_df.groupBy("doc_id").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "windows", "anchor", "hot"))
        ).alias("segments")
    )
    sharded_df = map_batches(
        texts.join(doc_segments_df, "doc_id").sortWithinPartitions("doc_id"),
        partial(_assign_segment_shards, length=length, shards=num_shards),
        "shard bigint, doc_id bigint, start int, end int, bytes binary",
    )
    find_repeats = partial(_find_repeats_in_shard, length=length)
    repeats_df = map_groups(
        sharded_df, "shard", find_repeats, "doc_id bigint, start int, end int"
    )
    return texts.join(_merge_spans(repeats_df), "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


@freeing_shuffles()
def _find_shared_segments(
    texts: DataFrame, length: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """The segments whose anchor occurs more than once, and the number of shards that they need.

    An anchor is ``hot`` if its segments would fill a shard, or half of what a task should get.
    """
    segments_df = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_list_segments, length=length),
        "anchor bigint, doc_id bigint, start int, windows int, copies int",
    )
    # One row per batch holds an anchor's count. The rest are known to be shared, so salt them by doc_id to avoid skew.
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("copies") == 0, F.col("doc_id"))
    )
    shared_df, metrics = materialize_with_metrics(
        segments_df.withColumn("copies", F.sum("copies").over(anchor_window)).filter(
            "copies != 1"
        ),
        segments=F.count("*"),
        bytes=F.coalesce(F.sum(F.col("windows") + length - 1), F.lit(1)),
    )
    segments_per_partition = metrics["segments"] // shuffle_partitions(
        texts.sparkSession
    )
    hot_threshold = min(
        shard_bytes // length, max(segments_per_partition // 2, _MIN_HOT_SEGMENTS)
    )
    hot_df = materialize(
        shared_df.filter(F.col("copies") > hot_threshold)
        .select("anchor", F.lit(True).alias("hot"))
        .distinct()
    )
    return lookup_join(shared_df, hot_df, "anchor", "left").fillna(
        {"hot": False}
    ), math.ceil(metrics["bytes"] / shard_bytes)


def _list_segments(batch: pa.RecordBatch, length: int) -> Columns:
    """Split a batch into segments. ``copies`` is the anchor's count in the batch on its first segment, otherwise 0."""
    data, offsets = utf8_bytes(batch["text"])
    rows, starts, window_counts, anchors = _merge_periodic_segments(
        *_split_at_anchor_changes(data, offsets, length)
    )
    _, first_indices, counts = np.unique(anchors, return_index=True, return_counts=True)
    copies = np.zeros(len(anchors), np.int32)
    copies[first_indices] = counts
    doc_ids = batch["doc_id"].take(rows)
    return {
        "anchor": anchors,
        "doc_id": doc_ids,
        "start": starts,
        "windows": window_counts,
        "copies": copies,
    }


def _split_at_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start offset within its text, window count and anchor."""
    # Windows that cross a document boundary get their own segments, which are dropped below.
    boundaries = np.union1d(offsets, offsets - length + 1)
    total_windows = len(data) - length + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for base in range(0, total_windows, _WINDOWS_PER_BATCH):
        hashes, anchor_positions = _choose_anchors(
            data[base : base + _WINDOWS_PER_BATCH + length - 1], length
        )
        is_start = run_start_mask(anchor_positions)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(boundaries, [base, base + len(anchor_positions)])
                )
            ]
            - base
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(base + local_starts)
        anchors.append(hashes[anchor_positions[local_starts]])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    window_counts = np.diff(starts, append=total_windows)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    return (
        rows[in_bounds],
        (starts - offsets[rows])[in_bounds],
        window_counts[in_bounds],
        anchors[in_bounds],
    )


def _merge_periodic_segments(
    rows: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the later segments of a long periodic run, which would otherwise produce one segment per period."""
    indices = np.arange(len(rows))
    period_index = indices - np.maximum.accumulate(
        indices * (run_start_mask(rows) | run_start_mask(anchors))
    )
    group_starts = np.flatnonzero(
        (period_index < _PERIODS_PER_SEGMENT)
        | (period_index % _PERIODS_PER_SEGMENT == 0)
    )
    return (
        rows[group_starts],
        starts[group_starts],
        np.add.reduceat(window_counts, group_starts),
        anchors[group_starts],
    )


def _choose_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the position of each window's leftmost minimum hash."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
    width = 8
    while 2 * width <= min(MAX_ANCHOR_BYTES, length // 2):
        hashes = hashes[:-width] * (GOLDEN_GAMMA + np.uint64(width)) + hashes[width:]
        width = 2 * width
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    # Always compare on the high 32 bits, regardless of the window's location; the low bits store the position.
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    num_candidates = length - width + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        num_compared = num_compared + step
    return hashes, (minima & position_mask).view(np.int64)


def _assign_segment_shards(batch: pa.RecordBatch, length: int, shards: int) -> Columns:
    """Extract each segment's bytes and assign its shard. Segments with a hot anchor are sharded per window.

    Segments are deduplicated within the batch, so heavily repeated bytes are shuffled only once per batch.
    Later occurrences are emitted with null bytes, which marks them as confirmed duplicates.
    """
    seen: set[bytes] = set()
    rows: list[list] = []

    def emit_segment(
        doc_id: int, start: int, payload: bytes, anchor: int, is_hot: bool
    ) -> None:
        end = start + len(payload)
        if payload in seen:
            if rows[-1][4] is None and rows[-1][1] == doc_id and rows[-1][3] >= start:
                rows[-1][3] = end
            else:
                rows.append([len(rows) % shards, doc_id, start, end, None])
        elif is_hot and len(payload) > length:
            for offset in range(len(payload) - length + 1):
                emit_segment(
                    doc_id,
                    start + offset,
                    payload[offset : offset + length],
                    anchor,
                    is_hot,
                )
        else:
            rows.append(
                [
                    (xxhash.xxh3_64_intdigest(payload) if is_hot else anchor) % shards,
                    doc_id,
                    start,
                    end,
                    payload,
                ]
            )
        seen.add(payload)

    segments = list(
        zip(*map(python_values, batch["segments"].flatten().flatten()), strict=True)
    )
    texts = python_values(batch["text"].cast(pa.binary()))
    bounds = pairwise(python_values(batch["segments"].offsets))
    for doc_id, text, (lo, hi) in zip(
        python_values(batch["doc_id"]), texts, bounds, strict=True
    ):
        for start, window_count, anchor, is_hot in segments[lo:hi]:
            emit_segment(
                doc_id,
                start,
                text[start : start + window_count + length - 1],
                anchor,
                is_hot,
            )
    return dict(
        zip(
            ("shard", "doc_id", "start", "end", "bytes"),
            zip(*rows, strict=True),
            strict=True,
        )
    )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> Columns:
    """Return the byte ranges of duplicate windows in the shard's suffix array, excluding each first occurrence."""
    # Concatenate in corpus order so that the first occurrence has the smallest position.
    segments = shard.drop_null().sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    text = b"".join(python_values(segments["bytes"]))
    starts = segments["start"].to_numpy()
    sizes = segments["end"].to_numpy() - starts
    offsets = lengths_to_offsets(sizes)
    windows = np.ndarray(len(text), f"S{length}", text + bytes(length), strides=1)
    is_duplicate = np.zeros(len(text), bool)
    for suffixes in SuffixSorter(text).sorted_buckets(
        concat_ranges(offsets[:-1], sizes - length + 1)
    ):
        is_duplicate[suffixes] = True
        is_duplicate[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(run_start_mask(windows[suffixes]))
            )
        ] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, side="right") - 1
    shift = starts[rows] - offsets[rows]
    spans = {
        "doc_id": segments["doc_id"].to_numpy()[rows],
        "start": run_starts + shift,
        "end": run_ends + shift + length - 1,
    }
    known_duplicates = shard.filter(shard["bytes"].is_null())
    return {
        name: np.concatenate([values, known_duplicates[name].to_numpy()])
        for name, values in spans.items()
    }


def _merge_spans(repeats_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges into one ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats_df.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn(
            "span",
            F.count_if("opens").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text_col: str, spans_col: str, whole_characters: bool) -> Column:
    """Return a binary column containing the text with its spans removed."""

    def strip_spans(raw: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(raw),
        ]
        chunks = [
            raw[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        return b"".join(
            chunk.decode(errors="ignore").encode() if whole_characters else chunk
            for chunk in chunks
        )

    def strip_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        raw = python_values(texts.cast(pa.binary()).fill_null(b""))
        return pa.array(list(map(strip_spans, raw, spans.to_pylist())), pa.binary())

    # Mark the UDF as nondeterministic so that a downstream filter on its result does not evaluate it twice.
    return F.arrow_udf(strip_spans_batch, "binary").asNondeterministic()(
        text_col, spans_col
    )
