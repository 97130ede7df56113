"""Detect benchmark contamination in a corpus, including items whose numbers, names and units have been changed.

Items and documents are tokenized into templates (:mod:`shoptrail.llm.templates`) and joined on token window hashes.
Windows that match at the same relative offset form an *alignment*. It is accepted only if its slot substitutions are
consistent: each value in the item always maps to the same replacement, and distinct names stay distinct.

A template window that is mostly slots would match any numeric table, so it is expanded until its plain word count
reaches half the normal window size. An item with fewer plain words than that is matched on its whole template.

A size-bounded Bloom filter drops nearly all corpus windows before the shuffle. It has no false negatives, so a larger
benchmark only increases the shuffle size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import concat_ranges
from shoptrail.llm.batches import Columns, map_partitions
from shoptrail.llm.tables import deduplicate_by_key
from shoptrail.llm.templates import (
    KIND_BITS,
    NAME,
    WORD,
    Tokenization,
    tokenize_batches,
)
from shoptrail.runtime import materialize, materialize_with_metrics

# The Bloom filter uses about four 64-bit cells per window, capped at 32 MB.
MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for contamination detection.

    A document is contaminated if it matches ``min_tokens`` of an item's tokens, or all of them if the item has fewer.
    Items shorter than ``window`` are matched in full. Items shorter than ``min_item_tokens`` may be common phrases,
    so they are only matched literally and are reported separately. ``min_consistency`` is the fraction of an
    alignment's slot substitutions that must agree.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 6
    min_consistency: float = 0.8

    @property
    def window_words(self) -> int:
        """Target number of plain words when expanding a template window."""
        return (self.window + 1) // 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings | None = None,
) -> DataFrame:
    """Return one row per contaminated (``doc_id``, ``item_id``) pair.

    ``coverage`` is the fraction of the item that matched, and ``reparameterised`` is true if template coverage exceeds
    literal coverage. Case and punctuation are ignored. Null and empty texts never match. Both inputs are
    deduplicated, and rows with a null id are dropped. Matches of short items do not count as contamination;
    :func:`build_contamination_report` lists them.
    """
    return _find_contaminated_pairs(
        deduplicate_by_key(documents.select("doc_id", "text")),
        benchmark,
        settings or ContaminationSettings(),
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings | None = None,
) -> DataFrame:
    """Aggregate the results of :func:`find_contamination` per document.

    Reports ``contaminated``, ``item_ids``, the maximum ``coverage`` and ``reparameterised``. ``short_item_ids`` lists
    the items below ``min_item_tokens`` that match literally and in full. They do not affect the other columns.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"))
    is_contaminated = ~F.col("short")
    matches_by_doc = (
        _match_benchmark_items(
            texts, benchmark, settings or ContaminationSettings(), with_short_items=True
        )
        .groupBy("doc_id")
        .agg(
            F.bool_or(is_contaminated).alias("contaminated"),
            F.sort_array(
                F.collect_list(F.when(is_contaminated, F.col("item_id")))
            ).alias("item_ids"),
            F.max(F.when(is_contaminated, F.col("coverage"))).alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
            F.sort_array(
                F.collect_list(F.when(~is_contaminated, F.col("item_id")))
            ).alias("short_item_ids"),
        )
    )
    report = texts.select("doc_id").join(matches_by_doc, "doc_id", "left")
    defaults = {"contaminated": False, "coverage": 0.0, "reparameterised": False}
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("item_ids", "short_item_ids")
    }
    return report.fillna(defaults).withColumns(array_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings | None = None,
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by :func:`find_contamination`."""
    documents = deduplicate_by_key(documents)
    contaminated = materialize(
        _find_contaminated_pairs(
            documents.select("doc_id", "text"),
            benchmark,
            settings or ContaminationSettings(),
        )
    )
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _find_contaminated_pairs(
    texts: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    return _match_benchmark_items(
        texts, benchmark, settings, with_short_items=False
    ).drop("short")


def _match_benchmark_items(
    texts: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings,
    *,
    with_short_items: bool,
) -> DataFrame:
    """Return one row per matching (document, item) pair, flagging items below ``min_item_tokens`` as ``short``."""
    items = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    windows = _build_item_windows(items, settings)
    is_short = F.col("item_size") < settings.min_item_tokens
    item_windows, metrics = materialize_with_metrics(
        windows if with_short_items else windows.filter(~is_short),
        windows=F.count("*"),
        literal_widths=F.collect_set(F.when(~F.col("masked"), F.size("item_tokens"))),
        masked_widths=F.collect_set(F.when(F.col("masked"), F.size("item_tokens"))),
    )
    widths = {
        False: sorted(metrics["literal_widths"]),
        True: sorted(metrics["masked_widths"]),
    }
    candidates = _build_document_windows(
        texts, _build_bloom_filter(item_windows, metrics["windows"]), widths, settings
    )
    matched = (
        _score_alignments(candidates.join(item_windows, "key"))
        .filter(F.col("consistency") >= settings.min_consistency)
        .groupBy("doc_id", "item_id", "masked", "item_size")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
                "matched"
            )
        )
        .filter(F.col("matched") >= F.least("item_size", F.lit(settings.min_tokens)))
    )
    coverage = F.col("matched") / F.col("item_size")
    literal_coverage = F.max(F.when(F.col("masked"), 0.0).otherwise(coverage))
    return matched.groupBy("doc_id", "item_id").agg(
        F.max(coverage).alias("coverage"),
        (F.max(coverage) > literal_coverage).alias("reparameterised"),
        F.bool_and(is_short).alias("short"),
    )


def _build_item_windows(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, tokenization in tokenize_batches(batches):
            starts, ends = _item_spans(tokenization, settings)
            rows = tokenization.rows_at(starts)
            yield {
                "key": tokenization.keys(starts, ends),
                "item_id": batch["item_id"].take(rows),
                "masked": np.full(len(rows), tokenization.masked),
                "item_size": np.diff(tokenization.offsets)[rows],
                "item_start": starts - tokenization.offsets[rows],
                "item_tokens": tokenization.tokens_of(starts, ends),
            }

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"key bigint, item_id {id_type}, masked boolean, item_size int, item_start int, item_tokens array<bigint>"
    return map_partitions(items, generate_windows, schema)


def _item_spans(
    tokenization: Tokenization, settings: ContaminationSettings
) -> np.ndarray:
    """Return the start and end offsets of the item windows."""
    sizes = np.diff(tokenization.offsets)
    widths = np.minimum(sizes, settings.window)
    min_size = max(settings.min_item_tokens, 1) if tokenization.masked else 1
    counts = np.where(sizes >= min_size, sizes - widths + 1, 0)
    starts = concat_ranges(tokenization.offsets[:-1], counts)
    ends = starts + np.repeat(widths, counts)
    return (
        _expand_windows(tokenization, starts, ends, settings)
        if tokenization.masked
        else np.stack([starts, ends])
    )


def _expand_windows(
    tokenization: Tokenization,
    starts: np.ndarray,
    ends: np.ndarray,
    settings: ContaminationSettings,
) -> np.ndarray:
    """Expand each window to ``window_words`` plain words, once forwards and once backwards.

    Items with too few plain words use a single window over the whole item. Together, the windows cover every token
    of an item. Only items with no plain words get no template, as nothing identifies them once their slots change.
    """
    words_before = tokenization.words_before
    min_words = settings.window_words
    rows = tokenization.rows_at(starts)
    item_starts = tokenization.offsets[rows]
    item_ends = tokenization.offsets[rows + 1]
    new_ends = np.maximum(
        ends, np.searchsorted(words_before, words_before[starts] + min_words)
    )
    new_starts = np.minimum(
        starts,
        np.searchsorted(words_before, words_before[ends] - min_words, side="right") - 1,
    )
    # Expanding from every position in a run of slots would take quadratic space. Beyond min_tokens, where a single
    # window already counts as contamination, keep only the windows from the two ends of the run.
    is_anchored = (
        (words_before[ends] > words_before[starts])
        | (starts == item_starts)
        | (ends == item_ends)
    )
    word_counts = words_before[item_ends] - words_before[item_starts]
    spans = (
        np.stack([starts, new_ends])[
            :,
            (new_ends <= item_ends)
            & (is_anchored | (new_ends - starts <= settings.min_tokens)),
        ],
        np.stack([new_starts, ends])[
            :,
            (new_starts >= item_starts)
            & (is_anchored | (ends - new_starts <= settings.min_tokens)),
        ],
        np.stack([item_starts, item_ends])[
            :, (word_counts > 0) & (word_counts < min_words)
        ],
    )
    return np.unique(np.hstack(spans), axis=1)


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter: a key's low bits select a cell, and its top 12 bits select two bits in it."""
    num_cells = min(1 << (4 * count).bit_length(), MAX_FILTER_CELLS)
    bits = F.expr(
        "shiftleft(1L, int(shiftrightunsigned(key, 58))) | shiftleft(1L, int(shiftright(key, 52) & 63))"
    )
    cell_masks = (
        windows.groupBy(F.col("key").bitwiseAND(num_cells - 1))
        .agg(F.bit_or(bits))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _build_document_windows(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    widths: dict[bool, list[int]],
    settings: ContaminationSettings,
) -> DataFrame:
    """Return the document windows that pass the Bloom filter.

    ``widths`` maps each tokenization's ``masked`` flag to its window widths, in ascending order.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, tokenization in tokenize_batches(batches):
            for width, starts, keys in _iter_window_keys(
                tokenization, widths[tokenization.masked], settings
            ):
                cells = broadcast_filter.value[keys & (len(broadcast_filter.value) - 1)]
                starts = starts[
                    np.flatnonzero(
                        (cells >> (keys >> 58 & 63)) & (cells >> (keys >> 52 & 63)) & 1
                    )
                ]
                rows = tokenization.rows_at(starts)
                in_bounds = starts + width <= tokenization.offsets[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]
                yield {
                    "key": tokenization.keys(starts, starts + width),
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts - tokenization.offsets[rows],
                    "tokens": tokenization.tokens_of(starts, starts + width),
                }

    return map_partitions(
        texts,
        generate_windows,
        "key bigint, doc_id bigint, start int, tokens array<bigint>",
    )


def _iter_window_keys(
    tokenization: Tokenization, widths: list[int], settings: ContaminationSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, keys)`` for the windows that could match an item. ``widths`` must be ascending.

    An expanded window never contains more than ``window_words`` plain words, which prunes nearly all prose.
    """
    starts = np.arange(len(tokenization.tokens))
    for width in widths:
        starts = starts[
            : np.searchsorted(starts, len(tokenization.tokens) - width, side="right")
        ]
        if width <= settings.window:
            yield width, starts, tokenization.keys(slice(-width), slice(width, None))
        else:
            word_counts = (
                tokenization.words_before[starts + width]
                - tokenization.words_before[starts]
            )
            starts = starts[word_counts <= settings.window_words]
            yield width, starts, tokenization.keys(starts, starts + width)


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Compute the covered item positions (``places``) and the slot ``consistency`` of each alignment.

    Consistency is the number of distinct slot values divided by the number of distinct substitutions, or the same
    ratio for names in the reverse direction if that is lower. Each group is bounded by the windows of one item.
    """
    original = F.col("original")
    replacement = F.col("tokens")[F.col("pos")]
    kind = F.when(F.col("masked"), original.bitwiseAND(KIND_BITS))

    def compute_consistency(values: Column, is_slot: Column) -> Column:
        distinct_counts = (
            F.size(F.collect_set(F.when(is_slot, column)))
            for column in (values, F.xxhash64(original, replacement))
        )
        return F.try_divide(*distinct_counts)

    return (
        matches.select("*", F.posexplode("item_tokens").alias("pos", "original"))
        .groupBy(
            "doc_id",
            "item_id",
            "masked",
            "item_size",
            F.col("start") - F.col("item_start"),
        )
        .agg(
            F.sort_array(F.collect_set(F.col("item_start") + F.col("pos"))).alias(
                "places"
            ),
            F.least(
                F.lit(1.0),
                compute_consistency(original, kind != WORD),
                compute_consistency(replacement, kind == NAME),
            ).alias("consistency"),
        )
    )
