"""Document quality filtering: two fixed rules, followed by an isolation forest over heuristic text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    python_values,
    row_sums,
    offsets_to_row_indices,
    utf8_bytes,
)
from shoptrail.llm.batches import Columns, map_batches
from shoptrail.llm.isolation_forest import IsolationForest
from shoptrail.llm.tables import bounded_sample
from shoptrail.llm.words import Words
from shoptrail.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 20_000
# Thresholds are integer multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 1_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marks",
    "n_upper_words",
    "n_plain_words",
    "n_doubled_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts per row. Words are split on ASCII whitespace; null text yields 0.

    * ``n_words``: words; ``word_chars``: code points in those words; ``n_symbols``: code points in :data:`SYMBOLS`;
      ``n_marks``: non-alphanumeric ASCII code points in words.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in any trigram that occurs more than once in the text; ``n_doubled_words``: words
      equal to the previous word.
    * ``n_upper_words``: upper-case words; ``n_plain_words``: alphabetic words, allowing one trailing mark.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    return map_batches(
        documents.select("doc_id", "text"), _compute_batch_statistics, schema
    )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return :func:`compute_rule_statistics` plus ``base_failed``, ``kept``, ``anomaly_score`` and ``threshold``.

    A row fails the base rules if it is too short (including null or empty text) or too repetitive. Other rows are
    kept if their score is below the threshold. The forest is trained on at most ``max_training_rows`` documents
    with a ``quality`` of 1 in ``labels``. The threshold minimises classification errors over all labelled rows.

    Null labels are ignored, and conflicting labels for an id resolve to the lowest. Without both good and bad
    examples, only the base rules apply. Duplicate rows are preserved.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats = materialize(
        compute_rule_statistics(documents).withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    labelled = materialize(stats.filter("NOT base_failed").join(doc_labels, "doc_id"))
    examples = (
        bounded_sample(labelled.filter("good"), max_training_rows, "doc_id")
        .select(*_features())
        .toArrow()
    )
    score, threshold = F.lit(0.0), 1.0
    if len(examples) > 1:
        score = _anomaly_score(IsolationForest.fit(np.column_stack(examples.columns)))
        threshold = _calibrate_threshold(labelled.select("good", score.alias("score")))
    is_kept = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    return stats.withColumn("anomaly_score", score).withColumns(
        {"threshold": F.lit(threshold), "kept": is_kept}
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    row_indices = offsets_to_row_indices(words.offsets)
    word_bytes, byte_offsets = utf8_bytes(words.distinct)
    ends_with_mark = (
        _IS_MARK[word_bytes[byte_offsets[1:] - 1]] if len(word_bytes) else False
    )
    has_alpha_prefix = np.asarray(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(words.distinct, 0, -1))
    )
    word_stats = {
        "word_chars": pc.utf8_length(words.distinct),
        "n_symbols": row_sums(_IS_SYMBOL[word_bytes], byte_offsets),
        "n_marks": row_sums(_IS_MARK[word_bytes], byte_offsets),
        "n_upper_words": pc.utf8_is_upper(words.distinct),
        "n_plain_words": np.asarray(pc.utf8_is_alpha(words.distinct))
        | (ends_with_mark & has_alpha_prefix),
    }
    texts = python_values(batch["text"].cast(pa.binary()).fill_null(b""))
    lines_by_doc = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    is_doubled = (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    return {
        name: row_sums(np.asarray(values)[words.codes], words.offsets)
        for name, values in word_stats.items()
    } | {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": row_sums(
            _repeated_trigram_mask(words.codes, row_indices), words.offsets
        ),
        "n_doubled_words": np.bincount(
            row_indices[1:][is_doubled], minlength=len(batch)
        ),
    }


def _repeated_trigram_mask(codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Whether each word lies in three consecutive ones that its text has more than once.

    Starts are numbered by their text and first word, then by one more word each time. One that is alone drops out.
    """
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    group_ids = row_indices[starts]
    for shift in range(3):
        prefix_keys = group_ids.astype(np.int64) << 32 | codes[starts + shift]
        group_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _features() -> list[Column]:
    """Return the statistics as ratios, so that length alone does not make a document an outlier."""
    denominators = {
        "n_symbols": "word_chars",
        "n_marks": "word_chars",
        "n_dup_lines": "n_lines",
    }
    numerators = [name for name in STATISTICS if name not in ("n_words", "n_lines")]
    return [
        (F.col(name) / F.greatest(denominators.get(name, "n_words"), F.lit(1))).alias(
            name
        )
        for name in numerators
    ]


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.score(np.column_stack(features.flatten())))

    return F.arrow_udf(score, "double")(F.struct(*_features()))


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the median of the thresholds that misclassify the fewest rows, using a histogram of all scores."""
    histogram = np.zeros((2, SCORE_STEPS + 1))
    for good, score_bin, count in (
        scored.groupBy("good", F.floor(F.col("score") * SCORE_STEPS)).count().collect()
    ):
        histogram[int(good), score_bin] = count
    bad, good = histogram
    if not bad.any():
        return 1.0
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_STEPS
