"""Main-text extraction with a recurrent block labeller, based on BoilerNet (Leonhardt, Anand and Khosla, 2020).

A page is represented as a sequence of leaf blocks. Each block is encoded as a vector of its tag path and hashed words,
and a bidirectional LSTM over the whole sequence predicts which blocks belong to the article.

No manual labels are needed. Weak labels come from pages whose markup identifies the article. Paragraphs are also
reused in synthetic layouts (:mod:`shoptrail.llm.html_layouts`), so the model learns to work without semantic markup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    python_values,
    offsets_to_row_indices,
)
from shoptrail.llm.batches import Columns, map_batches
from shoptrail.llm.html_blocks import (
    ARTICLE_MASK,
    BOILERPLATE_MASK,
    PATH_FEATURES,
    Block,
    split_blocks,
)
from shoptrail.llm.html_layouts import generate_synthetic_page
from shoptrail.llm.lstm import SequenceLabeller
from shoptrail.llm.tables import bounded_sample
from shoptrail.llm.words import Words

WORD_FEATURES = 64
MAX_TRAINING_PAGES = 256
MAX_TRAINING_PAGE_BYTES = 128 << 10
SYNTHETIC_PAGES = 1_500
_BLOCKS_PER_BATCH = 1 << 14


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    laid_out_pages: int = SYNTHETIC_PAGES,
    epochs: int = 6,
) -> SequenceLabeller:
    """Train on at most ``max_pages`` pages of up to 128 kB, plus synthetic pages built from their paragraphs.

    Training is deterministic regardless of partitioning. If the input is empty, only synthetic pages are used.
    """
    sample = bounded_sample(pages.select("page_id", "html"), max_pages, "page_id")
    small_pages = sample.filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    parsed = [split_blocks(row.html) for row in small_pages.collect()]
    weak_labels = [
        [
            bool(block.path & ARTICLE_MASK and not block.path & BOILERPLATE_MASK)
            for block in page
        ]
        for page in parsed
    ]
    examples = [
        (page, labels)
        for page, labels in zip(parsed, weak_labels, strict=True)
        if any(labels)
    ]
    paragraphs = [
        block.text
        for page in parsed
        for block in page
        if not block.path & BOILERPLATE_MASK and block.link_share < 0.5
    ]
    examples += [
        generate_synthetic_page(paragraphs, seed) for seed in range(laid_out_pages)
    ]
    blocks, labels = zip(*examples, strict=True)
    features, offsets = _extract_block_features(blocks)
    labeller = SequenceLabeller(features.shape[1])
    labeller.fit(
        list(
            zip(np.split(features, offsets[1:-1]), map(np.array, labels), strict=True)
        ),
        epochs,
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Extract the main text of every input row, including duplicates.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` and ``n_main_blocks``. ``text`` is the article
    blocks in page order, joined by single spaces. It is empty if ``html`` is null or has no article. Pages are never
    truncated, and no shuffle is needed.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        articles, block_counts = [], []
        for parsed in _parse_in_batches(python_values(batch["html"])):
            features, offsets = _extract_block_features(parsed)
            predictions = np.split(
                labeller.predict(features, offsets) > 0.5, offsets[1:-1]
            )
            articles += [
                [block.text for block in compress(*page)]
                for page in zip(parsed, predictions, strict=True)
            ]
            block_counts += map(len, parsed)
        texts = [" ".join(article) for article in articles]
        counts = {
            "n_chars": list(map(len, texts)),
            "n_blocks": block_counts,
            "n_main_blocks": list(map(len, articles)),
        }
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
        } | counts

    schema = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
    return map_batches(pages.select("page_id", "url", "html"), extract_batch, schema)


def _parse_in_batches(pages: Sequence[str | None]) -> Iterator[list[list[Block]]]:
    """Yield batches of parsed pages, sized to limit the model's memory use. A page is never split across batches."""
    batch, block_count = [], 0
    for page in map(split_blocks, pages):
        if batch and block_count + len(page) > _BLOCKS_PER_BATCH:
            yield batch
            batch, block_count = [], 0
        batch.append(page)
        block_count += len(page)
    if batch:
        yield batch


def _extract_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block (tag path, DOM position, length and hashed words) and the page offsets."""
    blocks = [block for page in pages for block in page]
    paths = (
        np.array([block.path for block in blocks], np.int64)[:, None]
        >> np.arange(len(PATH_FEATURES))
        & 1
    )
    depth, closed, opened, link_density = (
        np.array([block[2:] for block in blocks], float).reshape(-1, 4).T
    )
    words = Words.split(pa.array([block.text for block in blocks], pa.string()))
    lengths = np.diff(words.offsets)
    flat_indices = (
        offsets_to_row_indices(words.offsets) * WORD_FEATURES
        + (words.hashes() % WORD_FEATURES).view(np.int64)[words.codes]
    )
    hashed_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_FEATURES
    ).reshape(-1, WORD_FEATURES)
    transition_flags = [
        tag_count > threshold
        for tag_count in (closed, opened)
        for threshold in range(3)
    ]
    block_counts = [len(page) for page in pages]
    has_article_markup = np.repeat(
        [any(block.path & ARTICLE_MASK for block in page) for page in pages],
        block_counts,
    )
    size_features = np.minimum(depth, 8) / 8, np.log1p(np.minimum(lengths, 200)) / 3
    structural_features = np.column_stack(
        [*size_features, link_density, *transition_flags, has_article_markup]
    )
    # Upweight paths and downweight words in short blocks, so that explicit markup outweighs a hash collision.
    features = np.hstack(
        [2 * paths, structural_features, hashed_counts / (lengths[:, None] + 4)],
        dtype=np.float32,
    )
    return features, lengths_to_offsets(block_counts)
