"""Test every operator on empty input, null and duplicate IDs, and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import batches, queries
from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.decontamination import build_contamination_report
from shoptrail.llm.extraction import extract_main_text, train_block_labeller
from shoptrail.llm.language import LanguageModel, identify_languages
from shoptrail.llm.near_duplicates import near_duplicate_classes
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.repeated_spans import find_repeated_spans
from shoptrail.llm.tables import bounded_sample, deduplicate_by_key
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.llm.urls import UrlClassifier, classify_urls
from shoptrail.llm.warc import read_archives, write_archives
from shoptrail.runtime import scratch_path
from tests.llm.support import CLASHING_COLUMNS, collect_sorted_by_id, generate_text

ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (2, "a"),
    (2, "b"),
    (3, None),
    (None, generate_text(1, 60)),
    (None, None),
]


def archived(rows):
    write_archives(rows, archive_dir := scratch_path(rows.sparkSession, "warc"))
    return read_archives(rows.sparkSession, archive_dir)


PER_ROW_TRANSFORMS = {
    "quality": lambda rows: evaluate_quality(rows, rows),
    "extraction": lambda rows: extract_main_text(
        rows, train_block_labeller(rows, laid_out_pages=40)
    ),
    "language": lambda rows: identify_languages(rows, LanguageModel.train(rows)),
    "urls": lambda rows: classify_urls(rows, UrlClassifier.train(rows)),
    "token_counts": lambda rows: count_tokens(
        rows, Tokenizer.from_file(queries.COUNTING_VOCABULARY)
    ),
    "bpe": lambda rows: encode_documents(
        rows, Tokenizer.from_file(queries.ENCODING_VOCABULARY), with_decoded=True
    ),
}
PER_ID_TRANSFORMS = {
    "decontamination": lambda rows: build_contamination_report(rows, rows),
    "warc": archived,
    "repeated_spans": find_repeated_spans,
    "near_duplicates": near_duplicate_classes,
}


def make_combined_df(spark, rows):
    """Create one DataFrame with the document, page and benchmark columns, plus both kinds of labels."""
    key, text = F.col("doc_id"), F.col("text")
    extra_columns = {
        "page_id": key,
        "item_id": key,
        "quality": key % 2,
        "blocked": key > 1,
        "url": text,
        "html": text,
    }
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))
        | extra_columns
        | {"lang": key.cast("string")}
    )


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS | PER_ID_TRANSFORMS)
def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark, name):
    operator = (PER_ROW_TRANSFORMS | PER_ID_TRANSFORMS)[name]
    result = operator(make_combined_df(spark, ROWS))
    empty_result = operator(make_combined_df(spark, []))
    expected = [key for key, _ in ROWS] if name in PER_ROW_TRANSFORMS else [1, 2, 3]
    assert sorted((row[0] for row in result.collect()), key=str) == expected
    assert (
        empty_result.collect() == []
        and empty_result.dtypes == result.dtypes
        and len(set(result.columns)) == len(result.columns)
    )


def test_deduplication_keeps_max_text_per_id(spark):
    deduplicated = deduplicate_by_key(make_combined_df(spark, ROWS)).select(
        "doc_id", "text"
    )
    assert [tuple(row) for row in collect_sorted_by_id(deduplicated)] == [
        ROWS[0],
        (2, "b"),
        (3, None),
    ]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, num_partitions), 50, "id").collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_batches_are_bounded_in_bytes(spark):
    texts = spark.range(0, 200, 1, 1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = batches.map_batches(
        texts, lambda batch: {"size": [batch.nbytes]}, "size bigint"
    )
    assert max(row.size for row in sizes.collect()) < 1.1 * batches.BATCH_BYTES
