"""Predefined corpus queries. Each takes a Spark session and a directory containing ``<table>.parquet``."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.decontamination import build_contamination_report
from shoptrail.llm.extraction import extract_main_text, train_block_labeller
from shoptrail.llm.language import LanguageModel, identify_languages
from shoptrail.llm.near_duplicates import near_duplicate_classes
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.repeated_spans import find_repeated_spans
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.llm.warc import read_archives, write_archives
from shoptrail.runtime import scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
LANGUAGE_FOLDS = 5

# Independent DuckDB SQL implementation of the counts and base rules in quality_rules.
RULE_STATISTICS_SQL = (files(__package__) / "sql" / "rule_statistics.sql").read_text(
    encoding="utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with different numbers, names and units."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the base rules and the isolation forest."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score", "threshold"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a block labeller trained on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder under ``spark.checkpoint.dir``, and list the records that it then holds."""
    archive_dir = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "stored_bytes",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    )
    predictions = identify_languages(
        documents, LanguageModel.train(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Tokenizer.from_file(COUNTING_VOCABULARY),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that occur earlier in the corpus, and hash the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, Tokenizer.from_file(ENCODING_VOCABULARY), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (five-word shingles, threshold 0.8) and whether it is kept."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
