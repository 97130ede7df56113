"""Corpus preprocessing pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. The first stage drops rows without an id and rows whose text is null, empty or has
no letters; the second drops duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language import LanguageModel, filter_by_language
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.queries import ENCODING_VOCABULARY, read_table
from shoptrail.llm.repeated_spans import remove_repeated_spans
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.runtime import materialize, release_scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents clearly in no known language."""
    return filter_by_language(docs, LanguageModel.train(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 100 bytes, keeping the first occurrence, and recompute ``n_chars``."""
    df = remove_repeated_spans(docs)
    return (
        df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in df.columns
        else df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or with different parameters."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each document."""
    return encode_documents(
        docs, Tokenizer.from_file(ENCODING_VOCABULARY), with_decoded=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each is written as Parquet under ``spark.checkpoint.dir`` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(stage_input)
    return docs
