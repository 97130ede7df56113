"""Exact token counts for budgeting and length limits, computed without materializing token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Columns, map_batches
from shoptrail.llm.term_sums import FREQUENT_TERMS, sum_over_terms
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.llm.words import Words


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    BPE merges never cross pre-token boundaries, so each distinct pre-token is tokenized once and its token count is
    joined to each document's pre-token frequencies. A special token counts as one. Both counts are 0 for a null text.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pre_tokenize(texts: pa.Array) -> Words:
        return tokenizer_bc.value.pre_tokenize(texts)

    def count_subwords(batch: pa.RecordBatch) -> Columns:
        return {
            "term": batch["term"],
            "value": tokenizer_bc.value.count_pieces(batch["term"]),
        }

    def get_subword_counts(pre_tokens_df: DataFrame) -> DataFrame:
        return map_batches(
            pre_tokens_df, count_subwords, "term string, value int"
        ).withColumn("slot", F.lit(0))

    counts_df = sum_over_terms(
        documents, pre_tokenize, get_subword_counts, frequent_terms=frequent_terms
    )
    return counts_df.select(
        "doc_id", "n_bytes", F.col("sums")[0].cast("bigint").alias("n_tokens")
    )
