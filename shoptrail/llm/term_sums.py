"""Join each document's term frequencies to values that are computed once per distinct term.

Term frequencies are heavily skewed, so the join is split in two. A bounded number of frequent terms is broadcast
and joined map-side. Only the remaining rare terms are shuffled, and they contain no hot keys. The result is the
same whichever path a term takes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import to_list_array, matrix_to_list_array
from shoptrail.llm.batches import Columns, map_batches
from shoptrail.llm.words import Words
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize

# Together these limit the broadcast to 16 MB of terms and 16 MB of values.
FREQUENT_TERMS = 1 << 18
MAX_FREQUENT_TERM_BYTES = 60
MAX_BROADCAST_VALUES = 1 << 21
# Approximate number of documents sampled to identify the frequent terms.
FREQUENT_TERM_SAMPLE_SIZE = 30_000

Splitter = Callable[[pa.Array], Words]


def count_terms(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Return the ``count`` of each ``term`` in ``text``, grouped by ``slot`` (a small integer index)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms = splitter(batch["text"])
        slots, codes, counts = terms.frequencies(batch["slot"].to_numpy())
        return {"term": terms.distinct.take(codes), "slot": slots, "count": counts}

    batch_counts_df = map_batches(
        texts.select("text", "slot"), count_batch, "term string, slot int, count bigint"
    )
    return batch_counts_df.groupBy("term", "slot").agg(F.sum("count").alias("count"))


def sum_over_terms(
    documents: DataFrame,
    splitter: Splitter,
    get_term_values: Callable[[DataFrame], DataFrame],
    num_slots: int = 1,
    frequent_terms: int = FREQUENT_TERMS,
) -> DataFrame:
    """Sum each row's term values per slot, returning ``doc_id``, ``n_bytes``, ``n_terms`` and ``sums``.

    ``get_term_values`` takes distinct ``term`` rows and returns rows of ``term``, ``slot`` and ``value``. Missing
    values default to 0.
    """
    frequent_df = _find_frequent_terms(
        documents, splitter, min(frequent_terms, MAX_BROADCAST_VALUES // num_slots)
    )
    lookup_bc = documents.sparkSession.sparkContext.broadcast(
        _build_value_matrix(get_term_values(frequent_df), num_slots)
    )

    def join_frequent_terms(batch: pa.RecordBatch) -> Columns:
        (lookup_terms, lookup_values), terms, num_rows = (
            lookup_bc.value,
            splitter(batch["text"]),
            len(batch),
        )
        rows, codes, counts = terms.frequencies(np.arange(num_rows))
        indices = (
            pc.index_in(terms.distinct, lookup_terms).fill_null(-1).to_numpy()[codes]
        )
        is_rare = indices < 0
        rare_terms = pa.StructArray.from_arrays(
            [terms.distinct.take(codes[is_rare]), counts[is_rare]], ["term", "count"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0),
            "n_terms": np.diff(terms.offsets),
            "sums": matrix_to_list_array(
                np.stack(
                    [
                        np.bincount(rows, counts * v[indices], num_rows)
                        for v in lookup_values
                    ],
                    1,
                )
            ),
            "rare": to_list_array(
                rare_terms, np.searchsorted(rows[is_rare], np.arange(num_rows + 1))
            ),
        }

    schema = (
        "doc_id bigint, n_bytes bigint, n_terms bigint, sums array<double>, "
        "rare array<struct<term: string, count: bigint>>"
    )
    partial_df = map_batches(
        documents.select("doc_id", "text"), join_frequent_terms, schema
    )
    # This surrogate key is stable once materialized and, unlike doc_id, is never null or duplicated.
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = partial_df.select("row", F.inline("rare"))
    rare_sums_df = (
        lookup_join(rare_df, get_term_values(rare_df.select("term").distinct()), "term")
        .groupBy("row", "slot")
        .agg(F.sum(F.col("count") * F.col("value")).alias("total"))
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "total"))).alias("rest")
        )
    )
    sums = F.transform(
        "sums", lambda total, slot: total + F.coalesce(F.col("rest")[slot], F.lit(0.0))
    )
    return (
        partial_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .select("doc_id", "n_bytes", "n_terms", sums.alias("sums"))
    )


def _find_frequent_terms(
    documents: DataFrame, splitter: Splitter, max_terms: int
) -> DataFrame:
    fraction = min(1.0, FREQUENT_TERM_SAMPLE_SIZE / max(documents.count(), 1))
    counts_df = count_terms(
        documents.select("text", F.lit(0).alias("slot")).sample(fraction, seed=0),
        splitter,
    )
    short_terms_df = counts_df.filter(F.octet_length("term") <= MAX_FREQUENT_TERM_BYTES)
    return materialize(
        short_terms_df.orderBy(F.desc("count"))
        .limit(max_terms)
        .select("term")
        .hint("rebalance")
    )


def _build_value_matrix(
    values_df: DataFrame, num_slots: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and a slot-by-term value matrix, with a trailing column of zeros for unmatched terms."""
    table = values_df.toArrow()
    terms = table["term"].combine_chunks().dictionary_encode()
    matrix = np.zeros((num_slots, len(terms.dictionary) + 1))
    matrix[table["slot"].to_numpy(), terms.indices.to_numpy()] = table[
        "value"
    ].to_numpy()
    return terms.dictionary, matrix
