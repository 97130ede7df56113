"""Encode documents as token ids and decode them back to text, in a single pass without a shuffle.

Ids are stored as ``token_ids``, a binary column of little-endian unsigned 32-bit integers. This is the format that
training data loaders memory-map. Read it with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import utf8_bytes
from shoptrail.llm.batches import Columns, map_batches, map_partitions
from shoptrail.llm.tokenizer import Tokenizer

ID_TYPE = np.dtype("<u4")
# The vocabulary lookup tables use much of a worker's memory, so each batch is encoded in smaller slices.
_SLICES_PER_BATCH = 4


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null or empty text produces no tokens. No special tokens are added, and there is no truncation or padding.
    ``with_decoded`` adds the round-tripped text as ``decoded``, which shows where the vocabulary is lossy.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer_bc.value.encode(batch["text"])
        packed_ids = [
            ids[start:end].astype(ID_TYPE).tobytes() for start, end in pairwise(offsets)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "token_ids": packed_ids,
        }
        return (
            columns | {"decoded": tokenizer_bc.value.decode(ids, offsets)}
            if with_decoded
            else columns
        )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_partitions(
        documents.select("doc_id", "text"),
        lambda batches: map(encode_batch, _slice_batches(batches)),
        schema,
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``. Null ``token_ids`` decode to empty text."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = utf8_bytes(batch["token_ids"])
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        texts = tokenizer_bc.value.decode(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )
        return {"doc_id": batch["doc_id"], "text": texts}

    return map_batches(
        encoded.select("doc_id", "token_ids"),
        decode_batch,
        "doc_id bigint, text string",
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_size = math.ceil(len(batch) / _SLICES_PER_BATCH)
        yield from (
            batch.slice(start, slice_size)
            for start in range(0, len(batch), slice_size or 1)
        )
