from __future__ import annotations

import hashlib
import json
import os
import struct
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.bpe import decode_documents, encode_documents
from shoptrail.llm.prefix_encoder import PrefixEncoder
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)

VOCABULARIES = (queries.COUNTING_VOCABULARY, queries.ENCODING_VOCABULARY)
TEXTS = (
    *EDGE_CASE_TEXTS,
    generate_text(1, 200),
    generate_text(1, 200),
    generate_text(2, 40_000),
    "xyz" * 30_000,
)
FRAGMENTS = st.sampled_from(
    [*"  \n\t\r'a.", "'s", "The", "12", "\u00a0", "<|endoftext|>", " ", "\u0301"]
)


@cache
def both(name):
    return Tokenizer.from_file(name), tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def apply_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=12),
    st.text("ab", min_size=1, max_size=40),
)
def test_prefix_encoder_matches_naive_bpe_for_arbitrary_merges(index_pairs, word):
    tokens, merges = ["a", "b"], []
    for left, right in index_pairs:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert [tokens[token_id] for token_id in encoder.encode(word)] == apply_merges(
        word, merges
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert tokenizer.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_trailing_whitespace_is_tokenized_independently_of_next_text():
    tokenizer, reference = both("byte_bpe_50k.json")
    ids, offsets = tokenizer.encode(pa.array(["end\n\n", "next"]))
    assert (
        ids[: offsets[1]].tolist()
        == reference.encode("end\n\n", add_special_tokens=False).ids
    )


def test_byte_level_encoding_round_trips(spark):
    tokenizer, _ = both(queries.COUNTING_VOCABULARY)
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, TEXTS), tokenizer), tokenizer
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    tokenizer, reference = both(queries.ENCODING_VOCABULARY)
    encoded_df = spark.createDataFrame(
        [(1, None), (2, struct.pack("<2I", 10**6, 320))],
        "doc_id bigint, token_ids binary",
    )
    assert [
        row.text
        for row in collect_sorted_by_id(decode_documents(encoded_df, tokenizer))
    ] == ["", reference.decode([10**6, 320])]


@pytest.mark.parametrize("frequent_terms", [1 << 18, 9])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_counts_match_reference_for_frequent_and_rare_terms(
    spark, name, frequent_terms
):
    tokenizer, reference = both(name)
    texts = [text or "" for text in TEXTS]
    expected = [
        (len(text.encode()), len(reference.encode(text, add_special_tokens=False)))
        for text in texts
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            count_tokens(make_documents_df(spark, TEXTS), tokenizer, frequent_terms)
        )
    ] == expected


@pytest.mark.parametrize(
    "part, option, value",
    [("model", "dropout", 0.1), ("pre_tokenizer", "use_regex", False)],
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option, value):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], VOCABULARIES[0]).read_text())
    config[part][option] = value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported|must end"):
        Tokenizer.from_file("changed.json", str(tmp_path))


def test_queries_match_reference_on_generated_documents(spark):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, get_test_data_dir(), "documents")
        )
    ]
    counting_reference, encoding_reference = (both(name)[1] for name in VOCABULARIES)
    counts = [
        len(encoded)
        for encoded in counting_reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        tuple(row)[2:]
        for row in collect_sorted_by_id(
            queries.token_counts(spark, get_test_data_dir())
        )
    ] == [(n, n > 512) for n in counts]
    for row, text in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, get_test_data_dir())),
        texts,
        strict=True,
    ):
        ids = encoding_reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            encoding_reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert tuple(row)[1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
