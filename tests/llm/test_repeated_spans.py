from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from shoptrail.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)


def brute_force_remove_spans(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        raw = (text or "").encode()
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(raw[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(raw, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xff\0", b"abcab"]),
            st.integers(1, 150),
        ),
        max_size=8,
    ),
    st.sampled_from([1, 16, 1000]),
)
def test_sorted_buckets_form_suffix_array_for_repetitive_texts(runs, bucket_suffixes):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(text, bucket_suffixes).sorted_buckets(np.arange(len(text)))
    assert [suffix for bucket in buckets for suffix in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 20), (100, 2_000), (20, 20_000)]
)
def test_spans_match_brute_force_with_skewed_anchors(spark, length, shard_bytes):
    passage = generate_text(1, 60)
    line = generate_text(2, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 25)} {line} {generate_text(seed + 500, 25)}"
            for seed in range(10, 70)
        ),
        *[passage] * 30,
        f"{generate_text(3, 9_000)} {passage} {generate_text(4, 9_000)} {generate_text(3, 40)}",
        "ab" * 400,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        passage[:60],
        passage[60:120],
    ]
    actual = collect_sorted_by_id(
        find_repeated_spans(
            make_documents_df(spark, texts).repartition(4), length, shard_bytes
        )
    )
    assert [
        ([tuple(span) for span in row.spans], bytes(row.kept)) for row in actual
    ] == brute_force_remove_spans(texts, length)


def test_span_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(5, 40)
    # The characters around the passage differ, but the preceding ones share their last byte and the following ones their first.
    texts = [f"é{passage}ä", f"before ũ{passage}ö after", passage, None, ""]
    actual = collect_sorted_by_id(
        remove_repeated_spans(make_documents_df(spark, texts))
    )
    assert [tuple(row) for row in actual] == [
        (0, texts[0]),
        (1, "before  after"),
        (3, None),
        (4, ""),
    ]


def test_long_periodic_text_is_reduced_to_first_period(spark):
    actual = collect_sorted_by_id(
        find_repeated_spans(
            make_documents_df(spark, ["a" * 5_000_000, "word " * 400_000])
        )
    )
    assert [bytes(row.kept) for row in actual] == [b"a", b"word "]


def test_rejects_span_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        find_repeated_spans(make_documents_df(spark, ["text"]), length=7)


def test_dedup_query_matches_brute_force_on_generated_documents(spark):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, get_test_data_dir(), "documents")
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for text, (spans, remaining) in zip(
            texts, brute_force_remove_spans(texts, 100), strict=True
        )
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            queries.suffix_array_dedup(spark, get_test_data_dir())
        )
    ] == expected
