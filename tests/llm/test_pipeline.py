from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.runtime import materialize
from tests.llm.support import CLASHING_COLUMNS, collect_sorted_by_id, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 14)
TEXTS = [
    (1, generate_text(1, 200)),
    (1, generate_text(1, 200)),
    (2, generate_text(1, 200)),
    (3, generate_text(1, 198) + " changed"),
    (4, f"{generate_text(4, 90)} ({PASSAGE})"),
    (5, f"{generate_text(5, 90)} [{PASSAGE}]"),
    (6, f"{generate_text(6, 90)} {ITEM}"),
    (7, generate_text(7, 30_000)),
    (8, None),
    (9, ""),
    (10, "12345 !!!"),
    (None, generate_text(11, 50)),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_transforms_documents_and_propagates_columns(spark, data_dir):
    rows = [
        (doc_id, text, "aa" if doc_id != 7 else None, None, text and len(text) or 0)
        for doc_id, text in TEXTS
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(collect_sorted_by_id(docs_df))
    ids = [[row.doc_id for row in output] for output in stage_outputs]
    assert ids == [
        [1, 1, 2, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 7],
        [1, 4, 5, 7],
    ]
    assert [row.text for row in stage_outputs[2][1:3]] == [
        TEXTS[4][1],
        f"{generate_text(5, 90)} []",
    ]
    assert all(
        row.n_chars == len(row.text) and row.spans == "x" for row in stage_outputs[3]
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in stage_outputs[4])


def test_empty_input_produces_empty_output(spark, data_dir):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
        and encoded_df.collect() == []
    )
