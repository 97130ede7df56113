from __future__ import annotations

import pytest

from shoptrail.llm import decontamination, queries
from shoptrail.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_test_data_dir,
    generate_text,
)

# Synthetic questions in the style of a grade-school benchmark.
QUESTION = (
    "{0} walks {3} {6} to the lake every morning, while {1} walks {4} {7}. "
    "If {2} rests for {5} minutes on the way, how much further than {8} does {9} walk in a week?"
)
ORIGINAL = QUESTION.format("Tom", "Anna", "Tom", 5, 3, 10, "km", "km", "Anna", "Tom")
SHORT = "Name the largest moon that orbits backwards."
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, SHORT),
    (3, "Yes or no?"),
    (4, None),
    (5, ""),
    (None, generate_text(3, 30)),
]

# Each case is (passage, leaked item IDs, whether the items were reparameterised).
CASES = [
    (ORIGINAL, [1], False),
    (ORIGINAL.lower().replace(",", "").replace(".", ""), [1], False),
    (ORIGINAL.upper().replace(" ", "\n"), [1], False),
    (" ".join(ORIGINAL.split()[5:19]), [1], False),
    (ORIGINAL.replace("every", "each and every"), [1], False),
    (f"{ORIGINAL} {SHORT} " * 50, [1, 2], False),
    (
        QUESTION.format(
            "Mei Lin",
            "Ravi",
            "Mei Lin",
            "1,200.5",
            "one",
            7,
            "miles",
            "mile",
            "Ravi",
            "Mei Lin",
        ),
        [1],
        True,
    ),
    (
        QUESTION.format("Anna", "Tom", "Anna", 2, 2, 2, "km", "km", "Tom", "Anna"),
        [1],
        True,
    ),
    (
        QUESTION.format(
            "Ida", "Ravi", "Omar", 8, 4, 7, "miles", "feet", "Lena", "Kofi"
        ),
        [],
        False,
    ),
    (
        QUESTION.format("Ida", "Ida", "Ida", 8, 4, 7, "miles", "miles", "Ida", "Ida"),
        [],
        False,
    ),
    (QUESTION.format(1, 2, 1, "Ida", "Ravi", "Omar", "far", "far", 2, 1), [], False),
    (" ".join(ORIGINAL.split()[5:15]), [], False),
    ("Yes or no?", [], False),
    (generate_text(3, 30), [], False),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 1])
def test_detects_consistent_substitutions_regardless_of_filter_saturation(
    spark, items, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    texts = [
        f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"
        for passage, _, _ in CASES
    ]
    report = collect_sorted_by_id(
        build_contamination_report(make_documents_df(spark, texts), items)
    )
    assert [
        (row.contaminated, row.item_ids, row.reparameterised) for row in report
    ] == [
        (bool(item_ids), item_ids, reparameterised)
        for _, item_ids, reparameterised in CASES
    ]
    assert report[0].coverage == 1.0 and 0.3 < report[3].coverage < 0.5


def test_counts_all_tokens_in_parameter_heavy_questions(spark):
    def format_number_range(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    # The questions and their variants are synthetic.
    race_question = (
        "Tom runs 5 km in 30 minutes and Anna runs 8 km in 50 minutes. Who is faster?"
    )
    median_template = "What is the median of {}?"
    questions = [
        race_question,
        "What is 3 kg 200 g + 4 kg 900 g?",
        median_template.format(format_number_range(0, 3_000)),
        "12 + 7 - 3 + 41 - 2 = 55",
    ]
    cases = [
        (
            "Ravi runs 6 km in 35 minutes and Mei runs 9 km in 55 minutes. Who is faster?",
            [0],
            1.0,
            True,
        ),
        (race_question, [0], 1.0, False),
        (
            "Ravi runs 6 km in 35 minutes and Mei runs 9 km in 55 minutes.",
            [0],
            15 / 18,
            True,
        ),
        (
            "Ravi runs 6 km in 35 minutes and Ravi runs 9 miles in 55 hours. Who is faster?",
            [],
            0.0,
            False,
        ),
        (
            "Ravi swims 6 km in 35 minutes and Mei rows 9 km in 55 minutes. Who is fitter?",
            [],
            0.0,
            False,
        ),
        ("What is 7 lb 2 oz + 1 lb 5 oz?", [1], 1.0, True),
        ("7 lb 2 oz + 1 lb 5 oz", [], 0.0, False),
        (median_template.format(format_number_range(5_000, 3_000)), [2], 1.0, True),
        (median_template.format(format_number_range(5_000, 8)), [2], 13 / 3_005, True),
        (format_number_range(5_000, 4_000), [], 0.0, False),
        (questions[3], [3], 1.0, False),
    ]
    documents = make_documents_df(
        spark,
        [f"{generate_text(1, 40)} {case[0]} {generate_text(2, 40)}" for case in cases],
    )
    benchmark = make_documents_df(spark, questions).toDF("item_id", "text")
    report = collect_sorted_by_id(build_contamination_report(documents, benchmark))
    assert [(row.item_ids, row.coverage, row.reparameterised) for row in report] == [
        case[1:] for case in cases
    ]
    clean_ids = [
        row.doc_id
        for row in collect_sorted_by_id(drop_contaminated(documents, benchmark))
    ]
    assert clean_ids == [doc_id for doc_id, case in enumerate(cases) if not case[1]]


def test_reports_short_items_separately_without_dropping_documents(spark):
    # The questions and their variants are synthetic.
    questions = [
        "Who painted Las Meninas?",
        "Photosynthesis",
        "Who wrote the first opera?",
        "Why is the sea so salty?",
    ]
    cases = [
        (questions[0], [], [0]),
        ("who painted LAS MENINAS, who painted las meninas", [], [0]),
        ("Who painted Mona Lisa?", [], []),
        ("Who painted Las", [], []),
        (f"{questions[2]} {questions[1]}", [], [1, 2]),
        (f"{questions[3]} {questions[0]}", [3], [0]),
    ]
    documents = make_documents_df(
        spark,
        [
            f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"
            for passage, _, _ in cases
        ],
    )
    benchmark = make_documents_df(spark, questions).toDF("item_id", "text")
    report = collect_sorted_by_id(build_contamination_report(documents, benchmark))
    assert [
        (row.contaminated, row.coverage, row.item_ids, row.short_item_ids)
        for row in report
    ] == [
        (bool(item_ids), float(bool(item_ids)), item_ids, short_item_ids)
        for _, item_ids, short_item_ids in cases
    ]
    assert [
        tuple(row) for row in find_contamination(documents, benchmark).collect()
    ] == [(5, 3, 1.0, False)]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_contaminated(documents, benchmark))
    ] == [0, 1, 2, 3, 4]


def test_scans_full_text_without_crossing_document_boundaries(spark, items):
    words = SHORT.split()
    texts = [
        f"{generate_text(4, 200_000)} {SHORT}",
        " ".join(words[:3]),
        " ".join(words[3:]),
        *EDGE_CASE_TEXTS,
    ]
    clean_documents = drop_contaminated(
        make_documents_df(spark, texts).coalesce(1), items
    )
    assert [row.text for row in collect_sorted_by_id(clean_documents)] == texts[1:]


def test_empty_benchmark_drops_no_documents(spark, items):
    assert (
        drop_contaminated(make_documents_df(spark, [ORIGINAL]), items.limit(0)).count()
        == 1
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    tables = [
        collect_sorted_by_id(
            queries.read_table(spark, get_test_data_dir("sf0.01"), name)
        )
        for name in ("documents", "benchmark")
    ]
    texts, passages = ([" ".join(row.text.split()) for row in rows] for rows in tables)
    expected = [
        [
            item.item_id
            for item, passage in zip(tables[1], passages, strict=True)
            if passage in text
        ]
        for text in texts
    ]
    assert [
        row.item_ids
        for row in collect_sorted_by_id(
            queries.benchmark_decontamination(spark, get_test_data_dir("sf0.01"))
        )
    ] == expected
