"""Tests for text, JSON and task parsing. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.text import (
    has_stray_piece,
    parse_day,
    parse_id,
    parse_id_list,
    parse_time,
)
from shoptrail.operators.ads import decode_messages
from shoptrail.operators.products import with_product_status
from shoptrail.operators.tasks import Task, TaskError, load_task, parse_tasks
from shoptrail.schemas import PRODUCTS, TASKS
from tests.awkward_shop import task
from tests.support import make_df, collect_sorted

DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "1900-01-01": date(1900, 1, 1),
    "2999-12-31": date(2999, 12, 31),
    **dict.fromkeys(
        [
            None,
            "",
            "1900-02-29",
            "1899-12-31",
            "3000-01-01",
            "2025-3-01",
            "2025-03-01\n",
            "２０２５-03-01",
        ]
    ),
}
TIMESTAMP_CASES = {
    "2025-03-01 7:05:09": datetime(2025, 3, 1, 7, 5, 9),
    "2025-03-01 07:05:09": datetime(2025, 3, 1, 7, 5, 9),
    "2025-03-01 23:59:59": datetime(2025, 3, 1, 23, 59, 59),
    **dict.fromkeys(
        [
            "2025-03-01 24:00:00",
            "2025-03-01 7:5:9",
            "2025-03-01 07:05:60",
            "2025-03-01T07:05:09",
        ]
    ),
    **dict.fromkeys(
        [
            None,
            "2025-03-01",
            "2025-03-01 07:05:09.5",
            "2025-03-01 07:05:09Z",
            "2025-04-31 07:05:09",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-03-01 07:60:00",
            "1899-12-31 23:59:59",
            "3000-01-01 0:00:00",
            "2025-03-01 ٧:05:09",
        ]
    ),
}
ID_CASES = {
    " 007 ": 7,
    "9" * 18: 10**18 - 1,
    **dict.fromkeys([None, "", "1" * 19, "-1", "+1", "1.0", "1 2", "\t1", "1\n", "٣"]),
}
ID_LIST_CASES = {
    None: [],
    "": [],
    ",": [],
    "3,1,3": [3, 1, 3],
    " 1 ,,x,2y,-3,4 5,06,": [1, 6],
    "1" * 19 + ",2\n": [],
}
MALFORMED_ID_LIST_CASES = {
    None: False,
    "": False,
    " 1 ,2": False,
    "1,": True,
    "x": True,
    " ": True,
}

STATUS_CASES = {
    '{"product_status": 1}': "1",
    ' {"a": [{}], "product_status" : "1"}\n': "1",
    '{"product\\u005fstatus": "n\\u00f8"}': "nø",
    '{"product_status": ""}': "",
    '{"product_status": "1.50"}': "1.50",
    '{"product_status": "true"}': "true",
    '{"product_status": "{}"}': "{}",
    '{"product_status": -123456789012345678901234567890}': "-123456789012345678901234567890",
    '{"a": {"b": 1, "b": 2}, "a": 2, "product_status": "[x"}': "[x",
    '{"product_status": 1.0}': None,
    '{"product_status": -0}': "-0",
    '{"a": "-0, \\"-0}", "b": [1e-0, -0], "product_status": -0 }': "-0",
    '{"a": -0, "product_status": "a-0}"}': "a-0}",
    '{"product_status": -0.0}': None,
    '{"product_status": 1e2}': None,
    '{"product_status": true}': None,
    '{"product_status": [1]}': None,
    '{"product_status": {"a": 1, "a": 2}}': None,
    '{"Product_Status": 1}': None,
    '{"old": {"product_status": 1}}': None,
    '[{"product_status": 1}]': None,
    '{"product_status": 1} x': None,
    '{"product_status": 1}}': None,
    '{"product_status": 1}]': None,
    '{"product_status": 1},{}': None,
    '{"product_status": 1},{}]': None,
    '{"product_status": 1,}': None,
    '{"product_status": 01}': None,
    '{"product_status": 1, "a": NaN}': None,
    '{"product_status": 1, "a": "raw\ttab"}': None,
    '{"product_status": 1, "a": [': None,
    "{'product_status': 1}": None,
}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_day, DATE_CASES),
        (parse_time, TIMESTAMP_CASES),
        (parse_id, ID_CASES),
        (parse_id_list, ID_LIST_CASES),
        (has_stray_piece, MALFORMED_ID_LIST_CASES),
    ],
)
def test_text_parsers(spark, parse, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(df.select("text", parse(F.col("text"))).collect()) == cases


def test_product_status_requires_strict_json_object_with_string_or_integer_value(spark):
    products = make_df(
        spark, PRODUCTS, [(0, document, document) for document in STATUS_CASES]
    )
    assert (
        dict(
            collect_sorted(
                with_product_status(products), "product_name", "product_status"
            )
        )
        == STATUS_CASES
    )


def test_negative_zero_in_message_is_invalid_as_id_or_city(spark):
    payload_template = (
        '{{"click_time": "2025-03-10 12:00:00", "city": {}, "user_id": {}, "ad_id": 4}}'
    )
    values = [('"Oslo"', "-0"), ("-0", "0"), ('"-0"', "0")]
    decoded = decode_messages(
        make_df(
            spark,
            "payload string",
            [(payload_template.format(*pair),) for pair in values],
        )
    )
    assert collect_sorted(decoded, "status", "city") == [
        ("bad_id", None),
        ("ok", None),
        ("ok", "-0"),
    ]


def test_task_parameters_are_cast_and_empty_values_are_unset(spark):
    row = task(
        7,
        startDate="2025-03-01",
        startAge=18,
        endAge=" 30",
        cities="a,, b,a",
        sex="",
        categoryIds="x,",
        other=[[]],
    )
    assert load_task(make_df(spark, TASKS, [row]), 7) == Task(
        7, date(2025, 3, 1), None, 18, 30, cities=["a", " b", "a"]
    )


def test_malformed_tasks_report_validation_errors(spark):
    expected_errors = {
        '{"sex": ["male", {}], "cities": [], "keywords": null, "startdate": 1}': None,
        '{"sex": "[\\"male\\"]"}': "sex is not an array",
        '{"sex": ["m", {"x": 1, "x": 2}], "cities" : ["1.5", {"x": 1, "x": 2}]}': None,
        '{"startAge": [-0]}': "startAge is not a whole number",
        '{"sex": [true]}': "sex holds neither a string nor an integer",
        '{"keywords": [["tea"]]}': "keywords holds neither a string nor an integer",
        '{"endAge": [20.0]}': "endAge holds neither a string nor an integer",
        '{"endAge": [-1]}': "endAge is not a whole number",
        '{"endDate": ["2025-02-30"]}': "endDate is not a valid day",
        "{} {}": "task_param is not a JSON object",
        "[]": "task_param is not a JSON object",
        "null": "task_param is not a JSON object",
    }
    tasks = make_df(
        spark,
        TASKS,
        [{"task_id": n, "task_param": text} for n, text in enumerate(expected_errors)],
    )
    assert collect_sorted(parse_tasks(tasks), "task_id", "problem") == list(
        enumerate(expected_errors.values())
    )


@pytest.mark.parametrize(
    ("task_id", "message"),
    [(1, "more than once"), (2, "startAge is not"), (3, "does not exist")],
)
def test_load_task_rejects_duplicate_malformed_or_missing_tasks(
    spark, task_id, message
):
    with pytest.raises(TaskError, match=message):
        load_task(
            make_df(spark, TASKS, [task(1), task(1), task(2, startAge="old")]), task_id
        )
