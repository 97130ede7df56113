"""A small synthetic shop dataset with ties, duplicates, nulls and deliberately malformed text.

Timestamps cluster around the boundaries the jobs depend on: time slices, hours and days, and the exact limits of
visit gaps, conversion windows and payment deadlines.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from shoptrail.schemas import ACTION_LOG

START = datetime(2025, 3, 21)
USERS = range(1, 13)
KEYWORDS = [
    "tea",
    "Tea",
    "tea ",
    "green tea",
    "a,b",
    "a|b=c",
    "two\nlines",
    "café",
    "café",
    "～",
    "\U0001f375",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30 10:00:00",
    "2025-03-21T10:00:00",
    "2025-03-21 24:00:00",
    "2025-03-21 10:00",
]
BAD_DATES = [
    None,
    "",
    "20250321",
    "2025-03-21 ",
    "2025-03-22\n",
    "2025-3-21",
    "2025-02-30",
]
EDGE_CASE_ID_LISTS = [
    "",
    ",",
    "x",
    " 1 , 2",
    "1,,2,",
    "2,2,2",
    "-1,3",
    "1 2",
    "3\n",
    "0000000000000000001,04",
]
BOUNDARY_SECONDS = [0, 1, 59, 60, 899, 900, 1799, 1800, 1801, 3599, 3600, 86399]


def task(
    task_id: int,
    task_type: str | None = "session",
    finished: str | None = None,
    **parameters: Any,
) -> dict:
    """Build a task table row, wrapping each parameter in a JSON array."""
    params_json = json.dumps({key: [value] for key, value in parameters.items()})
    return {
        "task_id": task_id,
        "task_type": task_type,
        "finish_time": finished,
        "task_param": params_json,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    log = _generate_action_log(rng)
    return {
        "user_visit_action": log,
        "action_log_lines": _generate_log_lines(rng, log[:200]),
        "user_info": [
            {
                "user_id": user_id,
                "age": rng.choice([None, -1, 17, 18, 18, 30, 30, 55, 56]),
                "professional": rng.choice([None, "", "cook", "cook", "Cook", "nurse"]),
                "city": rng.choice([None, "Oslo", "Oslo", " Oslo", "Turku"]),
                "sex": rng.choice([None, "female", "female", "male"]),
            }
            for user_id in USERS[1:-2]
        ]
        + [
            {
                "user_id": 1,
                "age": 18,
                "professional": "cook",
                "city": "Oslo",
                "sex": "female",
            }
        ],
        "product_info": [
            (1, "kettle", '{"product_status": 0}'),
            (2, None, '{"product_status": "1"}'),
            (3, "cup", '{"old": {"product_status": 1}}'),
            (4, "pot", '{"product_status": 1'),
            (5, "tray", None),
            (6, "tin", '{"product_status": 1.0}'),
            (7, "sieve", '{"weight": [1], "product_status" : 1}'),
        ],
        "city_info": [
            (1, "Oslo", "north", "tier 2"),
            (2, "Oslo", "north", "tier 1"),
            (3, "Åbo", "north", None),
            (4, None, "south", None),
            (5, "Turku", None, None),
        ],
        "task": _generate_tasks(),
        "ad_clicks": _generate_ad_clicks(rng) + _generate_click_spike(),
        "ad_click_messages": _generate_messages(rng),
        "ad_banned_users": [(2,), (2,), (5,), (99,)],
    }


def _random_timestamp(rng: Random) -> datetime:
    hour = START + timedelta(days=rng.randrange(6), hours=rng.choice([0, 0, 7]))
    return hour + timedelta(seconds=rng.choice(BOUNDARY_SECONDS))


def _maybe_replace(
    rng: Random, value: Any, replacements: list, probability: float = 0.04
) -> Any:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_action_log(rng: Random) -> list[dict]:
    rows = []
    for i in range(160):
        session_id = "shared" if i % 3 == 0 else f"s{i}"
        user_id = 1 if i % 3 == 0 else rng.choice(USERS)
        time = _random_timestamp(rng)
        for _ in range(rng.choice([1, 1, 2, 3, 4, 7, 12, 35])):
            rows.append(_generate_action(rng, session_id, user_id, time))
            time += timedelta(
                seconds=_maybe_replace(
                    rng, rng.choice([0, 0, 1, 2, 3]), BOUNDARY_SECONDS, 0.1
                )
            )
    rows += [
        row | {"date": _maybe_replace(rng, row["date"], ["2025-03-28"], 0.3)}
        for row in rng.sample(rows, 80)
    ]
    rows += [_generate_action(rng, "echo", 3, START + timedelta(days=4))] * 40
    rows += [
        _generate_action(rng, "reset", 4, START) | {"action_time": "2001-01-01 0:00:07"}
    ]
    rows += [_generate_action(rng, "untimed", 4, START) | {"action_time": None}] * 31
    rng.shuffle(rows)
    return rows


def _generate_action(
    rng: Random, session_id: str, user_id: int, time: datetime
) -> dict:
    def generate_id_list(probability: float) -> str | None:
        ids = ",".join(str(rng.randint(1, 9)) for _ in range(rng.randint(1, 3)))
        return _maybe_replace(
            rng, None, [ids, ids, rng.choice(EDGE_CASE_ID_LISTS)], probability
        )

    partition_date = time.date() + timedelta(days=_maybe_replace(rng, 0, [1, 2]))
    formatted_time = rng.choice(
        [f"{time}", f"{time:%Y-%m-%d} {time.hour}:{time:%M:%S}"]
    )
    return {
        "date": _maybe_replace(rng, partition_date.isoformat(), BAD_DATES),
        "user_id": _maybe_replace(
            rng, user_id, [None, None, None, user_id + 100, user_id // 2 + 200], 0.02
        ),
        "session_id": _maybe_replace(rng, session_id, [None, ""], 0.02),
        "page_id": _maybe_replace(rng, rng.randint(1, 4), [None, 10]),
        "action_time": _maybe_replace(rng, formatted_time, BAD_TIMES),
        "search_keyword": _maybe_replace(rng, None, ["", *KEYWORDS], 0.3),
        "click_category_id": _maybe_replace(
            rng, None, [1, 1, 2, 2, 12, *range(3, 15)], 0.6
        ),
        "click_product_id": _maybe_replace(rng, None, [1, 1, 2, *range(3, 25)], 0.5),
        "order_category_ids": generate_id_list(0.1),
        "order_product_ids": generate_id_list(0.15),
        "pay_category_ids": generate_id_list(0.02),
        "pay_product_ids": generate_id_list(0.06),
        "city_id": rng.choice([None, 1, 1, 2, 3, 4, 5, 9]),
    }


def _generate_log_lines(rng: Random, log: list[dict]) -> list[tuple]:
    lines = ["", "\t".join(ACTION_LOG.columns)]
    for row in log:
        fields = [
            "\\N" if row[name] is None else str(row[name])
            for name in ACTION_LOG.columns
        ]
        index = rng.randrange(len(fields))
        fields[index] = _maybe_replace(
            rng,
            fields[index],
            ["", " 7 ", "-7", "7.0", '"7"', "a\tb", "\\N", "\\N "],
            0.5,
        )
        line = "\t".join(fields)
        lines.append(
            _maybe_replace(
                rng, line, [line[:30], line + "\r", line + "\n", line + line], 0.1
            )
        )
    return [(i, f"file-{i % 3}.tsv", line) for i, line in enumerate(lines)]


def _generate_tasks() -> list[dict]:
    return [
        task(1, startDate="2025-03-22", endDate="2025-03-26", startAge="18", endAge=55),
        task(2, startDate="2025-03-21", endDate="2025-03-23"),
        task(3, "page", endDate="2025-03-26", targetPageFlow="1,2,2,1,2,77"),
        task(4, "product", startDate="2025-03-23"),
        task(
            5,
            startAge=18,
            endAge=60,
            professionals="cook,",
            cities="Oslo",
            sex="female",
            keywords="tea",
            categoryIds="1, 2,x",
        ),
        task(
            6,
            finished="2025-03-30 10:00:00",
            startAge="40",
            sex="",
            keywords=None,
            note={"draft": True},
        ),
        task(7, startDate="2025-03-24", endDate="2025-03-22"),
        task(8, keywords="café,a|b=c", categoryIds=12),
        task(9, "page", startDate="2025-03-23", targetPageFlow="3,3,3"),
        task(10, "page", targetPageFlow="4"),
        task(11, "page"),
        task(12, "product", startDate="2025-02-30"),
        task(13, startAge="twenty"),
        task(14, sex=1.5),
        task(15, None),
        task(16) | {"task_param": '{"startDate": "2025-03-21"}'},
        task(17) | {"task_param": '{"startDate": ["2025-'},
        task(18) | {"task_param": None},
    ]


def _generate_ad_clicks(rng: Random) -> list[dict]:
    clicks = []
    for click_id in rng.sample(range(2000), 900):
        time = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, -1, 1])
        )
        delay = timedelta(
            hours=rng.choice([0, 0, 1, -1, 40]), microseconds=rng.choice([0, 1])
        )
        click = {
            "click_id": click_id,
            "click_time": _maybe_replace(rng, time, [None]),
            "province": rng.choice([None, "North", "North", "NORTH"]),
            "city": rng.choice([None, "Oslo", "Turku"]),
            "user_id": _maybe_replace(
                rng, rng.choice([1, 1, 2, 2, rng.choice(USERS)]), [None]
            ),
            "ad_id": _maybe_replace(rng, rng.choice([1, 1, 1, 1, 2, 3, 4, 5]), [None]),
            "received_time": time + delay,
        }
        clicks += [click] * _maybe_replace(rng, 1, [2, 3], 0.2)
    rng.shuffle(clicks)
    return clicks


def _generate_click_spike() -> list[dict]:
    """Generate twelve clicks on one ad in an otherwise idle hour, plus one duplicate delivery."""
    time = START + timedelta(days=1, hours=15)
    return [
        {
            "click_id": 5000 + n,
            "click_time": time,
            "user_id": 11 + n % 2,
            "ad_id": 6,
            "received_time": time,
        }
        for n in [0, *range(12)]
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    payloads = [None, "", "ping", "null", "[]", "{}"]
    for _ in range(120):
        click = {
            "click_time": f"{_random_timestamp(rng)}",
            "province": "Nørd",
            "city": "Oslo",
            "user_id": 7,
            "ad_id": 1,
        }
        key = rng.choice(list(click))
        mixed_type_values = [
            None,
            "7",
            " 7",
            7,
            -7,
            7.0,
            True,
            "true",
            "{",
            [7],
            {key: 7},
        ]
        click[key] = _maybe_replace(rng, click[key], mixed_type_values, 0.7)
        payload = json.dumps(click)
        payloads.append(
            _maybe_replace(
                rng,
                payload,
                [payload[:-1], f"[{payload}]", payload * 2, f" {payload}\n"],
                0.2,
            )
        )
    return [(i, _random_timestamp(rng), payload) for i, payload in enumerate(payloads)]
