"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import itertools
import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import to_arrow_table
from tidehouse.plans.workspace import SCHEMAS

IDS = [1, 1, 2, 3, 0, -5, 2**53 + 1, 2**63 - 1, -(2**63)]
NAMES = [
    None,
    "",
    " ",
    "null",
    "Ann",
    "ann",
    "Ann ",
    "é",
    "e\u0301",
    "\uff5e",
    "😀",
    "o'k\\",
    "a\tb\n",
    "名" * 2000,
]
GOOD_DAYS = ["19000101", "20240229", *(str(day) for day in range(20241108, 20241121))]
BAD_DAYS = [
    None,
    "",
    "00000000",
    "18991231",
    "20230229",
    "2024111",
    " 20241113",
    "020241114",
    "2024-11-15",
]
NEAR_VALID_DAYS = [
    "20241112 ",
    "20241116\t",
    "20241117\t",
    "20241117 ",
    "20241118\n",
    "20241115093000",
]
HIGH_SORTING_DAYS = ["20241132", "2024119", "9" * 19, "N/A", "２０２４１１１５"]

SOURCE_DAYS = GOOD_DAYS + BAD_DAYS + NEAR_VALID_DAYS + HIGH_SORTING_DAYS
STORED_DAYS = [day for day in GOOD_DAYS if day <= "20241112"] + BAD_DAYS
LOAD_DAYS = ["20241101", "20241106", "20241112", "20241114", "20241118", "20241119"]

READINGS = [
    "1",
    "-2",
    "+7",
    "007",
    "-0",
    "2147483647",
    "2147483647",
    "-2147483648",
    "0" * 30 + "5",
]
BAD_READINGS = [None, "", " 1", "1\n", "1.0", "1e3", "2147483648", "-", "+-1", "٣", "x"]

# Daylight saving time starts in New York on this day, skipping the hour from 02:00 to 03:00.
BEFORE_DST_CHANGE = datetime(2024, 3, 10, 1, 59, 50)
MIDNIGHT = datetime(2024, 11, 17)
MIDNIGHT_SECONDS = 1731801600

LINES = [
    None,
    "",
    "\t",
    "1\tAnn\tRome",
    "1\tAnn\tRome",
    "id\tname\tlocation",
    "2,Bo,Oslo",
    "3\tCy",
    "4\ta\tb\tc\td",
    "+5\t\\N\t\\N\r",
    "\\N\t\t",
    ' 6\t"q\t é ',
    "1234567890123456789\tx\ty",
    "-7\tli\nne\t😀",
    "8\t\\\\N\t\u2028",
]

BODIES = [
    None,
    "",
    " ",
    "{}",
    "null",
    "[]",
    '"text"',
    "5",
    '{"name2":"Ann","age2":30}',
    '{"name2":"Ann","age2":30}',
    '{"name2":"Ann","age2":30} x',
    '{"name2":"Ann","age2":30,}',
    "{'name2':'Ann'}",
    '{"name2":"An',
    '{"name2":null,"age2":1}',
    '{"name2":"","age2":null}',
    '{"Name2":"Ann","age2":-2147483648}',
    '{"name2":4071,"age2":"034"}',
    '{"name2":true,"age2":"-7"}',
    '{"name2":"null","age2":"+7"}',
    '{"name2":[],"age2":1}',
    '{"name2":{},"age2":1}',
    '{"name2":"{","age2":2}',
    '{"age2":2147483648}',
    '{"age2":1.0}',
    '{"age2":true}',
    '{"age2":""}',
    '{"age2":" 1"}',
    '{"age2":1,"age2":2}',
    ' {\n "name2": "a\\"b\\\\c\\n\\u001f\\u5c9a\\/😀",\n "age2": 0\n}\n',
    '{"home":{"name2":"x","age2":3},"age2":4}',
]

PAYLOADS = [
    None,
    "",
    " ",
    "plain text",
    "null",
    " true ",
    "-1.50",
    '"a\\tb"',
    "[1]",
    "{}",
    '{"ts":1,"action":"view"',
    '{"ts":1,"action":"view"}{}',
    '{"ts":1,"action":"view",}',
    '{"ts":NaN,"action":"view"}',
    '{"ts":"1","action":"view"}',
    '{"ts":1.0,"action":"view"}',
    '{"ts":-1,"action":"view"}',
    '{"ts":2147483648,"action":"view"}',
    '{"ts":1,"action":3}',
    '{"ts":1,"Action":"view"}',
    '{"ts":0,"action":""}',
    '{"ts":2147483647,"action":"PAY"}',
    '{"ts":1710037800,"action":"view","item":-1}',
    '{"x":{"ts":1,"action":"pay"}}',
    '{"ts":"x","ts":5,"action":"view","action":"pay","id":7}',
    '{"ts":6,"action":"p\\u0061y","order_id":3}',
    '{"ts":7,"action":"view","item":9223372036854775808}',
    '{"ts":8,"action":"order","order_id":2,"lines":[null,5,[],{"item":1.0,"qty":"2","cents":-3}]}',
    '{"ts":8,"action":"order","order_id":2,"lines":{"item":1}}',
    '{"ts":9,"action":"order","order_id":"2"}',
]


def _generate_orders(rng, days, count, unique=False):
    ids = range(count) if unique else rng.choices(IDS, k=count)
    return [
        (id_, rng.choice(NAMES), day) for id_, day in zip(ids, itertools.cycle(days))
    ]


def _generate_coupons(rng, days, ids):
    return [(id_, rng.choice(NAMES), *rng.choices(days, k=3)) for id_ in ids]


def _generate_events(rng):
    events = [
        (
            -1,
            7,
            datetime(1969, 12, 31, 23, 59, 53),
            datetime(1969, 12, 31, 23, 59, 59, 500),
            "3",
        )
    ]
    ids = rng.sample(range(1000), 200)
    for arrival_time in (BEFORE_DST_CHANGE, MIDNIGHT - timedelta(seconds=100)):
        for _ in range(100):
            arrival_time += timedelta(
                seconds=rng.choice([0, 0, 0.5, 1, 1, 2, 10, 10.000001])
            )
            lag = timedelta(seconds=rng.choice([0, 0, 1, 2, 3, 7, -1, 4000]))
            event_time = rng.choice(
                [
                    None,
                    (arrival_time - lag).replace(microsecond=0),
                    *[arrival_time - lag] * 5,
                ]
            )
            reading = rng.choice(READINGS * 5 + BAD_READINGS)
            events.append(
                (
                    ids.pop(),
                    rng.choice([7, 7, 7, 8, -(2**63), None]),
                    event_time,
                    arrival_time,
                    reading,
                )
            )
    return rng.sample(events, len(events))


def _generate_log_records(rng):
    line_item = {"item": 1, "qty": 2, "cents": 300}
    payloads = PAYLOADS + [
        json.dumps(
            {
                "id": rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyzAB"]),
                "ts": MIDNIGHT_SECONDS
                + rng.choice([-5401, -3600, -1800, -1, 0, 0, 600, 1800, 3601]),
                "action": rng.choice(["view", "view", "pay", "order"]),
                "item": rng.randrange(8),
                "order_id": rng.choice([*IDS, 404, None]),
                "lines": rng.choice([None, None, [], [line_item, line_item]]),
            }
        )
        for _ in range(150)
    ]
    offsets = rng.sample([*range(400), 2**62], len(payloads))
    keys = ["guest", "guest", "guest", "Guest", "guest ", "", None, "😀"]
    return [
        (
            offset,
            rng.randrange(3),
            MIDNIGHT + timedelta(seconds=rng.randrange(20)),
            rng.choice(keys),
            payload,
        )
        for offset, payload in zip(offsets, payloads)
    ]


def _generate_tables(rng):
    orders = _generate_orders(rng, SOURCE_DAYS, 120)
    ods_orders = [order for order in orders if order[2] in STORED_DAYS][
        5:
    ] + _generate_orders(rng, STORED_DAYS, 20)
    coupons = _generate_coupons(rng, SOURCE_DAYS, range(100)) + _generate_coupons(
        rng, GOOD_DAYS[6:], range(100, 300)
    )
    coupons += [
        (day, "same day", *[str(day)] * 3) for day in (20241112, 20241114, 20241118)
    ]
    ods_coupons = _generate_coupons(rng, STORED_DAYS, [*IDS, *range(40)])
    ods_coupons += [coupon for coupon in coupons if set(coupon[2:]) <= set(STORED_DAYS)]
    timestamps = [
        datetime(2024, 11, 6),
        datetime(2024, 11, 7) - timedelta(microseconds=1),
        datetime(2024, 11, 7, 9),
    ]
    timestamps.append(BEFORE_DST_CHANGE + timedelta(minutes=30))
    return {
        "order_table": orders + orders[:40],
        "ods_order": [
            (*order, rng.choice(LOAD_DAYS)) for order in ods_orders + ods_orders[:20]
        ],
        **{
            f"order{i}_table": _generate_orders(rng, SOURCE_DAYS, 40, unique=True)
            for i in (1, 2, 3)
        },
        "ods_order123": [
            (
                *order,
                rng.choice(LOAD_DAYS),
                rng.choice(["order1_table", "order2_table", "ORDER3_TABLE"]),
            )
            for order in ods_orders
        ],
        "coupon_use": coupons,
        "ods_coupon_use": [
            (*coupon, rng.choice(LOAD_DAYS)) for coupon in ods_coupons * 2
        ],
        "location_lines": [
            (i, "a b.tsv", ts, line)
            for i, (ts, line) in enumerate(itertools.product(timestamps, LINES))
        ],
        "person_json": list(enumerate(BODIES)),
        "number_events": _generate_events(rng),
        "mall_log": _generate_log_records(rng),
    }


ROWS = _generate_tables(random.Random(7))


def write(path, rows_by_table):
    """Write every exported table as Parquet under `path`. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            path / f"{name}.parquet",
        )
    return str(path)
