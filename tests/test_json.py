"""Tests for strict JSON parsing, with Python's parser as the reference. The malformed inputs are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_arrow_table, row_multiset, create_df
from tests.odd_tables import BODIES, PAYLOADS
from tidehouse.functions.json_values import JsonText
from tidehouse.loads.json_files import write_decoded, write_encoded
from tidehouse.operators import mall_log
from tidehouse.operators.json_records import JsonField, decode_records, encode_record
from tidehouse.sources.streams import TOPIC_RECORD_SCHEMA

MEMBERS = ["a", "ts", "it's", "x.y z"]
NAMES = [*MEMBERS, "A", "b", "", "\\u0061"]
SCALARS = [
    '""',
    '"x"',
    '"7"',
    '"null"',
    '"{"',
    '"é😀"',
    '"$1"',
    "0",
    "-0",
    "12",
    "1.50",
    "1e3",
    "-2E-0",
    "9" * 40,
]
SCALARS += ["true", "false", "null"]
OTHER_VALUES = ['"a\\"b\\\\"', '"\\u001f\\n"', "[]", '[1,{"a":2}]', '{"a":1,"a":2}']
OTHER_VALUES += [
    "{}",
    '[{"a": "\\/", "b": -1.5}, {}, null]',
    "[[[1]]]",
    "[1, ]",
    '{"a":1, }',
    '"\\x"',
    '"\\u12g4"',
]
EDGE_CASE_TEXTS = [
    "1,2",
    "1]",
    '1,2]"',
    '{"a":1}\n',
    "\x0c1",
    "\N{ZERO WIDTH NO-BREAK SPACE}{}",
]
EDGE_CASE_TEXTS += [
    '1,"x":2',
    '1],"x":[2',
    "1]}",
    '{"a":1},"end":"0"',
    "01",
    "1 2",
    "tru",
    "truefalse",
    '"a" "b"',
    '"a":1',
]
PERSON_FIELDS = [JsonField("name2", "name", "string"), JsonField("age2", "age", "int")]


class RawNumber(str):
    """A JSON number stored as its original source text."""


def reference_tokens(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_token(value):
        if isinstance(value, RawNumber):
            return str(value)
        if isinstance(value, str):
            return f'"{value}'
        return (
            json.dumps(value)[0]
            if isinstance(value, (dict, list))
            else json.dumps(value)
        )

    try:
        value = json.loads(
            text,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return (False, *[None] * len(MEMBERS))
    members = value if isinstance(value, dict) else {}
    return (
        True,
        *(to_token(members[name]) if name in members else "" for name in MEMBERS),
    )


def random_texts(count):
    rng = random.Random(1)
    for _ in range(count):
        values = rng.choice([SCALARS, SCALARS, SCALARS + OTHER_VALUES])
        colon, comma = rng.choice(
            [(":", ","), (":", ","), (": ", ", "), (" :\t", "\n,")]
        )
        members = [
            f'"{rng.choice(NAMES)}"{colon}{rng.choice(values)}'
            for _ in range(rng.randrange(5))
        ]
        text = "{" + comma.join(members) + "}"
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'""",,}}]{: 0.e-\n\x1f'])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def test_tokens_match_python_parser(spark):
    texts = {*random_texts(30_000), *BODIES, *PAYLOADS, *EDGE_CASE_TEXTS}
    parser = JsonText("text", MEMBERS)
    parsed_df = parser.parse(
        create_df(spark, [(text,) for text in texts], "text string")
    )
    rows = parsed_df.select(
        "text", parser.is_valid(), *map(parser.token, MEMBERS)
    ).collect()
    assert len(rows) == len(texts)
    assert [row for row in rows if row[1:] != reference_tokens(row.text)] == []


def test_parses_large_documents_without_truncation(spark):
    values = [
        "x" * 2_000_000,
        'line "\n' * 200_000,
        [{"n": 1}] * 100_000,
        [[['line "\n' * 200_000]]],
    ]
    texts = [json.dumps({"b": value, "a": 1.5}) for value in values]
    texts.append(json.dumps({**{str(i): i for i in range(50_000)}, "a": 1.5}))
    parser = JsonText("text", ["a"])
    parsed_df = parser.parse(
        create_df(spark, [(text,) for text in texts], "text string")
    )
    assert row_multiset(parsed_df.select(parser.token("a"))) == row_multiset(
        [("1.5",)] * len(texts)
    )


def test_parses_long_tokens_and_deep_nesting_regardless_of_formatting(spark, tmp_path):
    values = [
        "9" * 1001,
        f'"{"x" * 21_000_000}"',
        f'{{"{"n" * 50_001}":1}}',
        "[" * 5000 + "]" * 5000,
    ]
    members = [
        *(f'"{name}":{value}' for name in "ab" for value in values),
        f'"{"n" * 50_001}":1',
    ]
    texts = [
        f'{{{member},"ts":5{suffix}'
        for member in members
        for suffix in ("}", " }", ",}")
    ]
    parser = JsonText("text", ["a", "ts"])
    pq.write_table(
        to_arrow_table(list(enumerate(texts)), "number int, text string"),
        tmp_path / "texts",
        row_group_size=1,
    )
    parsed_df = parser.parse(spark.read.parquet(str(tmp_path)))
    result_df = parsed_df.select(
        "number", parser.is_valid(), parser.token("ts"), F.length(parser.token("a"))
    )
    expected = [
        [(True, "5", length)] * 2 + [(False, None, None)]
        for length in (1001, 21_000_001, 1, 1, *[0] * 5)
    ]
    assert [row[1:] for row in sorted(result_df.collect())] == sum(expected, [])


def test_decodes_oversized_roots_and_order_lines(spark):
    long_number = "9" * 1001
    nested_array = "[" * 5000 + "]" * 5000
    lines = f'[{{"item":1,"qty":2,"cents":3}},{{"item":4,"Qty":5,"cents":{long_number}}},{nested_array}]'
    payloads = [
        long_number,
        nested_array,
        f'{{"ts":1,"action":"order","order_id":7,"lines":{lines}}}',
    ]
    records_df = create_df(
        spark,
        [(offset, 0, None, None, payload) for offset, payload in enumerate(payloads)],
        TOPIC_RECORD_SCHEMA,
    )
    roots = [
        row[2:] for row in sorted(mall_log.extract_json_roots(records_df).collect())
    ]
    assert roots == [("number", long_number), ("array", ""), ("object", "")]
    order_lines_df = mall_log.order_lines(records_df).select(
        "line_no", "item", "qty", "cents"
    )
    assert sorted(order_lines_df.collect()) == [
        (1, 1, 2, 3),
        (2, 4, None, None),
        (3, None, None, None),
    ]


def test_member_lookup_is_case_sensitive_without_changing_session_config(spark):
    session = spark.newSession()
    parser = JsonText("text", ["a", "A", "token"])
    original_conf = session.conf.getAll
    parsed_df = parser.parse(
        create_df(
            session, [('{ "a": 1, "A": 2, "a": 3, "token": [] }',)], "text string"
        )
    )
    assert parsed_df.select(*map(parser.token, parser.members)).first() == (
        "3",
        "2",
        "[",
    )
    assert session.conf.getAll == original_conf


def test_writers_reject_existing_output_directory(spark, folder):
    people_df = write_decoded(
        create_df(spark, [("{}",)], "body string"),
        "body",
        PERSON_FIELDS,
        folder / "out",
    )
    with pytest.raises(FileExistsError):
        write_decoded(people_df.select("body"), "body", PERSON_FIELDS, folder / "out")
    with pytest.raises(FileExistsError):
        write_encoded(people_df, PERSON_FIELDS, folder / "out")


@pytest.mark.parametrize(
    "data_type, value, coerced, strict",
    [
        ("string", "1.50", "1.50", None),
        ("string", '"null"', "null", "null"),
        ("int", '"-007"', -7, None),
        ("int", "2147483648", None, None),
        ("bigint", "2147483648", 2147483648, 2147483648),
        ("bigint", "1e3", None, None),
        ("double", "1e3", 1000.0, 1000.0),
        ("double", '"NaN"', None, None),
        ("boolean", '"true"', True, None),
        ("boolean", "1", None, None),
    ],
)
def test_validates_member_types_with_and_without_coercion(
    spark, data_type, value, coerced, strict
):
    df = create_df(spark, [(f'{{"m":{value}}}',)], "body string")
    fields = [JsonField("m", "value", data_type)]
    for coerce, expected in [(True, coerced), (False, strict)]:
        assert decode_records(df, "body", fields, coerce).first()[1:] == (
            expected,
            expected is not None,
        )


def test_rejects_unsupported_field_types():
    with pytest.raises(ValueError):
        JsonField("m", "value", "date")


def test_encoding_escapes_only_what_json_requires(spark):
    people_df = create_df(
        spark, [('"\\/\t\x1f\x7fé😀<', 1), (None, -2)], "name string, age int"
    )
    texts = [
        text for (text,) in people_df.select(encode_record(PERSON_FIELDS)).collect()
    ]
    assert texts == ['{"name2":"\\"\\\\/\\t\\u001F\x7fé😀<","age2":1}', '{"age2":-2}']


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.integers(-(2**31), 2**31 - 1)), min_size=20
    )
)
def test_encode_decode_round_trip(spark, people):
    encoded_df = create_df(spark, people, "name string, age int").select(
        encode_record(PERSON_FIELDS).alias("body")
    )
    assert row_multiset(
        decode_records(encoded_df, "body", PERSON_FIELDS).select("name", "age")
    ) == row_multiset(people)
