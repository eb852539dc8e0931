"""Tests for strict JSON parsing and field access. The malformed inputs are synthetic."""

import json

from pyspark.sql.functions import col, lit

from seasonlake.functions.json import (
    explode_members,
    explode_records,
    file_elements,
    file_members,
    parse_document,
    parse_typed,
    quoted,
)
from seasonlake.model import LONG, TEXT, schema

VALID = [
    '{"a":1}',
    " null ",
    "[]",
    '"text"',
    "0",
    '{"a":1,"a":2}',
    '\n{"a":\t[1e3, {}]}\r\n',
]
INVALID = [
    None,
    "",
    "  ",
    "nul",
    "<html>busy</html>",
    '{"a":1',
    '{"a":"cut',
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]',
    '{"a":1}]}',
    '{"a":1}],"b":[{"a":1}',
    '{"a":1,}',
    "{'a':1}",
    '{"b":NaN}',
    '{"a":01}',
    '{"b":"raw\ttab"}',
    '{"b":"bad \\x escape"}',
    '{"b":[1 2]}',
]


def texts(build, values):
    return build.frame(schema(text=TEXT), [(value,) for value in values])


def test_document_exists_only_if_entire_input_is_valid_json(build):
    df, root = parse_document(texts(build, VALID + INVALID), "text")
    assert [row.text for row in df.filter(root.exists()).collect()] == VALID


def test_parse_typed_accepts_valid_json_matching_schema_and_reparses_the_rest(build):
    conforming = ['{"a":1}', '{"a":null,"other":[1,{"x":"y"}]}', "{}"]
    type_mismatches = ['{"a":"1"}', '{"a":1.0}', '{"a":""}', '[{"a":1}]', "7", "null"]
    parsed = parse_typed(
        texts(build, conforming + type_mismatches + INVALID),
        col("text"),
        schema(a=LONG),
    )
    assert [
        row.text for row in parsed.rows.filter(parsed.settled).collect()
    ] == conforming
    assert [
        row.text for row in parsed.rows.filter(parsed.document.exists()).collect()
    ] == type_mismatches


def test_distinguishes_missing_null_and_typed_values(build):
    expected = {
        "{}": (False, None, None),
        '{"a":null}': (True, None, None),
        '{"a":7}': (True, 7, "7"),
        '{"a":"7"}': (True, None, "7"),
        '{"a":7.5}': (True, None, "7.5"),
        '{"a":7.0}': (True, None, "7"),
        '{"a":true}': (True, None, "true"),
        '{"a":9007199254740993}': (True, 9007199254740993, "9007199254740993"),
        '{"a":1,"a":2}': (True, 2, "2"),
        '{"A":1,"b":{"a":1}}': (False, None, None),
        '[{"a":1}]': (False, None, None),
    }
    df, root = parse_document(texts(build, expected), "text")
    result_df = df.select(
        "text", root["a"].exists(), root["a"].integer(), root["a"].text()
    )
    assert {text: tuple(values) for text, *values in result_df.collect()} == expected


def test_explode_records_preserves_json_values_of_any_type(build):
    elements = [
        {"b": 2024.0, "a": [None, "é 🌸"]},
        None,
        '{"mal_id": 1}',
        "",
        "[x]",
        7,
        [1],
        False,
    ]
    df = texts(build, [json.dumps({"data": elements})]).withColumn("plain", lit(False))
    records = explode_records(df, "text", "plain").orderBy("pos").collect()
    assert repr([json.loads(row.record) for row in records]) == repr(elements)


def test_duplicate_key_keeps_last_value(build):
    df = file_members(texts(build, ['{"a":[1],"b":{},"a":[2]}']), "text", "all").drop(
        "text"
    )
    assert dict(explode_members(df, "all", "key", "value").collect()) == {
        "a": "[2]",
        "b": "{}",
    }


def test_file_members_and_elements_require_entire_file_to_be_valid_json(build):
    invalid_arrays = [
        f"[{text}]" for text in INVALID[3:] if text != '{"a":1},{"a":2}'
    ] + ["[],[]", "[1]]"]
    df = texts(build, VALID + INVALID + invalid_arrays)
    for read, opening_char in [(file_members, "{"), (file_elements, "[")]:
        actual = [
            row.text
            for row in read(df, "text", "all").filter("all IS NOT NULL").collect()
        ]
        assert actual == [
            text for text in VALID if text.strip().startswith(opening_char)
        ]


def test_quoting_round_trips(build):
    values = ["", "[bracketed]", 'say "hi"\n\\', "星"]
    quoted_rows = texts(build, values).select(quoted(col("text"))).collect()
    assert [json.loads(text) for (text,) in quoted_rows] == values
