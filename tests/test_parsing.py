"""Test strict parsing of period keys, JSON and CSV. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from workgauge.errors import InvalidInput
from workgauge.functions.csv_values import split_fields, split_lines, cast_field
from workgauge.functions.json_values import (
    as_number,
    as_text,
    json_type,
    parse_data_record,
    parse_object,
    untyped_schema,
)
from workgauge.functions.periods import MONTH, QUARTER


def assert_parses(spark, expression, cases: dict):
    df = create_df(spark, "text string", [(text,) for text in cases])
    assert (
        dict(zip(cases, df.select(expression).toArrow()[0].to_pylist(), strict=True))
        == cases
    )


def test_month_keys_decode_to_month_start(spark):
    invalid = [
        "2015MM13",
        "2015MM00",
        "0000MM01",
        "2015MM01\n",
        " 2015MM01",
        "2015mm01",
        "２015MM01",
        "2015KW01",
        "",
        None,
    ]
    assert_parses(
        spark,
        MONTH.decode(F.col("text")),
        {"2015MM01": date(2015, 1, 1), "0001MM12": date(1, 12, 1)}
        | dict.fromkeys(invalid),
    )


def test_quarter_keys_decode_to_quarter_end(spark):
    valid = {
        "2015KW01": date(2015, 3, 31),
        "2026KW02": date(2026, 6, 30),
        "9999KW04": date(9999, 12, 31),
    }
    assert_parses(
        spark,
        QUARTER.decode(F.col("text")),
        valid | dict.fromkeys(["2015KW05", "2015KW1", "2015JJ00", "2015MM01"]),
    )


@pytest.mark.parametrize("key", ["2015MM13", "2015KW01", "2015MM01\n", "0000MM01", ""])
def test_rejects_invalid_start_key(key):
    with pytest.raises(InvalidInput):
        MONTH.require_key(key)


@pytest.mark.parametrize(
    "parse",
    [
        lambda: parse_object("text", untyped_schema(["a"])),
        lambda: parse_data_record("text", ["b"], ["a"]),
    ],
    ids=["object", "figures"],
)
def test_parses_only_a_single_well_formed_json_object(spark, parse):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"A": 1}',
        '{"b": {"c": [1, {}]}}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"b":01}',
    ]
    invalid += [
        '{"b":"tab\there"}',
        '{"a":"cut',
        '[{"a":1}]',
        '"{}"',
        "null",
        "null }",
        "[]}",
        "}",
        "1",
        "",
        None,
    ]
    df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed_df = df.withColumn("object", parse())
    assert parsed_df.count() == len(valid + invalid)
    assert [
        row.text
        for row in parsed_df.filter(F.isnotnull("object")).select("text").collect()
    ] == valid


def test_preserves_json_value_types(spark):
    cases = {
        '{"a": 1}': ("number", 1.0, None),
        '{"a": 1.25E1}': ("number", 12.5, None),
        '{"\\u0061": 4.1}': ("number", 4.1, None),
        '{"a": "1.5 "}': ("string", None, "1.5 "),
        '{"a": true}': ("boolean", None, None),
        '{"a": null}': ("null", None, None),
        '{"a": [1]}': ("array", None, None),
        '{"a": {}}': ("object", None, None),
        '{"A": 1}': (None, None, None),
    }
    df = create_df(spark, "text string", [(text,) for text in cases])
    value = F.col("object.a")
    parsed_df = df.withColumn("object", parse_object("text", untyped_schema(["a"])))
    assert parsed_df.select(
        json_type(value), as_number(value), as_text(value)
    ).collect() == list(cases.values())


def test_numeric_fields_parse_identically_in_flat_and_nested_records(spark):
    cases = {"4.1": "4.1", "7": "7.0", "1.25E1": "12.5", "1e999": "inf", "null": "None"}
    cases |= dict.fromkeys(
        ['"4.1"', '"NaN"', '"Infinity"', '""', "true", "[1]", "{}"], "nan"
    )
    rows = [
        (f'{{"code": "x ", "a": {value}, "more": {extra_value}}}',)
        for extra_value in ("1", "{}")
        for value in cases
    ]
    parsed_df = create_df(spark, "text string", rows).select(
        parse_data_record("text", ["code"], ["a"])
    )
    assert [(row[0].code, repr(row[0].a)) for row in parsed_df.collect()] == [
        ("x ", expected) for expected in cases.values()
    ] * 2


def test_fields_round_trip_through_csv_writer(spark):
    rng, cases = random.Random(3), {}
    for _ in range(1000):
        fields = [
            "".join(rng.choices('a ,"é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    assert_parses(spark, split_fields(F.col("text")), cases)


def test_handles_malformed_quotes_and_very_long_lines(spark):
    long_line = '"' + 'x""' * 200_000 + '",end'
    assert_parses(
        spark,
        split_fields(F.col("text")),
        {'"open,b': None, '"a"b,c': None, long_line: ['x"' * 200_000, "end"]},
    )


def test_splits_lines_only_on_lf_or_crlf(spark):
    assert_parses(
        spark, split_lines(F.col("text")), {"a\r\nb\nc\rd\n": ["a", "b", "c\rd", ""]}
    )


@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "double",
            {"-1.5": -1.5, "7": 7.0, "1.0E-4": 0.0001},
            ["NaN", "inf", "1,5", " 1", "1d", ".", "1e999", "4%"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "2024-02", "0000-01-01", "2024-02-01 "],
        ),
        ("boolean", {"True": True, "FALSE": False}, ["yes", "1", "t", "true "]),
        (
            "timestamp",
            dict.fromkeys(
                [
                    "2026-09-09T12:00:00Z",
                    "2026-09-09T14:00:00.000+02:00",
                    "2026-09-09T12:00Z",
                    "2026-09-09T10:30-0130",
                ],
                datetime(2026, 9, 9, 12, tzinfo=UTC),
            ),
            [
                "2026-09-09T12:00:00",
                "2026-09-09T25:00:00Z",
                "2026-02-30T12:00:00Z",
                "2026-09-09",
                "yesterday",
            ],
        ),
        ("string", {" x ": " x "}, []),
    ],
)
def test_cast_field_requires_exact_format(spark, sql_type, valid, invalid):
    assert_parses(
        spark,
        cast_field(F.col("text"), sql_type),
        valid | dict.fromkeys([*invalid, "", None]),
    )
