"""Tests for column functions on untrusted text. The malformed inputs are synthetic test data."""

import math
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col

from tapeline.functions import json_objects, numbers, text, times
from tests.compare import assert_same_rows, collect_rows
from tests.rows import create_df


def assert_column_results(
    spark, func: Callable[[Column], Column], cases: dict, input_type: str = "string"
) -> None:
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_same_rows(
        collect_rows(input_df.withColumn("result", func(col("value")))), cases.items()
    )


def test_parse_amount_accepts_only_decimal_scientific_or_non_finite_strings(spark):
    valid = {
        "1": 1.0,
        " +.5\t": 0.5,
        "5.": 5.0,
        "-1E-3": -0.001,
        "1e999": math.inf,
        "007": 7.0,
    }
    valid |= {
        "INF": math.inf,
        "-Infinity": -math.inf,
        " +inf\n": math.inf,
        "nAn": math.nan,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "3d",
        "1f",
        "0x1p4",
        "1,204.50",
        "1_000",
        "1e",
        "-nan",
        "--1",
        "1 2",
        "١٢",
        "true",
    ]
    assert_column_results(spark, numbers.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_int64_values(spark):
    valid = {
        "0": 0,
        "-5": -5,
        "000000000000000000000042": 42,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert_column_results(
        spark,
        numbers.parse_integer,
        valid | dict.fromkeys([None, "", str(2**63), "1.0", "1e3", " 1"]),
    )


def test_parse_instant_requires_seconds_and_timezone(spark):
    valid = {
        "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 10),
        "2024-03-01T10:00:00.1Z": datetime(2024, 3, 1, 10, 0, 0, 100000),
        "2024-03-01T10:00:00.123456789Z": datetime(2024, 3, 1, 10, 0, 0, 123456),
        "2024-03-01T10:00:00.123456+00:00": datetime(2024, 3, 1, 10, 0, 0, 123456),
        "2024-03-01T01:00:00+02:00": datetime(2024, 2, 29, 23),
        "2024-03-01T10:00:00-05:30": datetime(2024, 3, 1, 15, 30),
    }
    invalid = [
        None,
        "x",
        "2024",
        "10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00Z",
    ]
    invalid += [
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:00:60Z",
        "2024-03-01T10:00:00Z\n",
    ]
    invalid += [
        "2024-03-01T10:00:00.Z",
        "2024-03-01T10:00:00.1234567890Z",
        "2024-03-01T10:00:00+99:00",
    ]
    assert_column_results(spark, times.parse_instant, valid | dict.fromkeys(invalid))


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    post_epoch = datetime(2024, 2, 29, 23, 59, 59, 999999)
    pre_epoch = datetime(1969, 12, 31, 23, 30, 0, 5)
    expected_by_func = {
        times.utc_date: [date(2024, 2, 29), date(1969, 12, 31)],
        times.utc_hour: [23, 23],
        times.iso_text: [
            "2024-02-29T23:59:59.999999+00:00",
            "1969-12-31T23:30:00.000005+00:00",
        ],
        lambda ts: times.floor_time(ts, times.HOUR): [
            datetime(2024, 2, 29, 23),
            datetime(1969, 12, 31, 23),
        ],
    }
    for func, expected in expected_by_func.items():
        assert_column_results(
            spark,
            func,
            dict(zip([post_epoch, pre_epoch, None], [*expected, None])),
            "timestamp",
        )


def test_invalid_bytes_become_replacement_characters(spark):
    assert_column_results(
        spark,
        text.utf8_text,
        {"å".encode(): "å", b"a\xffb": "a�b", b"": "", None: None},
        "binary",
    )


def test_stripped_trims_spaces_tabs_and_newlines(spark):
    assert_column_results(
        spark, text.stripped, {" \ta b\r\n": "a b", "\n": "", None: None}
    )


def test_parse_leading_object_allows_trailing_text(spark):
    valid = [
        "{}",
        ' \n{"a": NaN, "b": -Infinity}',
        '{"a": 1} and more',
        '{"a": {"b": [1, "}"]}}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        "{'a': 1}",
        '{"a": b}',
        '{"a": 1',
        '{"a": 1,}',
        '{"b": 01}',
        '{"b": "\t"}',
    ]
    invalid += [
        '{"a": +INF}',
        '{"a": [-INF]}',
        '{"a": +Infinity}',
        '{"a": -NaN}',
        '{"a": NaNa}',
        "{NaN: 1}",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_column_results(
        spark,
        lambda value: json_objects.is_intact(
            json_objects.parse_leading_object(value, ["a"])
        ),
        cases,
    )


def test_parse_single_value_rejects_trailing_text(spark):
    cases = {
        "7": 1,
        " null ": 1,
        '"a"': 1,
        "[1]": 1,
        "7 8": 0,
        "7,8": 0,
        "[1] x": 0,
        "": 0,
        "word": 0,
        None: 0,
    }
    cases |= {"7,null]} junk": 0, '7],"items":[8': 0, "NaN": 1}
    assert_column_results(
        spark,
        lambda value: array_size(json_objects.parse_single_value(value, "string")),
        cases,
    )


def test_only_unquoted_non_finite_literals_are_parsed_as_numbers(spark):
    cases = {
        r'{"b": "\"NaN", "c": -1, "a": -Infinity}': "-Infinity",
        '{"b": [NaN], "a": NaN}': "NaN",
    }
    cases |= {r'{"a": "\"NaN\""}': '"NaN"', '{"a": "to Infinity"}': "to Infinity"}
    cases['{"b": [' + '"x", ' * 50_000 + '1], "a": NaN}'] = "NaN"
    assert_column_results(
        spark, lambda value: json_objects.parse_leading_object(value, ["a"])["a"], cases
    )
