"""Tests for column expressions. Inputs are synthetic, and many are deliberately malformed."""

import base64
import json
import re
from datetime import datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, current_timestamp

from milepost.functions import numbers, payloads, sms, times
from tests import builders
from tests.comparison import collect_sorted_rows

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, function, values, data_type="STRING"):
    df = builders.make_df(spark, f"n INT, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(
            collect_sorted_rows(df.select("n", function(col("value"))))
        )
    ]


def assert_maps(spark, function, cases, data_type="STRING"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(spark, ansi):
    cases = {
        "75.9": 75,
        " 80\t": 80,
        "+80": 80,
        "-80.9": -80,
        ".5": 0,
        ".": 0,
        "0076.": 76,
    }
    invalid = ["1e2", "80mph", "2147483648", "", "+", "8 0", "1.2.3", "٨٠", "80 ", None]
    with builders.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, numbers.lenient_int, cases | dict.fromkeys(invalid))


@few_examples
@given(
    strategies.lists(strategies.text("0123456789+-. e\n\x7f", max_size=6), min_size=100)
)
def test_lenient_int_matches_reference(spark, texts):
    def reference_lenient_int(text):
        trimmed = text.strip(" \n\x7f")
        if not re.fullmatch(r"[+-]?(\d+|\d*\.\d*)", trimmed):
            return None
        return int(float(trimmed + "0" if "." in trimmed else trimmed))

    assert evaluate(spark, numbers.lenient_int, texts) == list(
        map(reference_lenient_int, texts)
    )


def test_strict_int_accepts_only_digits_with_optional_minus_sign(spark):
    invalid = dict.fromkeys(["+80", "80.0", " 80", "80\n", "2147483648"])
    assert_maps(spark, numbers.strict_int, {"-7": -7, "007": 7} | invalid)


def test_floor_divide_is_exact(spark):
    values = [-11, -10, -1, 0, 9, 2**62 - 5]
    actual = evaluate(
        spark, lambda value: numbers.floor_divide(value, 10), values, "BIGINT"
    )
    assert actual == [value // 10 for value in values]


def test_wire_time_parses_only_valid_wire_format_timestamps(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-3-4 10:00:00",
        "2024-03-04 10:00:00.",
        "2024-03-04",
        None,
    ]
    assert_maps(spark, times.wire_time, cases | dict.fromkeys(invalid))


def test_wire_timestamp_omits_fractional_seconds_only_when_zero(spark):
    cases = {
        builders.at(seconds=10): "2024-03-04 00:00:10",
        builders.at(milliseconds=120): "2024-03-04 00:00:00.120000",
        None: None,
    }
    assert_maps(spark, times.wire_timestamp, cases, "TIMESTAMP")


def test_wire_timestamp_defaults_to_now(spark):
    is_now = times.wire_time(times.wire_timestamp()) == current_timestamp()
    assert spark.range(1).select(is_now).first()[0]


@few_examples
@given(strategies.lists(strategies.binary(max_size=90), min_size=30))
def test_utf8_and_base64_decoding_match_python(spark, blobs):
    texts = evaluate(spark, payloads.payload_text, blobs, "BINARY")
    assert texts == [blob.decode(errors="replace") for blob in blobs]
    encoded = [
        base64.encodebytes(blob).decode().replace("\n", "\r\n") for blob in blobs
    ]
    assert evaluate(spark, payloads.decode_base64, encoded) == blobs


def test_decode_base64_returns_null_for_invalid_input(spark):
    assert_maps(
        spark, payloads.decode_base64, dict.fromkeys(["%%", "YW Jj", "YW-_", "Y", None])
    )


@few_examples
@given(strategies.lists(strategies.text(max_size=20), min_size=30))
def test_row_to_json_round_trips(spark, texts):
    lines = evaluate(spark, lambda _: payloads.row_to_json(["Value"]), texts)
    assert [json.loads(line) for line in lines] == [{"Value": text} for text in texts]


def test_phone_numbers_are_normalized_idempotently(spark):
    variants = ["2025550101", "(202) 555-0101 x7", "001-202-555-0101", "+12025550101"]
    invalid = ["0000000000", "1025550101", "22025550101", "202555x0101", "", None]
    cases = dict.fromkeys(variants, "+12025550101") | dict.fromkeys(invalid)
    assert_maps(spark, sms.clean_endpoint, cases)
