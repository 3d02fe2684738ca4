from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linewatch.functions import text, times
from linewatch.functions.columns import floor_mean, latest_non_null
from linewatch.functions.listings import (
    extract_key_value_pairs,
    get_pair_value,
    uptime_seconds,
)


@pytest.fixture
def check(table):
    """Assert that a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases: dict, data_type: str = "string") -> None:
        df = table(f"given {data_type}", [(value,) for value in cases])
        assert dict(df.select("given", function("given")).collect()) == cases

    return assert_cases


def test_only_ascii_whitespace_is_stripped(check):
    check(text.strip_space, {" \ta b\r\x0b": "a b", " a ": " a ", "": ""})
    check(text.squeeze_space, {"\t a \r\n b ": "a b"})


def test_missing_delimiter_returns_input_unchanged(check):
    check(lambda col: text.before(col, " = "), {"a = b = c": "a", "a=b": "a=b"})
    check(
        lambda col: text.substring_after_last(col, " = "),
        {"a = b = c": "c", "a=b": "a=b"},
    )


def test_after_first_handles_multibyte_characters(check):
    check(
        lambda col: text.after_first(col, " = "),
        {"é\U0001f600 = b = c": "b = c", "a": "", "a = ": ""},
    )


def test_token_at_ignores_leading_whitespace(check):
    check(
        lambda col: text.token_at(col, 3),
        {"\t a  b c\r": "c", "a b": "", "a b c d": "c"},
    )


def test_digits_as_int_accepts_only_ascii_digits(check):
    check(
        text.digits_as_int,
        {
            "007": 7,
            " 7": None,
            "7\n": None,
            "-7": None,
            "٧": None,
            "1234567890": None,
            "": None,
        },
    )


def test_key_value_pairs_are_parsed_left_to_right(check):
    cases = {
        "mtu=1480 actual-mtu=1492": "1492",
        "note=<a mtu=1> x=2": "",
        "a=b,mtu=3": "",
        "a=<b>mtu=<<4>>": "4",
        'mtu="5"\r': '"5"',
        "mtu=6 mtu= MTU=7": "6",
        "Flags: D - dynamic": "",
    }
    check(lambda line: get_pair_value(extract_key_value_pairs(line), "mtu"), cases)


def test_uptime_requires_units_in_descending_order(check):
    check(
        uptime_seconds,
        {
            "1w2d3h4m5s": 788_645,
            "0s": 0,
            "90m": 5400,
            "5s1m": None,
            "1h1h": None,
            "": None,
            "5": None,
        },
    )


def test_time_functions_ignore_session_time_zone(check):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    check(
        times.from_epoch,
        {1_741_487_400: new_york_dst_gap, 0: datetime(1970, 1, 1)},
        "bigint",
    )
    check(
        times.clock_day, {86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2)}, "bigint"
    )
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        times.epoch_seconds,
        {new_york_dst_gap: 1_741_487_400, just_before_epoch: -1},
        "timestamp_ntz",
    )
    check(times.epoch_micros, {just_before_epoch: -500_000}, "timestamp_ntz")
    check(
        lambda col: times.floor_to_multiple(col, 10),
        {19: 10, 20: 20, -1: -10},
        "bigint",
    )


def test_floor_mean_is_exact_near_bigint_max(table):
    df = table("value bigint", [(2**63 - 1,), (2**63 - 2,)])
    assert df.agg(floor_mean("value")).first()[0] == 2**63 - 2


def test_latest_non_null_skips_nulls(table):
    df = table("clock int, value int", [(1, 9), (2, 5), (3, None)])
    assert df.agg(latest_non_null(F.col("value"), "clock")).first()[0] == 5
