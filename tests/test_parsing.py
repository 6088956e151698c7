"""Test parsing numbers and timestamps from strings. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, settings
from tillflow.functions import parsing
from tillflow.functions.periods import epoch_micros, hour_start, week_start
from tillflow.schemas import PRICE_TYPE

# Input string -> (expected strict result, expected lenient result)
DECIMAL_CASES = {
    "100.0": ("100.00", "100.00"),
    "12.": ("12.00", "12.00"),
    "00012.345": ("12.35", "12.35"),
    "676.3149999": ("676.31", "676.31"),
    "9999999999.994": ("9999999999.99", "9999999999.99"),
    "9999999999.995": (None, None),
    "1." + "9" * 60: ("2.00", "2.00"),
    "-0.005": (None, "-0.01"),
    "+5": (None, "5.00"),
    " 5\t": (None, "5.00"),
    "5\n": (None, "5.00"),
    ".5": (None, "0.50"),
    "1e3": (None, "1000.00"),
    "0e99": (None, "0.00"),
    "1e-999999999": (None, "0.00"),
    "1e999999999": (None, None),
    **dict.fromkeys(["", ".", "INVALID", "NaN", "Infinity"], (None, None)),
    **dict.fromkeys(["12,5", "12f", "0x10", "１２", "\xa05", "\x005"], (None, None)),
}
INTEGER_CASES = {
    "2": (2, 2),
    "3.7": (3, 3),
    "3.": (3, 3),
    "0000000000003": (3, 3),
    "2147483647.9": (2147483647, 2147483647),
    "2147483648": (None, None),
    "-8.6": (None, -8),
    "-.9": (None, 0),
    " 4 ": (None, 4),
    "25e-1": (None, 2),
    "1e10": (None, None),
    "2." + "9" * 29: (2, 2),
    "-0.0" + "9" * 40 + "E+3": (None, -99),
    "0.0002147483647999e13": (None, 2147483647),
    "-21474836.489e2": (None, -2147483648),
    "12e2": (None, 1200),
    "0e99999999999": (None, 0),
    "5e-99999999999": (None, 0),
    "5e99999999999": (None, None),
    "NaN": (None, 0),
    " NaN\t": (None, 0),
    **dict.fromkeys(["", "nan", "two", "2 pcs"], (None, None)),
}
TIMESTAMP_CASES = {
    "2024-03-05 10:11:12.123456": datetime(2024, 3, 5, 10, 11, 12, 123456),
    "2024-03-05T10:11:12.5": datetime(2024, 3, 5, 10, 11, 12, 500000),
    " 2024-03-05\t": datetime(2024, 3, 5),
    "\t2024-03-05 10:11:12\r\n": datetime(2024, 3, 5, 10, 11, 12),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
    "2024-12-31 23:30:00-05:00": datetime(2025, 1, 1, 4, 30),
    "1970-01-01T00:00:00+07:00": datetime(1969, 12, 31, 17),
    **dict.fromkeys(
        [
            "",
            "unknown",
            "today",
            "05/03/2024",
            "2023-02-29",
            "2024-03-05 25:00:00",
            "0000-00-00",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03",
            "2024-03-05 10:11",
            "2024-03-05 10:11:12+25:00",
            "2024-03-05 10:11:12 UTC",
        ]
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with settings(spark, spark_sql_ansi_enabled=request.param):
        yield


def evaluate_expressions(spark, inputs, *expressions) -> dict:
    df = create_df(spark, [(text,) for text in [*inputs, None]], "text string").select(
        "text", *expressions
    )
    return {text: tuple(values) for text, *values in collect_sorted_rows(df)}


def test_parses_decimals(spark, either_mode):
    text_col = F.col("text")
    strict_col = parsing.parse_decimal_strict(text_col, PRICE_TYPE)
    lenient_col = parsing.parse_decimal_lenient(text_col, PRICE_TYPE)
    actual = evaluate_expressions(spark, DECIMAL_CASES, strict_col, lenient_col)
    expected = {
        text: tuple(value and Decimal(value) for value in values)
        for text, values in DECIMAL_CASES.items()
    }
    assert actual == {**expected, None: (None, None)}


def test_parses_integers(spark, either_mode):
    actual = evaluate_expressions(
        spark,
        INTEGER_CASES,
        parsing.parse_integer_strict(F.col("text")),
        parsing.parse_integer_lenient(F.col("text")),
    )
    assert actual == {**INTEGER_CASES, None: (None, None)}


def test_nan_can_be_parsed_as_null(spark):
    assert evaluate_expressions(
        spark, ["NaN"], parsing.parse_integer_lenient(F.col("text"), nan_value=None)
    )["NaN"] == (None,)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parses_timestamps_as_utc_in_any_session_time_zone(spark, either_mode, zone):
    timestamp_col = parsing.parse_utc_timestamp(F.col("text"))
    with settings(spark, spark_sql_session_timeZone=zone):
        actual = evaluate_expressions(
            spark, TIMESTAMP_CASES, timestamp_col, parsing.to_utc_date(timestamp_col)
        )
    assert actual == {
        text: (ts, ts and ts.date())
        for text, ts in {**TIMESTAMP_CASES, None: None}.items()
    }


def test_period_functions_ignore_dst_transition(spark):
    time_in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    timestamp_col = F.col("at")
    with settings(spark, spark_sql_session_timeZone="America/New_York"):
        df = create_df(spark, [(time_in_dst_gap,)], "at timestamp_ntz")
        actual = collect_sorted_rows(
            df.select(
                epoch_micros(timestamp_col),
                hour_start(timestamp_col),
                week_start(timestamp_col),
            )
        )
    assert actual == [
        (1_710_037_800_000_007, datetime(2024, 3, 10, 2), date(2024, 3, 4))
    ]
