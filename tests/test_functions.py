import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import calendar, features
from ledgerlens.functions.cells import is_blank, split_csv_line
from ledgerlens.functions.values import finite_or_default, strict_cast
from ledgerlens.primitives.small import create_local_df
from ledgerlens.schema import TRANSACTION_SCHEMA
from tests.support import assert_same_rows, evaluate_expression, collect_records


def test_parse_date_accepts_only_valid_year_first_dates(spark):
    cases = {
        "2024-1-5": date(2024, 1, 5),
        " 2024-01-05 10:00:00\n": date(2024, 1, 5),
        "2024-01-05Tnoon": date(2024, 1, 5),
        "2024-02": date(2024, 2, 1),
        "2024": date(2024, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "05/01/2024",
                "+2024-01-05",
                "12024-01-05",
                "2024-01-05x",
                "",
                None,
            ]
        ),
    }
    assert evaluate_expression(
        spark, "string", cases, calendar.parse_date("v")
    ) == list(cases.values())


def test_timestamps_ignore_session_timezone_dst(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 15)
    times = ["02:30:15", "2:30:15", "24:00:00", "02:30:15\n", None]
    timestamps = evaluate_expression(
        spark, "string", times, calendar.parse_timestamp(F.lit("2024-03-10"), "v")
    )
    assert timestamps == [new_york_dst_gap_time, None, None, None, None]
    hours = evaluate_expression(
        spark, "timestamp_ntz", [new_york_dst_gap_time], calendar.truncate_to_hour("v")
    )
    assert hours == [datetime(2024, 3, 10, 2)]


def test_epoch_seconds_rounds_down_before_and_after_1970(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, calendar.epoch_seconds("v")
    ) == [1, -1]


def test_ratio_and_logarithm_are_null_where_undefined(spark):
    ratio = features.amount_balance_ratio(F.lit(10.0), "v")
    assert evaluate_expression(spark, "double", [4.0, 0.0, -1.0, None], ratio) == [
        2.0,
        10.0,
        None,
        None,
    ]
    logarithms = evaluate_expression(
        spark,
        "double",
        [0.0, -1.0, -2.0, math.e - 1, math.nan],
        features.log_amount("v"),
    )
    assert logarithms == pytest.approx([0.0, None, None, 1.0, math.nan], nan_ok=True)


def test_off_peak_and_hour_bands(spark):
    hours = [-1, 0, 5, 6, 22, 23, 24, None]
    assert evaluate_expression(spark, "int", hours, features.is_off_peak("v")) == [
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        0,
    ]
    bands = [None, "night", "night", "day", "day", "late", None, None]
    assert evaluate_expression(spark, "int", hours, features.hour_band("v")) == bands


def test_add_features_does_not_require_label_column(spark):
    sunday_df = create_local_df(
        spark, [{"transaction_date": "2024-01-07"}], TRANSACTION_SCHEMA
    ).drop("is_fraud")
    (row,) = collect_records(features.add_features(sunday_df))
    assert (row["day_of_week"], row["month"], "label" in row) == (1, 1, False)


def test_strict_cast_returns_null_for_invalid_numbers(spark):
    raw_values = [
        "7",
        "+7",
        "7.0",
        " 7",
        "7\n",
        "1e3",
        ".5",
        "1d",
        "inf",
        "NaN",
        "2147483648",
        "NA",
        "",
    ]
    assert (
        evaluate_expression(spark, "string", raw_values, strict_cast("v", "int"))
        == [7, 7] + [None] * 11
    )
    doubles = [
        7.0,
        7.0,
        7.0,
        None,
        None,
        1000.0,
        0.5,
        None,
        None,
        math.nan,
        2147483648.0,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "string", raw_values, strict_cast("v", "double")
    ) == pytest.approx(doubles, nan_ok=True)


def test_finite_or_default_replaces_nan_and_infinity_with_null(spark):
    assert evaluate_expression(
        spark, "double", [1.5, math.nan, math.inf, -math.inf], finite_or_default("v")
    ) == [1.5, None, None, None]


def test_split_csv_line_preserves_spaces_and_quoted_commas(spark):
    long_field = 'a,""' * 50_000
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""hi"", twice",x': ['say "hi", twice', "x"],
        '5" disk,"': ['5" disk', '"'],
        f'"{long_field}",end': [long_field.replace('""', '"'), "end"],
    }
    assert_same_rows(
        zip(evaluate_expression(spark, "string", cases, split_csv_line("v"))),
        zip(cases.values()),
    )


def test_is_blank_matches_only_ascii_whitespace(spark):
    lines = ["", " \t\r", ",", "\N{NO-BREAK SPACE}"]
    assert evaluate_expression(spark, "string", lines, is_blank("v")) == [
        True,
        True,
        False,
        False,
    ]
