"""Tests for column expressions. All malformed inputs are synthetic."""

import math
import random
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tallymill.functions import dates, numbers, text
from tests.support import make_df, collect_sorted


@pytest.fixture
def x(spark):
    """The input column of the expression under test."""
    return F.col("x")


def assert_maps(spark, expression, expected: dict, dtype: str = "string"):
    input_df = make_df(spark, [(value,) for value in expected], x=dtype)
    assert dict(collect_sorted(input_df.select("x", expression.alias("y")))) == expected


def reference_round(value: Fraction, digits: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-digits)


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_ratio_matches_exact_fractions(spark, digits):
    rng = random.Random(digits)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-200, -8, 2, 3, 7, 40, 20_000]))
        for _ in range(500)
    ]
    just_below_midpoint = (49_999_999_999, 10**13)
    too_large_to_scale = (2**63 - 1, 10**6)
    input_df = make_df(
        spark, [*pairs, just_below_midpoint, too_large_to_scale], n="bigint", d="bigint"
    )
    for n, d, result in input_df.select(
        "n", "d", numbers.ratio(F.col("n"), F.col("d"), digits)
    ).collect():
        assert result == reference_round(Fraction(n, d), digits)


def test_ratio_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(numbers.percent(F.lit(2**62), F.lit(1))).collect()


def test_percent_is_null_for_zero_or_null_denominator(spark, x):
    assert_maps(
        spark,
        numbers.percent(F.lit(1), x),
        {0: None, None: None, 800: "0.13", -800: "-0.13"},
        "bigint",
    )


def test_bucket_boundaries_handle_negative_values(spark, x):
    assert_maps(
        spark,
        numbers.ceil_to_multiple(x, 30),
        {-30: -30, -29: 0, 0: 0, 1: 30, 30: 30, 31: 60},
        "int",
    )
    assert_maps(
        spark, numbers.floor_to_multiple(x, 30), {-30: -30, -1: -30, 0: 0, 29: 0}, "int"
    )


def test_sample_stddev_matches_standard_library(spark, x):
    rng = random.Random(3)
    groups = {
        key: [Decimal(rng.randint(0, 10_000)) / 100 for _ in range(key)]
        for key in range(1, 30)
    }
    input_df = make_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        key="int",
        x="decimal(9,2)",
    )
    actual = dict(input_df.groupBy("key").agg(numbers.sample_stddev(x)).collect())
    assert actual.pop(1) is None
    assert actual == {
        key: statistics.stdev(groups[key]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for key in actual
    }


def test_points_use_highest_multiplier_without_stacking(spark, x):
    points = numbers.points(F.lit(1), 10, [(x > 1, 2), (x > 2, 3), (x > 2, 2)])
    assert_maps(spark, points, {None: 10, 1: 10, 2: 20, 3: 30}, "int")


def test_missing_values_are_not_trimmed(spark, x):
    assert_maps(
        spark,
        text.normalize_missing(x, "-"),
        {None: "-", "": "-", "NuLL": "-", " null": " null", " ": " "},
    )


def test_parse_quantity(spark, x):
    valid = {"8.2km": "8.20", " 8.25  KM ": "8.25", "000007": "7.00"}
    invalid = dict.fromkeys(
        [
            "3,5km",
            "1.234",
            "1234567",
            "-1",
            "7.",
            "km",
            "5 kms",
            "5\n",
            "null",
            "",
            None,
        ]
    )
    assert_maps(spark, text.parse_quantity(x, ["km"], decimals=2), valid | invalid)


def test_tokens_keep_duplicates_and_inner_spaces_but_codes_do_not(spark, x):
    assert_maps(
        spark,
        text.split_comma_list(x),
        {" 3 ,, 1 4 , ,3": ["3", "1 4", "3"], "NULL": [], None: [], ",": []},
    )
    assert_maps(
        spark, text.parse_distinct_codes(x), {" 3 ,, 1 4 , ,3": ["3", "14"], None: []}
    )


def test_parse_day_first_dates(spark, x):
    valid = {
        "9/3/20": "2020-03-09",
        "09/03/2020": "2020-03-09",
        "1/1/69": "2069-01-01",
        "1/1/70": "1970-01-01",
    }
    invalid = dict.fromkeys(
        ["29/2/19", "1/13/20", "1/1/020", "1/1/0000", " 1/1/20", "2020-06-15", "", None]
    )
    assert_maps(spark, dates.parse_day_first(x), valid | invalid)


def test_parse_timestamp_requires_valid_value_and_exact_format(spark, x):
    invalid = [
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021-1-1 10:00:00",
        "2021-01-01 10:00:00Z",
    ]
    dst_gap_timestamp = "2021-03-14 02:30:00"
    expected = dict.fromkeys(invalid) | {dst_gap_timestamp: dst_gap_timestamp}
    assert_maps(spark, dates.parse_timestamp(x), expected)


def test_parse_numeric_month(spark, x):
    expected = {"7": "2019-07-01", "07": "2019-07-01"} | dict.fromkeys(
        ["0", "13", "007", " 7", "NULL", "", None]
    )
    assert_maps(spark, dates.parse_month(F.lit("2019"), x), expected)


def test_week_numbers_over_full_calendar_cycle(spark, x):
    days_df = make_df(
        spark, [(date(2000, 1, 1) + timedelta(n),) for n in range(28 * 366)], x="date"
    )
    for day, sunday_week, anchored_week in days_df.select(
        x, dates.week_number(x), dates.week_number(x, "anchored")
    ).collect():
        assert (sunday_week, anchored_week) == (
            int(day.strftime("%U")),
            (day - date(day.year, 1, 1)).days // 7 + 1,
        )


def test_elapsed_minutes_truncate_toward_zero_and_ignore_dst(spark, x):
    start = F.lit("2021-03-14 01:30:00").cast("timestamp_ntz")
    expected = {
        "2021-03-14 03:30:59": 120,
        "2021-03-14 01:28:01": -1,
        "2021-03-14 01:29:30": 0,
    }
    assert_maps(spark, dates.elapsed_minutes(start, x), expected, "timestamp_ntz")
