"""Tests for statistical, time and IP address column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from reqwatch.functions import clock, numbers
from reqwatch.functions.requests import is_ipv4
from reqwatch.session import session_settings
from reqwatch.sources.literals import single_row_df
from tests.rows import at


def evaluate(spark, column_fn, *arg_lists):
    return list(
        single_row_df(spark)
        .select(*(column_fn(*map(F.lit, args)) for args in arg_lists))
        .first()
    )


def test_z_score_is_zero_for_zero_null_or_nan_stddev(spark):
    cases = [
        (100, 40, 10),
        (40, 40, 10),
        (10, 40, 10),
        (50, 40, 0),
        (50, 40, None),
        (50, 40, math.nan),
    ]
    assert evaluate(spark, numbers.z_score, *cases) == [6.0, 0.0, -3.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "values, expected",
    [([10, 20, 30, 40, 50], 250**0.5), ([7], 0), ([0.1] * 99, 0), ([], 0)],
)
def test_sample_stddev(spark, values, expected):
    df = (
        single_row_df(spark)
        .select(F.explode(F.lit(values).cast("array<double>")).alias("value"))
        .repartition(7)
    )
    assert df.select(numbers.stable_stddev("value")).first()[0] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_outlier_check_ignores_noise_beyond_six_decimals(spark):
    scores = [(3.0,), (3.0000004,), (3.000001,), (-3.000001,)]
    assert evaluate(spark, lambda z: numbers.is_outlier(z, 3.0), *scores) == [
        False,
        False,
        True,
        True,
    ]


def test_min_max_scaling_clamps_and_handles_zero_and_large_ranges(spark):
    cases = [(5, 0, 20), (-1, 0, 20), (21, 0, 20), (3, 3, 3), (0, -(2**62), 2**62)]
    assert evaluate(spark, numbers.min_max_scaled, *cases) == [0.25, 0.0, 1.0, 0.0, 0.5]


def test_integer_division_is_exact_for_large_and_negative_numbers(spark):
    cases = [(7, 2), (-7, 2), (7, -2), (-8, 2), (2**62 + 1, 1), (1, 0)]
    assert evaluate(spark, numbers.truncated_quotient, *cases) == [
        3,
        -3,
        -3,
        -4,
        2**62 + 1,
        None,
    ]
    assert evaluate(spark, numbers.floored_quotient, *cases) == [
        3,
        -4,
        -4,
        -4,
        2**62 + 1,
        None,
    ]


def test_time_labels_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [(at(-1e-6),), (at(0),)]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert evaluate(spark, clock.day_label, *timestamps) == [
            "2025-01-09",
            "2025-01-10",
        ]
        periods = evaluate(spark, lambda ts: clock.period_label(ts, 600), *timestamps)
        assert periods == ["2025-01-09-235000", "2025-01-10-000000"]
        assert evaluate(spark, clock.clock_label, *timestamps) == [
            "23:59:59",
            "00:00:00",
        ]


def test_is_ipv4_accepts_only_strict_dotted_decimal(spark):
    valid_ips = ["0.0.0.0", "240.7.19.255"]
    invalid_ips = [
        "240.0.0.256",
        "240.0.0.01",
        " 240.0.0.1",
        "240.0.0.1\n",
        "240.0.0.1:80",
        "240.0.1",
        "240.0.0.٣",
        "::1",
        "",
    ]
    assert evaluate(spark, is_ipv4, *zip(valid_ips + invalid_ips)) == [True] * len(
        valid_ips
    ) + [False] * len(invalid_ips)
