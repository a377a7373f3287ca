"""Small numeric expressions shared by the detectors and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEBIBYTE = 1_048_576

# Compare z-scores at this precision so that floating-point error cannot push a score over the threshold.
Z_DECIMALS = 6

_LONG_RANGE = -(2**63), 2**63 - 1
_HIGH_UNIT = 2**32


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero, or null for a zero divisor."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floored_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity, or null for a zero divisor."""
    is_rounded_up = F.signum(F.try_mod(dividend, divisor)) * F.signum(divisor) < 0
    return truncated_quotient(dividend, divisor) - is_rounded_up.cast("long")


def split_sum(value: Column | str) -> tuple[Column, Column]:
    """Sum the high and low 32 bits as separate aggregates. This is as exact as a wide decimal sum and much faster."""
    return F.sum(F.call_function("div", value, F.lit(_HIGH_UNIT))), F.sum(
        F.try_mod(value, F.lit(_HIGH_UNIT))
    )


def saturate_split_sum(high: Column, low: Column) -> Column:
    """Combine the parts of a ``split_sum``, clamping the total to the ``bigint`` range."""
    min_long, max_long = map(F.lit, _LONG_RANGE)
    exact_sum = high.cast("decimal(20,0)") * _HIGH_UNIT + low
    return F.when(
        high != 0, F.greatest(min_long, F.least(max_long, exact_sum)).cast("long")
    ).otherwise(low)


def saturating_sum(value: Column | str) -> Column:
    """Sum ``value``, clamping to the ``bigint`` range instead of failing the job on overflow."""
    return saturate_split_sum(*split_sum(value))


def to_mebibytes(size_bytes: Column) -> Column:
    """Convert bytes to whole mebibytes, rounding down."""
    return floored_quotient(size_bytes, F.lit(MEBIBYTE))


def stable_stddev(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation, or exactly 0 with fewer than two distinct values.

    Merging partial aggregates can yield a standard deviation of 1e-16 for identical values, which would turn every
    later z-score into an outlier. Comparing min and max prevents this.
    """
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).otherwise(0.0)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of ``value``, or 0 if ``stddev`` is 0, null or NaN."""
    return F.when(
        (stddev != 0) & ~F.isnan(stddev), F.try_divide(value - mean, stddev)
    ).otherwise(0.0)


def is_outlier(z: Column, threshold: float) -> Column:
    """Return whether the absolute z-score exceeds ``threshold``."""
    # Decimal rounding is slow, so short-circuit with a cheap comparison first.
    return (F.abs(z) > threshold - 10**-Z_DECIMALS) & (
        F.round(F.abs(z), Z_DECIMALS) > threshold
    )


def min_max_scaled(value: Column, least: Column, greatest: Column) -> Column:
    """Min-max scale ``value`` and clamp it to [0, 1]. Return 0 if the bounds are equal."""
    least = least.cast("double")
    scaled = or_zero(F.try_divide(value - least, greatest - least))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled))


def unit_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)
