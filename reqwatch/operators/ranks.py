"""Exact order statistics without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BINS = 4096


def value_at_rank(
    counts: DataFrame,
    value_col: str,
    weight_col: str,
    rank: int,
    low: float,
    high: float,
) -> float:
    """Return the ``rank``-th smallest value (1-based) of ``value_col``, counting each row ``weight_col`` times.

    All values must lie in ``[low, high]``. Each pass bins that range and narrows it to the bin containing the
    rank, so only a histogram is collected to the driver and a few passes suffice.
    """
    while low < high:
        histogram = (
            counts.filter(F.col(value_col).between(low, high))
            .groupBy(F.floor((F.col(value_col) - low) / (high - low) * _NUM_BINS))
            .agg(F.sum(weight_col), F.min(value_col), F.max(value_col))
            .collect()
        )
        for _, bin_weight, low, high in sorted(histogram):
            if rank <= bin_weight:
                break
            rank -= bin_weight
        else:
            raise ValueError("the rank exceeds the number of values")
    return low
