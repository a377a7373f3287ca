"""Exact upper quantiles and feature drift for the window metrics.

Windows are first aggregated to a count per distinct value. Cumulative counts are then computed in ordered blocks,
so no task processes more than a few thousand values at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.clock import HOUR, floor_time
from reqwatch.operators.baselines import explode_features
from reqwatch.operators.running import (
    RANGE_BLOCK_COLUMNS,
    in_even_blocks,
    with_preceding_aggregates,
)
from reqwatch.operators.windows import features
from reqwatch.sources.scratch import materialize

_QUANTILES = {"p95": Decimal("0.95"), "p99": Decimal("0.99"), "p999": Decimal("0.999")}


def metric_quantiles(windows: DataFrame) -> DataFrame:
    """Compute the exact upper quantiles of each window metric, ignoring nulls."""
    values = windows.select(
        explode_features(value=lambda name: F.col(name).cast("long"))
    ).dropna()
    ranked = _with_cumulative_counts(
        values.groupBy("feature", "value").count(), ["feature"]
    )
    cum_count = F.col("below") + F.col("count")
    return ranked.groupBy("feature", F.col("total").alias("window_count")).agg(
        *(
            F.min(F.when(cum_count >= F.col("total") * q, F.col("value"))).alias(name)
            for name, q in _QUANTILES.items()
        ),
        F.max("value").alias("max_value"),
    )


def feature_drift(training: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per feature between each hour of ``recent`` and all of ``training``.

    An hour's empirical CDF is constant between its observed values, while the training CDF is non-decreasing. The
    maximum difference therefore occurs at or just below one of those values, so only these points are compared.
    """

    def count_values(windows: DataFrame, *group_cols: Column) -> DataFrame:
        values = windows.select("window_start", *features()).select(
            *group_cols, explode_features(value=F.col)
        )
        return values.groupBy(*values.columns).count()

    hourly = materialize(
        count_values(recent, floor_time("window_start", HOUR).alias("hour_start")),
        "recent-values",
    )
    eval_points = hourly.select("feature", "value", F.lit(0).alias("count"))
    baseline = (
        count_values(training)
        .union(eval_points)
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
    )

    def ecdf(side: str, inclusive: int) -> Column:
        return F.try_divide(
            F.col(f"{side}.below") + inclusive * F.col(f"{side}.count"),
            F.col(f"{side}.total"),
        )

    sides = ("training", "recent")
    cdf_diffs = (
        F.abs(ecdf("recent", inclusive) - ecdf("training", inclusive))
        for inclusive in (0, 1)
    )
    return (
        _with_cumulative_counts(hourly, ["hour_start", "feature"])
        .alias("recent")
        .join(
            _with_cumulative_counts(baseline, ["feature"]).alias("training"),
            ["feature", "value"],
        )
        .groupBy("hour_start", "feature")
        .agg(
            *(F.max(f"{side}.total").alias(f"{side}_count") for side in sides),
            *(F.max(f"{side}.mean").alias(f"{side}_mean") for side in sides),
            F.max(F.greatest(*cdf_diffs)).alias("drift"),
        )
    )


def _with_cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the cumulative count of smaller values (``below``) and the group's ``total`` count and ``mean`` value."""
    blocks = in_even_blocks(counts, [*group_cols, "value"])
    mean = F.try_divide(
        F.sum(F.col("value").cast("double") * F.col("count")), F.sum("count")
    )
    totals = blocks.groupBy(*group_cols).agg(
        F.sum("count").alias("total"), mean.alias("mean")
    )
    return with_preceding_aggregates(
        blocks, group_cols, ["value"], RANGE_BLOCK_COLUMNS, sums={"below": "count"}
    ).join(totals, list(group_cols))
