"""Merge each client's overlapping alert windows into incidents, producing one record per attack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.rules import highest_severity
from reqwatch.operators.spans import merge_spans_by_day, filter_nonempty_windows

INCIDENT_BOUNDS = ["incident_start", "incident_end"]


def incident_aggregates() -> list[Column]:
    """Return the aggregate expressions used to merge partial incidents."""
    return [
        F.sum("window_count").alias("window_count"),
        F.max("peak_requests").alias("peak_requests"),
        highest_severity(F.col("top_severity")).alias("top_severity"),
    ]


def merge_alerts_into_incidents(alerts: DataFrame) -> DataFrame:
    """Merge each client's overlapping or adjacent alert windows across dates and attack types.

    Duplicates and multiple versions of the same window are counted once.
    """
    windows = (
        filter_nonempty_windows(alerts)
        .groupBy("client_ip", F.col("window_start").alias("incident_start"))
        .agg(
            F.max("window_end").alias("incident_end"),
            F.lit(1).alias("window_count"),
            F.max("total_requests").alias("peak_requests"),
            highest_severity(F.col("severity")).alias("top_severity"),
            F.collect_set("attack_type").alias("types"),
        )
    )
    types_agg = F.array_distinct(F.flatten(F.collect_set(F.sort_array("types")))).alias(
        "types"
    )
    return merge_spans_by_day(
        windows, ["client_ip"], *INCIDENT_BOUNDS, [*incident_aggregates(), types_agg]
    ).select(
        "client_ip",
        *INCIDENT_BOUNDS,
        "window_count",
        "peak_requests",
        F.array_join(F.sort_array("types"), ",").alias("attack_types"),
        "top_severity",
    )
