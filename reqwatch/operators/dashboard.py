"""Metrics and feeds for the monitoring dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions import rules
from reqwatch.functions.clock import MINUTE, clock_label, time_bucket, time_bucket_start
from reqwatch.functions.numbers import floored_quotient, to_mebibytes, or_zero

# Default number of rows in each feed.
RATE_POINTS = 12
RECENT_LOGS = 30
RECENT_ALERTS = 15

LOG_FEED_COLUMNS = [
    "event_timestamp",
    "client_ip",
    "endpoint",
    "status_code",
    "response_time_ms",
]


def severity_counters() -> list[Column]:
    """Return one alert count aggregate per severity level, aliased as ``<level>_alerts``."""
    return [
        F.count_if(F.col("severity") == level).alias(counter_name(level))
        for level in rules.SEVERITIES
    ]


def counter_name(level: str) -> str:
    return f"{level.lower()}_alerts"


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Return one row per severity level with its alert count, including levels with no alerts."""
    severity_cols = [
        F.col(counter_name(level)).alias(level) for level in rules.SEVERITIES
    ]
    return alerts.agg(*severity_counters()).unpivot(
        [], severity_cols, "severity", "alert_count"
    )


def traffic_totals(logs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a single row with the request count, total alert count and alert count per severity."""
    alert_counts = alerts.agg(
        F.count("*").alias("alerts_triggered"), *severity_counters()
    )
    return alert_counts.select(
        logs.select(F.count("*")).scalar().alias("events_streamed"), "*"
    )


def filter_recent_rows(
    df: DataFrame, subset: DataFrame, time_col: str, count: int = 1, seconds: int = 0
) -> DataFrame:
    """Filter ``df`` to a superset of its latest ``count`` rows plus a lookback of ``seconds``.

    ``subset`` can be any subset of ``df``, typically the latest date partition. From any timestamp onward, ``df`` has
    at least as many rows as ``subset``, so the subset gives a safe lower bound that lets the scan skip older files.
    """
    latest_times = (
        subset.orderBy(F.desc(time_col))
        .limit(count)
        .select(F.unix_seconds(time_col))
        .collect()
    )
    if len(latest_times) < count:
        return df
    return df.filter(
        F.col(time_col) >= F.timestamp_seconds(F.lit(latest_times[-1][0] - seconds))
    )


def request_rate_series(logs: DataFrame, num_points: int = RATE_POINTS) -> DataFrame:
    """Count requests per minute for the ``num_points`` minutes up to the latest request, filling gaps with zero."""
    return rate_series(
        logs.select("event_timestamp", F.lit(1).alias("request_count")), num_points
    )


def rate_series(counts: DataFrame, num_points: int = RATE_POINTS) -> DataFrame:
    """Compute ``request_rate_series`` from pre-aggregated ``event_timestamp`` and ``request_count`` rows."""
    latest_minutes = (
        counts.groupBy(time_bucket("event_timestamp", MINUTE).alias("minute"))
        .agg(F.sum("request_count").alias("count"))
        .orderBy(F.desc("minute"))
        .limit(num_points)
        .agg(
            F.max("minute").alias("newest"),
            F.map_from_entries(F.collect_list(F.struct("minute", "count"))).alias(
                "counts"
            ),
        )
    )
    minute = F.col("minute")
    return (
        latest_minutes.withColumn(
            "minute",
            F.explode(F.sequence(F.col("newest") - (num_points - 1), "newest")),
        )
        .withColumn("minute_start", time_bucket_start(minute, MINUTE))
        .select(
            "minute_start",
            clock_label("minute_start").alias("clock_label"),
            or_zero(F.try_element_at("counts", minute)).alias("request_count"),
        )
    )


def recent_logs(logs: DataFrame, count: int = RECENT_LOGS) -> DataFrame:
    return rank_latest_entries(logs.select(*LOG_FEED_COLUMNS), count)


def recent_alerts(alerts: DataFrame, count: int = RECENT_ALERTS) -> DataFrame:
    """Return the latest alerts, with the key metric for each attack type as ``headline_value``."""
    metrics = {
        rules.FLOOD: F.col("total_requests"),
        rules.BRUTE_FORCE: F.col("failed_logins"),
        rules.ENDPOINT_ABUSE: F.col("avg_response_time"),
        rules.ERROR_SPIKE: floored_quotient(
            100 * F.col("error_5xx_count"), F.col("total_requests")
        ),
        rules.EXFILTRATION: to_mebibytes(F.col("total_bytes")),
    }
    headline = F.coalesce(
        *(
            F.when(F.col("attack_type") == attack, metric)
            for attack, metric in metrics.items()
        )
    )
    entries = alerts.select(
        "window_start",
        "client_ip",
        "attack_type",
        "severity",
        headline.alias("headline_value"),
    )
    return rank_latest_entries(entries, count)


def rank_latest_entries(entries: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` entries by the first column, with a ``feed_rank``. Other columns break ties."""
    time_col, *tiebreakers = entries.columns
    sort_order = [F.desc(time_col), *tiebreakers]
    latest = entries.orderBy(*sort_order).limit(count)
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("feed_rank"), "*"
    )
