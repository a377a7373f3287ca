"""Evaluate detection rules against analyst-labelled traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.clock import seconds_between, shift_time
from reqwatch.operators.detection import detect_alerts
from reqwatch.operators.spans import range_join
from reqwatch.settings import DEFAULTS, Settings


def detection_coverage(
    labels: DataFrame, logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of labelled intervals with an overlapping alert and the mean detection delay, per scenario.

    Delay runs from the interval's start to the end of the first overlapping alert window. For benign intervals,
    the share is the false positive rate. The detector runs only on requests within one window length of an
    interval, since no others can belong to an overlapping window.
    """
    length = settings.windowing.length
    intervals = labels.filter(F.col("scenario").isNotNull()).withColumns(
        {
            "reach_start": shift_time("started_at", -length, micros=1),
            "reach_end": shift_time("ended_at", length),
        }
    )
    candidate_logs = range_join(
        logs, "event_timestamp", intervals, "reach_start", "reach_end", "semi"
    )
    delays = (
        range_join(
            detect_alerts(candidate_logs, settings),
            "window_start",
            intervals,
            "reach_start",
            "ended_at",
        )
        .groupBy("label_id")
        .agg(F.min(seconds_between("started_at", "window_end")).alias("delay"))
    )
    return (
        intervals.join(delays, "label_id", "left")
        .groupBy("scenario")
        .agg(
            F.count("*").alias("label_count"),
            F.count("delay").alias("detected_count"),
            (F.count("delay") / F.count("*")).alias("detected_share"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )
