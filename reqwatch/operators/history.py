"""Deduplication of stored alerts and reconciliation with alerts recomputed from the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.operators.detection import detect_alerts
from reqwatch.schemas import WINDOW_KEY
from reqwatch.settings import DEFAULTS, Settings


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the row with the most requests per window and client, which is the latest since counts only increase.

    The remaining columns break ties, so the result is independent of duplicates and arrival order.
    """
    tiebreakers = [
        name for name in alerts.columns if name not in (*WINDOW_KEY, "total_requests")
    ]
    latest = alerts.groupBy(*WINDOW_KEY).agg(
        F.max(F.struct("total_requests", *tiebreakers)).alias("version")
    )
    return latest.select(*WINDOW_KEY, "version.*").select(*alerts.columns)


def merge_alerts(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert ``recomputed`` into ``stored``, returning one row per window and client with its ``merge_action``."""
    values = F.struct(*(name for name in stored.columns if name not in WINDOW_KEY))
    old = deduplicate_alerts(stored).select(*WINDOW_KEY, values.alias("old"))
    new = recomputed.select(*WINDOW_KEY, values.alias("new"))
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        old.join(new, WINDOW_KEY, "full")
        .select(
            *WINDOW_KEY,
            F.coalesce("new", "old").alias("winner"),
            action.alias("merge_action"),
        )
        .select(*WINDOW_KEY, "winner.*", "merge_action")
        .select(*stored.columns, "merge_action")
    )


def reconcile_stored_alerts(
    alerts: DataFrame, logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stored and recomputed alerts over the time range covered by the log archive."""
    log_range = logs.select(
        F.struct(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
    )
    in_range = alerts.withColumn("archived", log_range.scalar()).filter(
        (F.col("window_end") > F.col("archived.first"))
        & (F.col("window_start") <= F.col("archived.last"))
    )
    compare_cols = [*WINDOW_KEY, "attack_type", "total_requests"]
    stored = deduplicate_alerts(in_range.select(*compare_cols)).toDF(
        *WINDOW_KEY, "stored_type", "stored_requests"
    )
    recomputed = detect_alerts(logs, settings).select(*compare_cols)
    finding = (
        F.when(F.col("stored_type").isNull(), "MISSED")
        .when(F.col("recomputed_type").isNull(), "UNSUPPORTED")
        .when(F.col("stored_type") != F.col("recomputed_type"), "TYPE_DIFFERS")
        .when(F.col("stored_requests") != F.col("recomputed_requests"), "COUNT_DIFFERS")
        .otherwise("MATCH")
    )
    joined = stored.join(
        recomputed.toDF(*WINDOW_KEY, "recomputed_type", "recomputed_requests"),
        WINDOW_KEY,
        "full",
    )
    return joined.withColumn("finding", finding)
