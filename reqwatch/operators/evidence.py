"""Attacker activity during active alerts, derived from the request archive.

Alerts are first merged into disjoint spans and materialized. This gives the planner accurate size statistics,
so it can broadcast the spans when they are small enough and avoid shuffling the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reqwatch.functions import rules
from reqwatch.functions.clock import MINUTE, time_bucket
from reqwatch.functions.numbers import or_zero, saturate_split_sum
from reqwatch.operators.incidents import INCIDENT_BOUNDS
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.operators.spans import get_alerted_spans, split_at_boundaries, range_join
from reqwatch.operators.windows import request_sums
from reqwatch.sources.scratch import materialize


def endpoints_under_attack(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate, per endpoint, the requests that clients made during their flood or abuse alerts."""
    volume_alerts = alerts.filter(rules.is_volume_attack())
    spans = split_at_boundaries(
        volume_alerts, "window_start", "window_end", hits=F.col("total_requests")
    )
    per_client = (
        range_join(
            logs,
            "event_timestamp",
            materialize(spans, "alert-spans"),
            "span_start",
            "span_end",
        )
        .groupBy("endpoint", "client_ip")
        .agg(
            F.sum("depth").alias("pairs"),
            F.sum("hits").alias("hits"),
            F.count("*").alias("requests"),
        )
    )
    return per_client.groupBy("endpoint").agg(
        F.sum("pairs").alias("pair_count"),
        F.sum("hits").alias("total_hits"),
        F.sum("requests").alias("attack_requests"),
        F.count("*").alias("unique_attackers"),
    )


def attack_origins(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Count attackers and requests per country and attack type. A request counts once per active attack type."""
    spans = materialize(get_alerted_spans(alerts, "attack_type"), "alert-spans")
    per_client = (
        range_join(logs, "event_timestamp", spans, "window_start", "window_end")
        .groupBy("country", "attack_type", "client_ip")
        .count()
    )
    return per_client.groupBy("country", "attack_type").agg(
        F.count("*").alias("unique_attackers"), F.sum("count").alias("attack_requests")
    )


def attack_tools(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the user agents seen during alerts, with the fraction of their requests made during an alert."""
    spans = materialize(get_alerted_spans(alerts), "alert-spans")
    logs_with_spans = range_join(
        logs, "event_timestamp", spans, "window_start", "window_end", "left"
    )
    attacker = F.when(F.col("window_start").isNotNull(), F.col("client_ip")).alias(
        "attacker"
    )
    return (
        logs_with_spans.groupBy("user_agent", attacker)
        .count()
        .groupBy("user_agent")
        .agg(
            F.sum("count").alias("request_count"),
            F.sum(F.when(F.col("attacker").isNotNull(), F.col("count"))).alias(
                "attack_requests"
            ),
            F.count("attacker").alias("attack_clients"),
        )
        .filter(F.col("attack_clients") > 0)
        .withColumn("attack_share", F.col("attack_requests") / F.col("request_count"))
    )


def incident_evidence(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute totals per incident, counting each request once. Totals are zero if no requests are archived."""
    key_cols = ["client_ip", *INCIDENT_BOUNDS]
    incidents = materialize(get_alerted_spans(alerts).toDF(*key_cols), "alert-spans")
    per_endpoint = (
        range_join(logs, "event_timestamp", incidents, *INCIDENT_BOUNDS)
        .groupBy(*key_cols, "endpoint")
        .agg(*request_sums())
    )
    top_endpoint = F.min(F.struct(-F.col("total_requests"), "endpoint"))["endpoint"]
    totals = per_endpoint.groupBy(*key_cols).agg(
        F.sum("total_requests").alias("request_count"),
        F.sum("failed_logins").alias("failed_logins"),
        F.sum("error_5xx_count").alias("error_5xx_count"),
        saturate_split_sum(F.sum("bytes_high"), F.sum("bytes_low")).alias(
            "total_bytes"
        ),
        F.count("*").alias("endpoint_count"),
        top_endpoint.alias("top_endpoint"),
    )
    count_cols = [
        "request_count",
        "failed_logins",
        "error_5xx_count",
        "total_bytes",
        "endpoint_count",
    ]
    return incidents.join(totals, key_cols, "left").withColumns(
        {name: or_zero(name) for name in count_cols}
    )


def summarize_alert_ends(alerts: DataFrame) -> DataFrame:
    """Collect the alert ends per client and ``minute`` into ``endings``, plus the latest one before that minute.

    The array is small and sorted by end time descending, then attack type ascending. Each row is valid until the
    ``minute`` of the client's next row, stored in ``until``.
    """
    alert_end = F.struct(
        (-F.unix_micros("window_end")).alias("age"),
        F.col("attack_type").alias("last_attack_type"),
        F.col("window_end").alias("last_alert_end"),
    )
    per_minute = alerts.groupBy(
        "client_ip", time_bucket("window_end", MINUTE).alias("minute")
    ).agg(F.sort_array(F.collect_set(alert_end)).alias("endings"))
    return per_minute.withColumns(
        {
            "endings": F.array_append(
                "endings", F.lag(F.get("endings", 0)).over(_client_minute_window())
            ),
            "until": F.lead("minute", default=2**63 - 1).over(_client_minute_window()),
        }
    )


def with_last_alert(events: DataFrame, alert_ends: DataFrame) -> DataFrame:
    """Join each event to its client's most recently ended alert, dropping events that have none.

    ``alert_ends`` is the output of ``summarize_alert_ends``. The as-of join is resolved per client and minute,
    then equi-joined to the events, which avoids sorting flood traffic or a join explosion. Rows superseded
    before the earliest event are skipped in the scan, leaving one row per client for live traffic.
    """
    join_keys = ["client_ip", "minute"]
    bucketed_events = events.withColumn(
        "minute", time_bucket("event_timestamp", MINUTE)
    )
    active_minutes = bucketed_events.select(*join_keys).distinct()
    client_ranges = active_minutes.groupBy(F.col("client_ip").alias("visitor")).agg(
        F.min("minute").alias("first_visit"), F.max("minute").alias("last_visit")
    )
    (min_minute,) = bucketed_events.select(F.min("minute")).first()
    overlaps = F.expr(
        "client_ip = visitor AND minute <= last_visit AND until > first_visit"
    )
    valid_ends = alert_ends.filter(F.col("until") > min_minute).join(
        broadcast_if_small(client_ranges), overlaps, "semi"
    )
    candidates = (
        active_minutes.unionByName(valid_ends.drop("until"), allowMissingColumns=True)
        .withColumn(
            "candidates",
            F.last("endings", ignorenulls=True).over(_client_minute_window()),
        )
        .filter(F.col("endings").isNull() & F.col("candidates").isNotNull())
    )
    latest_end = F.get(
        F.filter(
            "candidates", lambda end: end["last_alert_end"] <= F.col("event_timestamp")
        ),
        0,
    )
    joined = bucketed_events.join(candidates, join_keys).select(
        *events.columns, F.inline(F.array(latest_end))
    )
    return joined.filter(F.col("age").isNotNull()).select(
        *events.columns, "last_alert_end", "last_attack_type"
    )


def _client_minute_window() -> WindowSpec:
    return Window.partitionBy("client_ip").orderBy("minute")
