"""Standard forensic and executive reports on the alert history.

Stored rows are not deduplicated, so all versions and duplicates count, and windows overlap. Volumes are suitable
for ranking attackers but count a request up to six times; see ``evidence`` for metrics that count it once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.functions import rules
from reqwatch.functions.clock import utc_hour
from reqwatch.operators.lookups import join_attacker_requests
from reqwatch.settings import DEFAULTS


def attackers_by_volume(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts per client IP and attack type, sorted by request volume descending."""
    return (
        alerts.groupBy("client_ip", "attack_type")
        .agg(
            F.count("*").alias("attack_instances"),
            F.sum("total_requests").alias("total_volume"),
        )
        .orderBy(F.desc("total_volume"), "client_ip", "attack_type")
    )


def top_attackers(alerts: DataFrame, count: int = 5) -> DataFrame:
    return attackers_by_volume(alerts).limit(count)


def brute_force_detail(
    alerts: DataFrame, more_than: float | None = DEFAULTS.rules.failed_logins
) -> DataFrame:
    """Return brute-force alerts whose failed logins exceed ``more_than`` (all of them if None), newest first."""
    brute_force = alerts.filter(F.col("attack_type") == rules.BRUTE_FORCE)
    if more_than is not None:
        brute_force = brute_force.filter(F.col("failed_logins") > more_than)
    details = brute_force.select(
        "window_start", "window_end", "client_ip", "failed_logins", "anomaly_score"
    )
    return details.orderBy(F.desc("window_start"), "client_ip")


def count_alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """Count alerts per UTC hour of day and attack type across all dates."""
    return (
        alerts.groupBy(utc_hour("window_start").alias("attack_hour"), "attack_type")
        .agg(F.count("*").alias("incident_count"))
        .orderBy("attack_hour", "attack_type")
    )


def targeted_endpoints(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Rank endpoints over all pairs of a flood or abuse alert and a request from the same client IP.

    To avoid a many-to-many join, alerts are pre-aggregated to one row per IP and the counts are multiplied.
    """
    attackers = (
        alerts.filter(rules.is_volume_attack())
        .groupBy("client_ip")
        .agg(F.count("*").alias("alerts"), F.sum("total_requests").alias("volume"))
    )
    return (
        join_attacker_requests(attackers, logs, "endpoint")
        .groupBy("endpoint")
        .agg(
            F.sum(F.col("calls") * F.col("alerts")).alias("attacking_ips"),
            F.sum(F.col("calls") * F.col("volume")).alias("total_hits"),
        )
        .orderBy(F.desc("total_hits"), "endpoint")
    )


def summarize_daily_severity(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy("dt", "severity")
        .agg(
            F.count("*").alias("total_alerts"),
            F.sum("total_requests").alias("impacted_requests"),
        )
        .orderBy(F.desc("dt"), F.desc("total_alerts"), "severity")
    )


def get_attacker_origins(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per attacker, attack type and source country, including requests made outside alerts."""
    attackers = alerts.select("client_ip", "attack_type").distinct()
    return join_attacker_requests(attackers, logs, "country").drop("calls").distinct()


def geo_threat_matrix(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Count distinct attackers per country and attack type, sorted by count descending."""
    return (
        get_attacker_origins(alerts, logs)
        .groupBy("country", "attack_type")
        .agg(F.count("*").alias("unique_attackers"))
        .orderBy(F.desc("unique_attackers"), "country", "attack_type")
    )


def get_critical_alerts(alerts: DataFrame, day: date | None = None) -> DataFrame:
    """Return critical alerts, restricted to one date partition if ``day`` is given."""
    critical = alerts.filter(F.col("severity") == rules.CRITICAL)
    return critical.filter(F.col("dt") == day.isoformat()) if day else critical


def summarize_attackers(alerts: DataFrame) -> DataFrame:
    """Return alert count, volume and first-seen time per IP, attack type and severity, highest volume first."""
    return _aggregate_attacker_totals(alerts).orderBy(
        F.desc("total_volume"), "client_ip", "attack_type", "severity"
    )


def build_attacker_views(alerts: DataFrame) -> DataFrame:
    """Return each ``summarize_attackers`` row once for every console view it matches."""
    view_filters = {
        "severe": rules.is_severe(),
        "ddos": F.col("attack_type").contains("DDoS"),
        "brute": F.col("attack_type").contains("BRUTE"),
    }
    matching_views = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in view_filters.items()))
    )
    return _aggregate_attacker_totals(alerts).select(
        F.explode(matching_views).alias("view_name"), "*"
    )


def _aggregate_attacker_totals(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("client_ip", "attack_type", "severity").agg(
        F.count("*").alias("alert_count"),
        F.sum("total_requests").alias("total_volume"),
        F.min("window_start").alias("first_seen"),
    )
