"""Standard reports and dashboard metrics over stored alerts and request logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reqwatch.functions.clock import MINUTE
from reqwatch.operators import dashboard, forensics, sketches
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.warehouse import ALERT_TABLE, LOG_TABLE


def top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (client IP, attack type) pairs by alerted request volume."""
    return forensics.top_attackers(DataFolder(spark, data_dir).alerts())


def attacker_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (client IP, attack type) pairs by alerted request volume."""
    return forensics.attackers_by_volume(DataFolder(spark, data_dir).alerts())


def brute_force_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all brute-force alerts, newest first, including those raised under an earlier, lower threshold."""
    return forensics.brute_force_detail(
        DataFolder(spark, data_dir).alerts(), more_than=None
    )


def brute_force_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brute-force alerts with more than 10 failed logins, newest first."""
    return forensics.brute_force_detail(DataFolder(spark, data_dir).alerts())


def hourly_attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by hour of day and attack type."""
    return forensics.count_alerts_by_hour(DataFolder(spark, data_dir).alerts())


def targeted_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the endpoints requested at any time by clients with DDoS or endpoint abuse alerts."""
    data = DataFolder(spark, data_dir)
    return forensics.targeted_endpoints(data.alerts(), data.logs())


def daily_severity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and impacted requests per day and severity."""
    return forensics.summarize_daily_severity(DataFolder(spark, data_dir).alerts())


def geo_threat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct attacker IPs per origin country and attack type."""
    data = DataFolder(spark, data_dir)
    return forensics.geo_threat_matrix(data.alerts(), data.logs())


def approx_geo_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attacker IPs per origin country and attack type using sketches."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_geo_attackers(data.alerts(), data.logs())


def critical_alerts_today(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return critical alerts for ``day``, which defaults to the latest stored date."""
    data = DataFolder(spark, data_dir)
    return forensics.get_critical_alerts(
        data.alerts() if day else data.last_date(ALERT_TABLE), day
    )


def attacker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert count, request volume and first-seen time per attacker, attack type and severity."""
    return forensics.summarize_attackers(DataFolder(spark, data_dir).alerts())


def console_attacker_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the console's three attacker views: severe, DDoS and brute force."""
    return forensics.build_attacker_views(DataFolder(spark, data_dir).alerts())


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts for each of the four severity levels."""
    return dashboard.severity_counts(DataFolder(spark, data_dir).alerts())


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard counters over all stored data: requests, alerts and alerts per severity."""
    data = DataFolder(spark, data_dir)
    return dashboard.traffic_totals(data.logs(), data.alerts())


def request_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 12 per-minute request counts for the request-rate chart."""
    data = DataFolder(spark, data_dir)
    lookback_seconds = dashboard.RATE_POINTS * MINUTE
    logs_df = dashboard.filter_recent_rows(
        data.logs(),
        data.last_date(LOG_TABLE),
        "event_timestamp",
        seconds=lookback_seconds,
    )
    return dashboard.request_rate_series(logs_df)


def recent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent requests."""
    data = DataFolder(spark, data_dir)
    logs_df = dashboard.filter_recent_rows(
        data.logs(), data.last_date(LOG_TABLE), "event_timestamp", dashboard.RECENT_LOGS
    )
    return dashboard.recent_logs(logs_df)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent alerts, each with the key metric for its attack type."""
    data = DataFolder(spark, data_dir)
    limit = dashboard.RECENT_ALERTS
    alerts_df = dashboard.filter_recent_rows(
        data.alerts(), data.last_date(ALERT_TABLE), "window_start", limit
    )
    return dashboard.recent_alerts(alerts_df)
