"""Investigation reports on incidents, supporting evidence and the clients involved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch.operators import clients, evidence, incidents
from reqwatch.sources.inputs import DataFolder


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each client's overlapping alert windows into one record per incident."""
    return incidents.merge_alerts_into_incidents(DataFolder(spark, data_dir).alerts())


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics per incident, counting each archived request once."""
    data = DataFolder(spark, data_dir)
    return evidence.incident_evidence(data.alerts(), data.logs())


def targeted_endpoints_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints that clients requested during their DDoS or endpoint abuse alert windows."""
    data = DataFolder(spark, data_dir)
    return evidence.endpoints_under_attack(data.alerts(), data.logs())


def geo_threat_matrix_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attackers per country and attack type, using only requests within their alert windows."""
    data = DataFolder(spark, data_dir)
    return evidence.attack_origins(data.alerts(), data.logs())


def attack_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify attack tools by the share of each user agent's requests that fall within alert windows."""
    data = DataFolder(spark, data_dir)
    return evidence.attack_tools(data.alerts(), data.logs())


def client_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each client IP from its traffic and alert history."""
    data = DataFolder(spark, data_dir)
    return clients.build_client_profiles(data.logs(), data.alerts())


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with alerts on multiple days, with their alert day count and longest daily streak."""
    return clients.find_repeat_offenders(DataFolder(spark, data_dir).alerts())


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs into campaigns by shared rare user agents, revealing related clients that have no alerts."""
    data = DataFolder(spark, data_dir)
    return clients.detect_campaigns(data.logs(), data.alerts())
