"""Threat hunting over archived request logs for activity that the per-client, per-minute rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch.jobs.models import store_client_summaries
from reqwatch.operators import hunting, sequences, sketches
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import create_scratch_dir


def sensitive_endpoint_abuse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the endpoint abuse rule per client and sensitive route."""
    data = DataFolder(spark, data_dir)
    return hunting.detect_sensitive_route_abuse(data.logs(), data.routes(), settings)


def subnet_attacks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect subnets whose IPs exceed the rule thresholds in aggregate but not individually."""
    return hunting.subnet_attacks(DataFolder(spark, data_dir).logs(), settings)


def slow_brute_force(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect brute-force attacks that stay under the per-minute threshold."""
    return hunting.slow_brute_force(DataFolder(spark, data_dir).logs(), settings.rules)


def slow_exfiltration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect clients that exceed the payload threshold over a day but not in any single window."""
    return hunting.detect_slow_exfiltration(
        DataFolder(spark, data_dir).logs(), settings
    )


def login_breakthroughs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect successful brute-force attacks: consecutive failed logins followed by a success."""
    return hunting.login_breakthroughs(
        DataFolder(spark, data_dir).logs(), settings.rules
    )


def endpoint_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients that probe many paths the gateway does not serve."""
    data = DataFolder(spark, data_dir)
    return hunting.detect_path_scanners(data.logs(), data.routes())


def endpoint_error_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the 5xx spike rule per endpoint to distinguish an outage from a single misbehaving client."""
    return hunting.detect_endpoint_error_spikes(
        DataFolder(spark, data_dir).logs(), settings
    )


def endpoint_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surprisal of route transitions per client and day to find unusual request sequences."""
    data = DataFolder(spark, data_dir)
    return sequences.compute_sequence_surprisal(data.logs(), data.routes())


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct clients per route from stored sketches, to reveal client spikes."""
    data = DataFolder(spark, data_dir)
    summaries_df = store_client_summaries(
        data.logs(), data.routes(), create_scratch_dir(spark, "client-summaries")
    )
    return sketches.estimate_distinct_clients(summaries_df)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per route and day, to show the impact of attacks and outages."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_latency_percentiles(data.logs(), data.routes())
