"""Rule-based classification of client windows and individual requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions import rules
from reqwatch.functions.numbers import to_mebibytes
from reqwatch.operators.windows import window_metrics
from reqwatch.settings import DEFAULTS, RuleLimits, Settings


def with_flags(windows: DataFrame, limits: RuleLimits = DEFAULTS.rules) -> DataFrame:
    """Add a non-null boolean column for each rule, evaluated independently of the others."""
    return windows.withColumns({rule.flag: rule.fires(limits) for rule in rules.RULES})


def classify(windows: DataFrame, limits: RuleLimits = DEFAULTS.rules) -> DataFrame:
    """Add ``attack_type``, ``severity`` and ``anomaly_score`` based on the first matching rule."""
    score = F.when(rules.matches_any_rule(limits), rules.ALERT_SCORE).otherwise(
        rules.NORMAL_SCORE
    )
    return windows.withColumns(
        {
            "attack_type": rules.attack_type(limits),
            "severity": rules.severity(limits),
            "anomaly_score": score,
        }
    )


def filter_alert_windows(
    windows: DataFrame, limits: RuleLimits = DEFAULTS.rules
) -> DataFrame:
    """Return the windows that match any rule, projected to ``schemas.ALERT``."""
    return classify(windows.filter(rules.matches_any_rule(limits)), limits).select(
        *schemas.ALERT.names
    )


def filter_normal_windows(
    windows: DataFrame, limits: RuleLimits = DEFAULTS.rules
) -> DataFrame:
    return windows.filter(~rules.matches_any_rule(limits))


def detect_alerts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Generate alerts from a batch or streaming DataFrame of requests."""
    return filter_alert_windows(
        window_metrics(events, settings.windowing), settings.rules
    )


def filter_large_transfers(
    events: DataFrame, limits: RuleLimits = DEFAULTS.rules
) -> DataFrame:
    """Return requests that individually exceed the payload limit."""
    return events.filter(F.col("bytes_sent") > limits.payload_bytes).select(
        "request_id",
        "client_ip",
        "endpoint",
        "event_timestamp",
        "bytes_sent",
        to_mebibytes(F.col("bytes_sent")).alias("megabytes"),
        F.lit(rules.EXFILTRATION).alias("attack_type"),
        F.lit(rules.HIGH).alias("severity"),
    )


def count_flag_combinations(
    windows: DataFrame, limits: RuleLimits = DEFAULTS.rules
) -> DataFrame:
    """Count windows and clients per flag combination, including flags masked by first-match classification."""
    group_cols = [*rules.RULE_FLAGS, "attack_type"]
    per_client = (
        classify(with_flags(windows, limits), limits)
        .groupBy(*group_cols, "client_ip")
        .count()
    )
    return per_client.groupBy(*group_cols).agg(
        F.sum("count").alias("window_count"), F.count("*").alias("client_count")
    )
