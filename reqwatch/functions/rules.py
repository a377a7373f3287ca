"""Threshold-based detection rules, expressed as predicates on per-window metrics."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqwatch.settings import RuleLimits

# Attack types and severities as they are stored in alerts.
FLOOD = "DDoS_ATTACK"
BRUTE_FORCE = "BRUTE_FORCE"
ENDPOINT_ABUSE = "ENDPOINT_ABUSE"
ERROR_SPIKE = "HTTP_5XX_SPIKE"
EXFILTRATION = "PAYLOAD_EXFILTRATION"
MODEL_ANOMALY = "ML_ANOMALY"
BASELINE_ANOMALY = "ZSCORE_ANOMALY"
NO_ATTACK = "NONE"
SEVERITIES = CRITICAL, HIGH, MEDIUM, LOW = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Rules are binary, so every window gets one of these two scores.
ALERT_SCORE = 0.95
NORMAL_SCORE = 0.05


def floods(limits: RuleLimits) -> Column:
    return F.col("total_requests") > limits.flood_requests


def guesses_passwords(limits: RuleLimits) -> Column:
    return F.col("failed_logins") > limits.failed_logins


def strains_endpoints(limits: RuleLimits) -> Column:
    is_high_latency = F.col("avg_response_time") > limits.abuse_latency_ms
    return (F.col("total_requests") > limits.abuse_requests) & is_high_latency


def error_rate() -> Column:
    return F.try_divide("error_5xx_count", "total_requests")


def causes_errors(limits: RuleLimits) -> Column:
    return (F.col("total_requests") > limits.error_requests) & (
        error_rate() > limits.error_rate
    )


def moves_too_much(limits: RuleLimits) -> Column:
    return F.col("total_bytes") > limits.payload_bytes


@dataclass(frozen=True)
class Rule:
    flag: str
    attack_type: str
    severity: str
    condition: Callable[[RuleLimits], Column]

    def fires(self, limits: RuleLimits) -> Column:
        """Return whether the rule matches, treating a null result from a missing metric as false."""
        return F.coalesce(self.condition(limits), F.lit(False))


# In order of precedence: the first matching rule determines the attack type.
RULES = (
    Rule("is_ddos", FLOOD, CRITICAL, floods),
    Rule("is_brute_force", BRUTE_FORCE, HIGH, guesses_passwords),
    Rule("is_endpoint_abuse", ENDPOINT_ABUSE, MEDIUM, strains_endpoints),
    Rule("is_error_spike", ERROR_SPIKE, MEDIUM, causes_errors),
    Rule("is_large_payload", EXFILTRATION, HIGH, moves_too_much),
)
RULE_FLAGS = [rule.flag for rule in RULES]


def matches_any_rule(limits: RuleLimits) -> Column:
    return reduce(operator.or_, (rule.fires(limits) for rule in RULES))


def attack_type(limits: RuleLimits) -> Column:
    return F.coalesce(
        *(F.when(rule.condition(limits), rule.attack_type) for rule in RULES),
        F.lit(NO_ATTACK),
    )


def severity(limits: RuleLimits) -> Column:
    return F.coalesce(
        *(F.when(rule.condition(limits), rule.severity) for rule in RULES), F.lit(LOW)
    )


def is_severe() -> Column:
    return F.col("severity").isin(CRITICAL, HIGH)


def is_volume_attack() -> Column:
    """Return whether an alert is for a volumetric attack (DDoS or endpoint abuse)."""
    return F.col("attack_type").isin(FLOOD, ENDPOINT_ABUSE)


def highest_severity(level: Column) -> Column:
    """Aggregate to the highest recognized severity, or null if there is none."""
    levels = F.array(*map(F.lit, SEVERITIES))
    position = F.array_position(levels, level).cast("int")
    return F.get(levels, F.min(F.when(position > 0, position)) - 1)
