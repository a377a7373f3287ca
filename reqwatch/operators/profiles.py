"""What-if evaluation of the detection rules against multiple threshold profiles at once."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, astuple, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions import rules
from reqwatch.settings import InvalidSettings, RuleLimits, parse_rule_limits
from reqwatch.sources.literals import empty_df, single_row_df

log = logging.getLogger(__name__)

# Profiles are inlined as literals in the query plan. Any beyond this limit are evaluated in additional passes.
PROFILES_PER_PASS = 128

_COUNTS = schemas.struct_of(
    profile_name=schemas.STRING,
    attack_type=schemas.STRING,
    alert_count=schemas.LONG,
    client_count=schemas.LONG,
)


def read_profiles(profiles: DataFrame) -> tuple[dict[str, RuleLimits], dict[str, str]]:
    """Return the limits of each valid profile and the error for each rejected one. Errors are also logged."""
    accepted, rejected = {}, {}
    for name, config_json in profiles.select(
        "profile_name", "config_json"
    ).toLocalIterator():
        try:
            accepted[name] = parse_rule_limits(config_json)
        except InvalidSettings as exc:
            log.warning("threshold profile %r is rejected: %s", name, exc)
            rejected[name] = str(exc)
    return accepted, rejected


def count_alerts_per_profile(
    windows: DataFrame, profiles: Mapping[str, RuleLimits]
) -> DataFrame:
    """Count alerts and alerted clients per profile and attack type, including zero counts."""
    sorted_profiles = sorted(profiles.items())
    counts = empty_df(windows.sparkSession, _COUNTS)
    for start in range(0, len(sorted_profiles), PROFILES_PER_PASS):
        counts = counts.union(
            _count_in_one_pass(
                windows, dict(sorted_profiles[start : start + PROFILES_PER_PASS])
            )
        )
    return counts


def _count_in_one_pass(
    windows: DataFrame, profiles: Mapping[str, RuleLimits]
) -> DataFrame:
    """Count alerts for a batch of profiles, pre-filtering windows by the minimum limits across the batch."""
    min_limits = RuleLimits(*map(min, zip(*map(astuple, profiles.values()))))
    profile_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("profile_name"),
                *(
                    F.lit(float(value)).alias(f"limit_{key}")
                    for key, value in asdict(limits).items()
                ),
            )
            for name, limits in profiles.items()
        )
    )
    profile_limits = RuleLimits(
        *(F.col(f"limit_{field.name}") for field in fields(RuleLimits))
    )
    client_counts = (
        windows.filter(rules.matches_any_rule(min_limits))
        .select("client_ip", *schemas.FEATURES, F.inline(profile_structs))
        .filter(rules.matches_any_rule(profile_limits))
        .groupBy(
            "profile_name",
            rules.attack_type(profile_limits).alias("attack_type"),
            "client_ip",
        )
        .count()
    )
    zero_counts = (
        single_row_df(windows.sparkSession)
        .select(
            F.explode(F.lit(list(profiles))).alias("profile_name"),
            F.lit(0).alias("count"),
        )
        .withColumn(
            "attack_type", F.explode(F.lit([rule.attack_type for rule in rules.RULES]))
        )
    )
    return (
        client_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("profile_name", "attack_type")
        .agg(
            F.sum("count").alias("alert_count"),
            F.count("client_ip").alias("client_count"),
        )
    )
