"""Boundary tests for detection rule thresholds."""

import pytest

from reqwatch import schemas
from reqwatch.functions.rules import RULE_FLAGS
from reqwatch.operators import profiles
from reqwatch.operators.detection import (
    classify,
    detect_alerts,
    filter_large_transfers,
    with_flags,
)
from reqwatch.operators.windows import window_metrics
from reqwatch.settings import RuleLimits, Settings
from tests.rows import burst, make_df, records, request, collect_sorted_tuples

MAX_PAYLOAD_BYTES = 10_485_760

# (requests, failed logins, server errors, mean latency, bytes) -> expected (flags, attack type, severity)
RULE_CASES = {
    (100, 0, 0, 50, 0): ([], "NONE", "LOW"),
    (101, 0, 0, 50, 0): (["is_ddos"], "DDoS_ATTACK", "CRITICAL"),
    (20, 10, 0, 50, 0): ([], "NONE", "LOW"),
    (20, 11, 0, 50, 0): (["is_brute_force"], "BRUTE_FORCE", "HIGH"),
    (50, 0, 0, 5000, 0): ([], "NONE", "LOW"),
    (51, 0, 0, 1000, 0): ([], "NONE", "LOW"),
    (51, 0, 0, 1001, 0): (["is_endpoint_abuse"], "ENDPOINT_ABUSE", "MEDIUM"),
    (10, 0, 10, 50, 0): ([], "NONE", "LOW"),
    (15, 0, 3, 50, 0): ([], "NONE", "LOW"),
    (15, 0, 4, 50, 0): (["is_error_spike"], "HTTP_5XX_SPIKE", "MEDIUM"),
    (1, 0, 0, 50, MAX_PAYLOAD_BYTES): ([], "NONE", "LOW"),
    (1, 0, 0, 50, MAX_PAYLOAD_BYTES + 1): (
        ["is_large_payload"],
        "PAYLOAD_EXFILTRATION",
        "HIGH",
    ),
    (60, 0, 0, None, None): ([], "NONE", "LOW"),
    (0, 0, 5, 50, 0): ([], "NONE", "LOW"),
    (None, None, None, None, None): ([], "NONE", "LOW"),
    (101, 11, 50, 1001, MAX_PAYLOAD_BYTES + 1): (RULE_FLAGS, "DDoS_ATTACK", "CRITICAL"),
    (100, 11, 50, 1001, MAX_PAYLOAD_BYTES + 1): (RULE_FLAGS[1:], "BRUTE_FORCE", "HIGH"),
    (100, 10, 50, 1001, MAX_PAYLOAD_BYTES + 1): (
        RULE_FLAGS[2:],
        "ENDPOINT_ABUSE",
        "MEDIUM",
    ),
    (100, 10, 50, 1000, MAX_PAYLOAD_BYTES + 1): (
        RULE_FLAGS[3:],
        "HTTP_5XX_SPIKE",
        "MEDIUM",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    windows = make_df(
        spark,
        (dict(zip(schemas.FEATURES, metrics)) for metrics in RULE_CASES),
        schemas.METRICS,
    )
    return {
        tuple(row[name] for name in schemas.FEATURES): row
        for row in records(classify(with_flags(windows)))
    }


@pytest.mark.parametrize("metrics", RULE_CASES, ids=str)
def test_flags_are_independent_and_first_match_sets_attack_type(verdicts, metrics):
    expected_flags, attack_type, severity = RULE_CASES[metrics]
    row = verdicts[metrics]
    assert [row[flag] for flag in RULE_FLAGS] == [
        flag in expected_flags for flag in RULE_FLAGS
    ]
    assert (row["attack_type"], row["severity"]) == (attack_type, severity)
    assert row["anomaly_score"] == (0.95 if expected_flags else 0.05)


def test_mean_latency_is_truncated_before_threshold_comparison(spark):
    borderline_events = burst(50, 0, "nearly", response_time_ms=1001) + burst(
        1, 0, "nearly", response_time_ms=1000
    )
    logs = make_df(
        spark,
        borderline_events + burst(51, 0, "slow", response_time_ms=1001),
        schemas.EVENT,
    )
    assert set(
        collect_sorted_tuples(detect_alerts(logs), "client_ip", "attack_type")
    ) == {("slow", "ENDPOINT_ABUSE")}


def test_thresholds_are_read_from_settings(spark):
    logs = make_df(spark, burst(2, 0, "two") + burst(3, 0, "three"), schemas.EVENT)
    strict_settings = Settings(rules=RuleLimits(flood_requests=2.5))
    assert (
        collect_sorted_tuples(detect_alerts(logs, strict_settings), "client_ip")
        == [("three",)] * 6
    )


def test_large_transfers_include_only_requests_above_payload_threshold(spark):
    logs = make_df(
        spark,
        [
            request(bytes_sent=size)
            for size in (None, MAX_PAYLOAD_BYTES, MAX_PAYLOAD_BYTES + 1, 2**40 - 1)
        ],
        schemas.EVENT,
    )
    assert collect_sorted_tuples(filter_large_transfers(logs), "megabytes") == [
        (10,),
        (2**20 - 1,),
    ]


def test_invalid_profiles_are_logged_and_skipped(spark, caplog):
    configs = {"good": "{}", "cut": "{", "absent": None}
    profiles_df = make_df(
        spark,
        ({"profile_name": name, "config_json": text} for name, text in configs.items()),
        schemas.PROFILE,
    )
    accepted, rejected = profiles.read_profiles(profiles_df)
    assert accepted == {"good": RuleLimits()}
    assert set(rejected) == {"cut", "absent"}
    assert "'cut' is rejected" in caplog.text


def test_evaluates_all_profiles_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(profiles, "PROFILES_PER_PASS", 2)
    windows = window_metrics(make_df(spark, burst(3), schemas.EVENT))
    counts = profiles.count_alerts_per_profile(
        windows, {f"p{n}": RuleLimits(flood_requests=4 - n) for n in (1, 2, 3)}
    )
    ddos_counts = counts.filter("attack_type = 'DDoS_ATTACK'")
    assert collect_sorted_tuples(
        ddos_counts, "profile_name", "alert_count", "client_count"
    ) == [("p1", 0, 0), ("p2", 6, 1), ("p3", 6, 1)]
