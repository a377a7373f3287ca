import json

import pytest

from reqwatch.settings import (
    DEFAULTS,
    BaselineSettings,
    ForestSettings,
    InvalidSettings,
    RuleLimits,
    Settings,
    Windowing,
    parse_rule_limits,
    parse_settings,
)


def test_parses_all_sections():
    config = {
        "rule_thresholds": {
            "ddos_max_requests_per_min": 200,
            "brute_force_failed_logins_per_min": 5,
            "endpoint_abuse_max_hits_per_min": 40.5,
            "http_5xx_error_rate_threshold": 0.5,
            "max_payload_bytes": 5_000_000_000,
        },
        "statistical_thresholds": {
            "z_score_multiplier": 2.5,
            "baseline_window_samples": 20,
        },
        "ml_isolation_forest": {
            "contamination": 0.02,
            "n_estimators": 60,
            "random_state": 7,
        },
        "windowing": {
            "window_seconds": 120,
            "slide_seconds": 30,
            "lateness_seconds": 0,
        },
    }
    assert parse_settings(json.dumps(config)) == Settings(
        Windowing(120, 30, 0),
        RuleLimits(
            flood_requests=200,
            failed_logins=5,
            abuse_requests=40.5,
            error_rate=0.5,
            payload_bytes=5e9,
        ),
        BaselineSettings(2.5, 20),
        ForestSettings(trees=60, seed=7, contamination=0.02),
    )


@pytest.mark.parametrize("value", [None, "many", "200", True, [200], {"limit": 200}])
def test_non_numeric_limit_falls_back_to_default(value):
    config = {
        "rule_thresholds": {"ddos_max_requests_per_min": value},
        "note": "ignored",
    }
    assert parse_settings(json.dumps(config)) == DEFAULTS


@pytest.mark.parametrize(
    "text", [None, "", "[]", "null", "3", '{"rule_thresholds": {', '{"a": NaN}', "{} x"]
)
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(InvalidSettings):
        parse_settings(text)


@pytest.mark.parametrize(
    "section, key, value",
    [
        ("windowing", "slide_seconds", 0),
        ("windowing", "slide_seconds", 7),
        ("windowing", "lateness_seconds", -1),
        ("statistical_thresholds", "z_score_multiplier", 0.5),
        ("statistical_thresholds", "baseline_window_samples", 2.5),
        ("ml_isolation_forest", "contamination", 1),
        ("ml_isolation_forest", "n_estimators", 0),
    ],
)
def test_rejects_out_of_range_value_without_affecting_rule_limits(section, key, value):
    text = json.dumps({section: {key: value}})
    with pytest.raises(InvalidSettings):
        parse_settings(text)
    assert parse_rule_limits(text) == DEFAULTS.rules
