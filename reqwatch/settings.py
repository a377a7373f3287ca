"""Detector settings and JSON config parsing."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

log = logging.getLogger(__name__)


class InvalidSettings(ValueError):
    """Raised when a config is malformed or a setting has an invalid value."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidSettings(message)


@dataclass(frozen=True)
class Windowing:
    """Settings for epoch-aligned sliding event-time windows. All values are in seconds."""

    length: int = 60
    slide: int = 10
    lateness: int = 600

    def __post_init__(self) -> None:
        _require(
            0 < self.slide <= self.length,
            "the slide must be positive and at most the length",
        )
        _require(
            self.length % self.slide == 0,
            "the window length must be a multiple of the slide",
        )
        _require(self.lateness >= 0, "lateness cannot be negative")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide


@dataclass(frozen=True)
class RuleLimits:
    """Rule thresholds per client and window. A rule fires only when its thresholds are strictly exceeded."""

    flood_requests: float = 100
    failed_logins: float = 10
    abuse_requests: float = 50
    abuse_latency_ms: float = 1000
    error_requests: float = 10
    error_rate: float = 0.20
    payload_bytes: float = 10_485_760


@dataclass(frozen=True)
class BaselineSettings:
    """Settings for flagging a client's per-minute metrics as outliers against its historical baseline."""

    z_limit: float = 3.0
    trailing_samples: int = 30

    def __post_init__(self) -> None:
        _require(self.z_limit >= 1, "the z-score limit must be at least 1")
        _require(
            self.trailing_samples >= 2,
            "a deviation needs at least two trailing samples",
        )


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters and the score threshold above which a window is anomalous."""

    trees: int = 100
    sample_size: int = 256
    max_depth: int = 8
    seed: int = 42
    contamination: float = 0.05
    score_limit: float = 0.65

    def __post_init__(self) -> None:
        _require(
            min(self.trees, self.sample_size, self.max_depth) > 0,
            "forest sizes must be positive",
        )
        _require(self.seed >= 0, "the seed cannot be negative")
        _require(
            0 <= self.contamination < 1, "contamination must be at least 0 and below 1"
        )


@dataclass(frozen=True)
class Settings:
    windowing: Windowing = Windowing()
    rules: RuleLimits = RuleLimits()
    baseline: BaselineSettings = BaselineSettings()
    forest: ForestSettings = ForestSettings()


DEFAULTS = Settings()

# Mappings from JSON config keys to dataclass fields, one per config section.
_RULE_KEYS = {
    "ddos_max_requests_per_min": "flood_requests",
    "brute_force_failed_logins_per_min": "failed_logins",
    "endpoint_abuse_max_hits_per_min": "abuse_requests",
    "http_5xx_error_rate_threshold": "error_rate",
    "max_payload_bytes": "payload_bytes",
}
_BASELINE_KEYS = {
    "z_score_multiplier": "z_limit",
    "baseline_window_samples": "trailing_samples",
}
_FOREST_KEYS = {
    "contamination": "contamination",
    "n_estimators": "trees",
    "random_state": "seed",
}
_WINDOW_KEYS = {
    "window_seconds": "length",
    "slide_seconds": "slide",
    "lateness_seconds": "lateness",
}
_WHOLE_NUMBER_FIELDS = {
    "trailing_samples",
    "trees",
    "seed",
    "length",
    "slide",
    "lateness",
}


def parse_settings(config_json: str | None) -> Settings:
    """Parse settings from a hand-edited JSON config.

    Missing, null or non-numeric values fall back to their defaults, and unknown keys are ignored.
    Raises ``InvalidSettings`` if the input is not a valid JSON object or a number is out of range.
    """
    config = _parse_json_object(config_json)
    return Settings(
        windowing=_apply_overrides(
            DEFAULTS.windowing, config.get("windowing"), _WINDOW_KEYS
        ),
        rules=_apply_overrides(
            DEFAULTS.rules, config.get("rule_thresholds"), _RULE_KEYS
        ),
        baseline=_apply_overrides(
            DEFAULTS.baseline, config.get("statistical_thresholds"), _BASELINE_KEYS
        ),
        forest=_apply_overrides(
            DEFAULTS.forest, config.get("ml_isolation_forest"), _FOREST_KEYS
        ),
    )


def parse_rule_limits(config_json: str | None) -> RuleLimits:
    """Parse the rule thresholds from a JSON config, ignoring all other sections."""
    return _apply_overrides(
        DEFAULTS.rules,
        _parse_json_object(config_json).get("rule_thresholds"),
        _RULE_KEYS,
    )


def _parse_json_object(text: str | None) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not a JSON value")

    _require(text is not None, "there is no document")
    try:
        document = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError) as error:
        raise InvalidSettings(f"not complete JSON: {error}") from error
    _require(isinstance(document, dict), "not a JSON object")
    return document


def _apply_overrides(defaults, section: object, key_to_field: Mapping[str, str]):
    if not isinstance(section, dict):
        return defaults
    overrides = {}
    for key, field in key_to_field.items():
        value = section.get(key)
        if value is None:
            continue
        if not isinstance(value, float):
            log.warning(
                "%s is %r, which is not a number; using %s",
                key,
                value,
                getattr(defaults, field),
            )
        elif field in _WHOLE_NUMBER_FIELDS:
            _require(value.is_integer(), f"{key} must be a whole number")
            overrides[field] = int(value)
        else:
            overrides[field] = value
    return replace(defaults, **overrides)
