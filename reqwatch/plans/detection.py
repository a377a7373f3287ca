"""Rule-based detection over archived request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch import schemas
from reqwatch.operators import coverage, detection, distributions, profiles, windows
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.inputs import DataFolder


def window_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the five traffic metrics per client and sliding window."""
    return windows.window_metrics(
        DataFolder(spark, data_dir).logs(), settings.windowing
    )


def classify_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client window with its five rule flags, attack type, severity and score."""
    flagged_df = detection.with_flags(
        window_metrics(spark, data_dir, settings), settings.rules
    )
    return detection.classify(flagged_df, settings.rules).drop(*schemas.FEATURES)


def alert_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate alerts from archived requests without persisting them."""
    return detection.detect_alerts(DataFolder(spark, data_dir).logs(), settings)


def large_payload_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return individual requests that exceed the payload threshold (10 MiB by default)."""
    return detection.filter_large_transfers(
        DataFolder(spark, data_dir).logs(), settings.rules
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rule flag combinations to show which detections are masked by first-match precedence."""
    return detection.count_flag_combinations(
        window_metrics(spark, data_dir, settings), settings.rules
    )


def threshold_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each threshold profile would raise. Invalid profiles are logged and skipped."""
    valid_profiles, _ = profiles.read_profiles(DataFolder(spark, data_dir).profiles())
    return profiles.count_alerts_per_profile(
        window_metrics(spark, data_dir), valid_profiles
    )


def threshold_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute upper quantiles of the window metrics to calibrate rule thresholds against real traffic."""
    return distributions.metric_quantiles(window_metrics(spark, data_dir, settings))


def detection_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the detection rate and delay for each labelled scenario, including false positives."""
    data = DataFolder(spark, data_dir)
    return coverage.detection_coverage(data.labels(), data.logs(), settings)
