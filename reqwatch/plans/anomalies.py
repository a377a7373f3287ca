"""Statistical and ML-based anomaly detection over archived request logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reqwatch import schemas
from reqwatch.jobs.models import ForestStore
from reqwatch.operators import (
    baselines,
    clipping,
    distributions,
    forest,
    learning,
    windows,
)
from reqwatch.operators.detection import filter_normal_windows
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.plans.detection import window_metrics
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import materialize, create_scratch_dir


def client_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's mean and standard deviation of the five metrics over its active minutes."""
    return baselines.unpivot_baselines(
        baselines.compute_client_baselines(_load_minute_samples(spark, data_dir))
    )


def clipped_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute baselines with three-sigma clipping so that past attacks cannot mask new ones."""
    return clipping.compute_clipped_baselines(
        _load_minute_samples(spark, data_dir), settings.baseline
    )


def zscore_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find per-minute samples more than three standard deviations from the mean of the client's previous 30."""
    return baselines.find_trailing_outliers(
        _load_minute_samples(spark, data_dir), settings.baseline
    )


def normalized_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Min-max scale the five window metrics to [0, 1]."""
    return baselines.normalized_features(window_metrics(spark, data_dir, settings))


def forest_train(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an isolation forest on normal windows, save it and return the saved nodes."""
    model_store = ForestStore(spark, create_scratch_dir(spark, "forests"))
    return model_store.train(window_metrics(spark, data_dir, settings), settings)


def forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client window with its isolation forest score and prediction."""
    return forest.with_scores(
        *_prepare_windows_and_score(spark, data_dir, settings), settings.forest
    ).drop("window_end")


def forest_rule_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the forest with the rules per attack type, at the fixed threshold and the contamination cutoff."""
    return forest.compute_rule_agreement(
        *_prepare_windows_and_score(spark, data_dir, settings), settings
    )


def hybrid_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each client window using both the rules and the forest, to catch anomalies that trigger no rule."""
    return forest.with_verdicts(
        *_prepare_windows_and_score(spark, data_dir, settings), settings
    ).drop(*schemas.FEATURES)


def feature_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure hourly feature drift between normal traffic in the topic and the archive, to show when to retrain."""
    recent_df = windows.window_metrics(
        parse_valid_events(DataFolder(spark, data_dir).messages()), settings.windowing
    )
    training_df = window_metrics(spark, data_dir, settings)
    return distributions.feature_drift(
        filter_normal_windows(training_df, settings.rules),
        filter_normal_windows(recent_df, settings.rules),
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by traffic profile and measure each client's distance from its cluster."""
    return learning.cluster_clients(
        baselines.compute_client_baselines(_load_minute_samples(spark, data_dir))
    )


def scenario_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack scenario of each interval with a classifier trained on the labelled intervals."""
    data = DataFolder(spark, data_dir)
    return learning.classify_scenarios(data.labels(), data.logs())


def _load_minute_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.compute_minute_samples(DataFolder(spark, data_dir).logs())


def _prepare_windows_and_score(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, Column]:
    """Return window metrics and a score column. Materializing lets training and scoring share one archive scan."""
    metrics_df = materialize(window_metrics(spark, data_dir, settings), "windows")
    return metrics_df, forest.build_forest_score(
        forest.train_forest(metrics_df, settings)
    )
