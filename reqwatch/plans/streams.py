"""Entry points that run each streaming job from empty state until it has processed a data directory's backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch.functions.clock import DAY
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.windows import window_metrics
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import create_scratch_dir
from reqwatch.streaming.alert_feeds import AlertPublisher, EvidenceMatcher, LatestAlerts
from reqwatch.streaming.archiving import (
    AlertArchiver,
    DeadLetterCollector,
    LogArchiver,
    WarehouseLoader,
)
from reqwatch.streaming.correlation import DistributedLoginDetector, IncidentTracker
from reqwatch.streaming.counters import DashboardCounters, HeavyHitters
from reqwatch.streaming.detector import AlertDetector, TopicDetector
from reqwatch.streaming.job import StreamJob
from reqwatch.streaming.requests import KnownAttackerTagger, RequestDeduplicator
from reqwatch.streaming.scoring import BaselineScorer, CombinedDetector, HybridDetector


def threat_alert_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job, which turns raw messages into classified alerts per client and sliding window."""
    return _drain_messages(AlertDetector, spark, data_dir, settings=settings)


def live_topic_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the alert updates and dead letters that the detector publishes to file-backed topics."""
    return _drain_messages(TopicDetector, spark, data_dir, settings=settings)


def stream_to_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the archive, alert table, alert topic and dead letters in one job; return counts by table and date."""
    return _drain_messages(WarehouseLoader, spark, data_dir, settings=settings)


def archive_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid requests to the date-partitioned archive and return its contents."""
    return _drain_messages(LogArchiver, spark, data_dir)


def archive_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream alerts for closed windows to the date-partitioned alert table and return its contents."""
    return _drain_messages(AlertArchiver, spark, data_dir, settings=settings)


def capture_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid messages and their rejection reasons to the dead-letter table and return its contents."""
    return _drain_messages(DeadLetterCollector, spark, data_dir)


def dashboard_counters_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return running counts of events, alerts and alerts per severity."""
    return _drain_messages(DashboardCounters, spark, data_dir, settings=settings)


def heavy_hitter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IPs that send more than 1% of an hour's requests, using bounded state."""
    return _drain_messages(HeavyHitters, spark, data_dir)


def incident_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge alerts from overlapping windows into one incrementally updated incident per attack."""
    return _drain_messages(IncidentTracker, spark, data_dir, settings=settings)


def distributed_login_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect botnet login attacks in which many IPs each stay within the per-client failed-login threshold."""
    return _drain_messages(DistributedLoginDetector, spark, data_dir, settings=settings)


def dedup_requests_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove duplicates caused by producer retries from the request stream."""
    return _drain_messages(RequestDeduplicator, spark, data_dir, settings=settings)


def known_attacker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed requests from previously flagged IPs, each enriched with the latest prior alert."""
    return _drain_messages(
        KnownAttackerTagger,
        spark,
        data_dir,
        alerts=DataFolder(spark, data_dir).alerts(),
    )


def baseline_zscore_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each client's streamed per-minute metrics against its baseline from the archive."""
    baselines = _build_baseline_store(spark, data_dir).load()
    return _drain_messages(
        BaselineScorer, spark, data_dir, settings=settings, baselines=baselines
    )


def hybrid_alert_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify streamed client windows using the rules and an isolation forest pretrained on the archive."""
    forest_store = _train_forest_store(spark, data_dir, settings)
    return _drain_messages(
        HybridDetector, spark, data_dir, settings=settings, models=forest_store
    )


def combined_verdict_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the rules, isolation forest and client baseline into one verdict per streamed client window."""
    model_stores = {
        "models": _train_forest_store(spark, data_dir, settings),
        "baselines": _build_baseline_store(spark, data_dir),
    }
    return _drain_messages(
        CombinedDetector, spark, data_dir, settings=settings, **model_stores
    )


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish streamed alerts to a file-backed topic as JSON keyed by client, and return the messages."""
    return _create_scratch_job(AlertPublisher, spark).drain(
        DataFolder(spark, data_dir).alert_stream()
    )


def latest_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete version of each alert in a stream of updates."""
    return _create_scratch_job(LatestAlerts, spark).drain(
        DataFolder(spark, data_dir).alert_stream()
    )


def alert_evidence_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the alert and request streams to find the endpoints hit during each severe alert."""
    source = DataFolder(spark, data_dir)
    return _create_scratch_job(EvidenceMatcher, spark, settings=settings).drain(
        source.alert_stream(), source.log_stream()
    )


def _train_forest_store(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ForestStore:
    forest_store = ForestStore(spark, create_scratch_dir(spark, "forests"))
    forest_store.train(
        window_metrics(DataFolder(spark, data_dir).logs(), settings.windowing), settings
    )
    return forest_store


def _build_baseline_store(spark: SparkSession, data_dir: str) -> BaselineStore:
    baseline_store = BaselineStore(spark, create_scratch_dir(spark, "baselines"))
    baseline_store.learn(DataFolder(spark, data_dir).logs())
    return baseline_store


def _create_scratch_job(
    job: type[StreamJob], spark: SparkSession, **inputs: object
) -> StreamJob:
    return job(spark, create_scratch_dir(spark, job.__name__), period=DAY, **inputs)


def _drain_messages(
    job: type[StreamJob], spark: SparkSession, data_dir: str, **inputs: object
) -> DataFrame:
    source = DataFolder(spark, data_dir)
    return _create_scratch_job(
        job, spark, backlog=source.message_count(), **inputs
    ).drain(source.message_stream())
