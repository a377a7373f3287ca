"""The ``reqwatch stream`` jobs. Each runs until it is stopped, fails or finishes processing its backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch.cli.options import Command, UsageError
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.parsing import parse_alerts, parse_valid_events
from reqwatch.settings import Settings
from reqwatch.sources.topics import Topic, open_topic
from reqwatch.sources.warehouse import Warehouse, with_alert_date
from reqwatch.streaming.alert_feeds import AlertPublisher, EvidenceMatcher, LatestAlerts
from reqwatch.streaming.archiving import (
    AlertArchiver,
    DeadLetterCollector,
    LogArchiver,
    WarehouseLoader,
)
from reqwatch.streaming.correlation import DistributedLoginDetector, IncidentTracker
from reqwatch.streaming.counters import DashboardCounters, HeavyHitters
from reqwatch.streaming.detector import (
    AlertDetector,
    TopicDetector,
    WindowTracker,
    build_console_alerts_flow,
)
from reqwatch.streaming.feeds import DashboardFeeds
from reqwatch.streaming.guard import GuardedDetector
from reqwatch.streaming.job import await_all
from reqwatch.streaming.requests import KnownAttackerTagger, RequestDeduplicator
from reqwatch.streaming.scoring import (
    BaselineScorer,
    CombinedDetector,
    HybridDetector,
    SelfTrainingDetector,
)


def alerts(
    spark: SparkSession,
    source: str,
    folder: str,
    alert_topic: str | None,
    heartbeats: bool,
    trigger: str,
    settings: Settings,
) -> None:
    """Publish new and updated alerts on each trigger, and maintain a table of current alerts."""
    job = AlertDetector(
        spark,
        folder,
        settings,
        alert_topic=_open_optional_topic(spark, alert_topic),
        heartbeats=heartbeats,
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def guarded_alerts(
    spark: SparkSession,
    source: str,
    folder: str,
    alert_topic: str | None,
    heartbeats: bool,
    max_skew: int,
    trigger: str,
    settings: Settings,
) -> None:
    """Publish alerts, quarantining too-late events and future-dated ones that would skew the watermark."""
    options = {
        "alert_topic": _open_optional_topic(spark, alert_topic),
        "heartbeats": heartbeats,
        "max_skew_seconds": max_skew,
    }
    GuardedDetector(spark, folder, settings, **options).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def console(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Print all new and updated alerts on each trigger."""
    await_all(
        [
            build_console_alerts_flow(
                _read_message_stream(spark, source), settings
            ).start(folder, trigger)
        ]
    )


def topics(
    spark: SparkSession,
    source: str,
    folder: str,
    alert_topic: str | None,
    dead_letter_topic: str | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Publish alert updates to the alert topic and invalid messages to the dead-letter topic."""
    outputs = {
        "alert_topic": _open_optional_topic(spark, alert_topic),
        "dead_letter_topic": _open_optional_topic(spark, dead_letter_topic),
    }
    TopicDetector(spark, folder, settings, **outputs).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def to_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str,
    alert_topic: str | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Write to the log archive, alert table, alert topic and dead-letter table in one job."""
    job = WarehouseLoader(
        spark, warehouse, settings, alert_topic=_open_optional_topic(spark, alert_topic)
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def archive_logs(
    spark: SparkSession, source: str, warehouse: str, trigger: str
) -> None:
    """Append every valid request to the archive."""
    LogArchiver(spark, warehouse).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def archive_alerts(
    spark: SparkSession, source: str, warehouse: str, trigger: str, settings: Settings
) -> None:
    """Append each alert to the alert table once its window has closed."""
    AlertArchiver(spark, warehouse, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def dead_letters(
    spark: SparkSession, source: str, warehouse: str, trigger: str
) -> None:
    """Write each invalid message to the dead-letter table with its rejection reason."""
    DeadLetterCollector(spark, warehouse).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def windows(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Maintain a table of current metrics per client and window."""
    WindowTracker(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def counters(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Maintain the dashboard counters for events, alerts and alerts per severity."""
    DashboardCounters(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def feeds(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Maintain the dashboard feeds for latest requests, latest alerts and request rate."""
    DashboardFeeds(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def heavy_hitters(spark: SparkSession, source: str, folder: str, trigger: str) -> None:
    """Track the highest-traffic IP addresses per hour."""
    HeavyHitters(spark, folder).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def incidents(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Maintain one incident row per attack, updated as the attack continues."""
    IncidentTracker(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def botnet_logins(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Detect distributed brute force: endpoints where many IP addresses each fail a few logins."""
    DistributedLoginDetector(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def deduplicate(
    spark: SparkSession, source: str, folder: str, trigger: str, settings: Settings
) -> None:
    """Write each request once, dropping duplicate deliveries."""
    RequestDeduplicator(spark, folder, settings).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def known_attackers(
    spark: SparkSession, source: str, folder: str, warehouse: str, trigger: str
) -> None:
    """Write requests from IP addresses that have a prior alert in the warehouse."""
    job = KnownAttackerTagger(
        spark, folder, alerts=Warehouse(spark, warehouse).alerts.read()
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def z_scores(
    spark: SparkSession,
    source: str,
    folder: str,
    baselines: str,
    trigger: str,
    settings: Settings,
) -> None:
    """Score each client's per-minute metrics against its saved baseline."""
    saved_baselines = _open_baseline_store(spark, baselines).load()
    BaselineScorer(spark, folder, settings, baselines=saved_baselines).run(
        _read_message_stream(spark, source), trigger=trigger
    )


def hybrid(
    spark: SparkSession,
    source: str,
    folder: str,
    models: str,
    alert_topic: str | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Score each client window using the rules and the latest saved isolation forest."""
    store = _open_forest_store(spark, models)
    job = HybridDetector(
        spark,
        folder,
        settings,
        models=store,
        alert_topic=_open_optional_topic(spark, alert_topic),
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def combined(
    spark: SparkSession,
    source: str,
    folder: str,
    models: str,
    baselines: str,
    alert_topic: str | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Score each client window using the rules, the latest saved isolation forest and the client's saved baseline."""
    stores = {
        "models": _open_forest_store(spark, models),
        "baselines": _open_baseline_store(spark, baselines),
    }
    job = CombinedDetector(
        spark,
        folder,
        settings,
        alert_topic=_open_optional_topic(spark, alert_topic),
        **stores,
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def self_training(
    spark: SparkSession,
    source: str,
    folder: str,
    models: str,
    alert_topic: str | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Score each client window using the rules and an isolation forest that is retrained while the job runs."""
    store = ForestStore(spark, models)
    job = SelfTrainingDetector(
        spark,
        folder,
        settings,
        models=store,
        alert_topic=_open_optional_topic(spark, alert_topic),
    )
    job.run(_read_message_stream(spark, source), trigger=trigger)


def forward_alerts(
    spark: SparkSession,
    warehouse: str,
    folder: str,
    alert_topic: str | None,
    trigger: str,
) -> None:
    """Publish rows as they are appended to the warehouse's alert table."""
    job = AlertPublisher(
        spark, folder, alert_topic=_open_optional_topic(spark, alert_topic)
    )
    job.run(Warehouse(spark, warehouse).alerts.stream(), trigger=trigger)


def latest_alerts(
    spark: SparkSession, alert_source: str, folder: str, trigger: str
) -> None:
    """Keep the most complete version of each alert read from the alert topic."""
    updates_df = with_alert_date(
        parse_alerts(_read_message_stream(spark, alert_source))
    )
    LatestAlerts(spark, folder).run(updates_df, trigger=trigger)


def evidence(
    spark: SparkSession,
    source: str,
    alert_source: str,
    folder: str,
    salts: int | None,
    trigger: str,
    settings: Settings,
) -> None:
    """Aggregate matching requests by endpoint for each severe alert on the alert topic.

    Requests are retained until the alert stream advances past them, so run the upstream detector with --heartbeats.
    """
    alerts_df = parse_alerts(_read_message_stream(spark, alert_source), heartbeats=True)
    job = EvidenceMatcher(spark, folder, settings, salts=salts, settles_backlog=False)
    job.run(
        alerts_df,
        parse_valid_events(_read_message_stream(spark, source)),
        trigger=trigger,
    )


def _open_forest_store(spark: SparkSession, path: str) -> ForestStore:
    store = ForestStore(spark, path)
    if not store.latest_version():
        raise UsageError(f"{path} holds no forest; run train-forest first")
    return store


def _open_baseline_store(spark: SparkSession, path: str) -> BaselineStore:
    store = BaselineStore(spark, path)
    if not store.latest_version():
        raise UsageError(f"{path} holds no baselines; run learn-baselines first")
    return store


def _read_message_stream(spark: SparkSession, topic_uri: str) -> DataFrame:
    return open_topic(spark, topic_uri).stream()


def _open_optional_topic(spark: SparkSession, topic_uri: str | None) -> Topic | None:
    return open_topic(spark, topic_uri) if topic_uri else None


COMMANDS = [
    Command(alerts),
    Command(guarded_alerts),
    Command(console),
    Command(topics),
    Command(to_warehouse),
    Command(archive_logs),
    Command(archive_alerts),
    Command(dead_letters),
    Command(windows),
    Command(counters),
    Command(feeds),
    Command(heavy_hitters),
    Command(incidents),
    Command(botnet_logins),
    Command(deduplicate),
    Command(known_attackers),
    Command(z_scores),
    Command(hybrid),
    Command(combined),
    Command(self_training),
    Command(forward_alerts),
    Command(latest_alerts),
    Command(evidence),
]
