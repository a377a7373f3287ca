"""Streaming detection that turns raw messages into alerts while their windows are still open."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE
from reqwatch.functions.payloads import JSON_TIME_OPTIONS, dead_letter_envelope
from reqwatch.functions.rules import matches_any_rule
from reqwatch.operators.detection import filter_alert_windows, detect_alerts
from reqwatch.operators.parsing import dead_letters, parse_messages, parse_valid_events
from reqwatch.operators.windows import (
    metrics_from_sums,
    request_sums,
    streaming_sums,
    window_metrics,
)
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.topics import (
    ALERT_TOPIC,
    DEAD_LETTER_TOPIC,
    FolderTopic,
    Topic,
    decode_messages,
)
from reqwatch.streaming.job import AlertingJob, Flow, BatchWriter, StreamJob


def build_changed_windows_flow(
    events: DataFrame, settings: Settings, writer: BatchWriter
) -> Flow:
    """Build a flow that passes ``writer`` the running metrics of every client window updated in a micro-batch."""
    return Flow(
        "windows", window_metrics(events, settings.windowing), writer, mode="update"
    )


def build_suspect_windows_flow(
    events: DataFrame,
    settings: Settings,
    writer: BatchWriter,
    suspect_all: bool = False,
) -> Flow:
    """Build a flow of the updated windows that match a rule or may have matched one in an earlier micro-batch.

    This is a small subset of what ``build_changed_windows_flow`` emits. Counts only increase, so an alert is retracted
    only if a mean or rate drops, which matters only in high-volume windows, or a negative size lowers the byte total.
    """
    thresholds = settings.rules
    bytes_upper_bound = F.sum(F.greatest("bytes_sent", F.lit(0.0))).alias("most_bytes")
    totals = streaming_sums(
        events, ["client_ip"], [*request_sums(), bytes_upper_bound], settings.windowing
    )
    is_high_volume = F.col("total_requests") > min(
        thresholds.abuse_requests, thresholds.error_requests
    )
    suspect_windows = (
        totals.select(*schemas.CLIENT_WINDOW.names, *metrics_from_sums(), "most_bytes")
        .filter(
            F.lit(suspect_all)
            | matches_any_rule(thresholds)
            | is_high_volume
            | (F.col("most_bytes") > thresholds.payload_bytes)
        )
        .drop("most_bytes")
    )
    return Flow("suspect-windows", suspect_windows, writer, mode="update")


@dataclass
class WindowTracker(StreamJob):
    """Maintains a table of the current metrics for every client window."""

    period: int = MINUTE

    def __post_init__(self) -> None:
        self._windows = self._live_table("windows", schemas.WINDOW_METRICS)

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            build_changed_windows_flow(
                parse_valid_events(messages), self.settings, self._windows.upsert
            )
        ]

    def result(self) -> DataFrame:
        return self._windows.read()


@dataclass(kw_only=True)
class AlertDetector(AlertingJob):
    """Publishes new and updated alerts on each trigger and maintains a table of current alerts.

    Mean latency and error rate can drop as a window receives more events. An alert that no longer matches is deleted.

    With ``heartbeats``, each trigger also publishes a message containing only its latest ``window_start``. This tells
    consumers waiting for alerts, such as the evidence matcher, that none is coming.
    """

    heartbeats: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self._alerts = self._live_table("alerts", schemas.ALERT)

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [self._windows(parse_valid_events(messages))]

    def _windows(self, events: DataFrame) -> Flow:
        return build_suspect_windows_flow(
            events, self.settings, self._store, suspect_all=self.heartbeats
        )

    def _store(self, windows: DataFrame, write_id: str) -> None:
        to_publish = alerts = filter_alert_windows(windows, self.settings.rules)
        if self.heartbeats:
            heartbeat = windows.agg(F.max("window_start").alias("window_start"))
            to_publish = alerts.unionByName(heartbeat, allowMissingColumns=True)
        self._publish(
            to_publish,
            write_id,
            partial(self._alerts.upsert, windows, write_id, alerts),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


@dataclass(kw_only=True)
class TopicDetector(AlertingJob):
    """Publishes alert updates and dead letters to separate topics without maintaining a table."""

    dead_letter_topic: Topic | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self.dead_letter_topic = self.dead_letter_topic or FolderTopic(
            self.spark, f"{self.folder}/{DEAD_LETTER_TOPIC}"
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            Flow(
                "alert-updates",
                detect_alerts(parse_valid_events(messages), self.settings),
                self._publish,
                mode="update",
            ),
            Flow(
                "dead-letters",
                dead_letters(parse_messages(messages)),
                self._publish_dead_letters,
            ),
        ]

    def _publish_dead_letters(self, dead_letters_df: DataFrame, write_id: str) -> None:
        self.dead_letter_topic.publish(
            dead_letters_df, dead_letter_envelope(), write_id
        )

    def result(self) -> DataFrame:
        """Return the decoded messages from the alert and dead-letter topics."""
        alerts_df = self.alert_topic.read().withColumn("topic", F.lit(ALERT_TOPIC))
        dead_letters_df = self.dead_letter_topic.read().withColumn(
            "topic", F.lit(DEAD_LETTER_TOPIC)
        )
        return decode_messages(alerts_df.union(dead_letters_df)).select(
            "topic", "topic_partition", "message_key", "payload"
        )


def build_console_alerts_flow(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> Flow:
    """Build a flow that prints every new or updated alert in each micro-batch, tab-separated and untruncated.

    Rows are fetched one partition at a time, whereas Spark's console sink collects the whole batch on the driver.
    """

    def print_alerts(alerts: DataFrame, write_id: str) -> None:
        print(*alerts.columns, sep="\t")
        for (line,) in alerts.select(
            F.to_csv(F.struct("*"), {"sep": "\t", **JSON_TIME_OPTIONS})
        ).toLocalIterator():
            print(line)

    return Flow(
        "console",
        detect_alerts(parse_valid_events(messages), settings),
        print_alerts,
        mode="update",
    )
