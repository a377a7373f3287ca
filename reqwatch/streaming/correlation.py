"""Findings that take several windows or several clients to see: incidents and botnet logins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE, period_label
from reqwatch.functions.requests import is_failed_login
from reqwatch.operators.detection import filter_alert_windows
from reqwatch.operators.hunting import detect_distributed_logins
from reqwatch.operators.incidents import INCIDENT_BOUNDS, incident_aggregates
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.operators.spans import merge_spans
from reqwatch.operators.windows import streaming_sums
from reqwatch.streaming.detector import build_suspect_windows_flow
from reqwatch.streaming.job import Flow, StreamJob

_INCIDENT_PART = schemas.struct_of(
    incident_start=schemas.TIMESTAMP,
    incident_end=schemas.TIMESTAMP,
    window_count=schemas.LONG,
    peak_requests=schemas.LONG,
    first_attack_type=schemas.STRING,
    top_severity=schemas.STRING,
)
_CLIENT = schemas.struct_of(client_ip=schemas.STRING)
_INCIDENT = schemas.struct_of(_CLIENT, _INCIDENT_PART, parts=ArrayType(_INCIDENT_PART))

_FAILURE_KEY = schemas.struct_of(
    window_start=schemas.TIMESTAMP,
    endpoint=schemas.STRING,
    client_ip=schemas.STRING,
    country=schemas.STRING,
)
_FAILURES = schemas.struct_of(_FAILURE_KEY, failed_logins=schemas.LONG)
_BOTNET_WINDOW = schemas.struct_of(
    window_start=schemas.TIMESTAMP,
    endpoint=schemas.STRING,
    quiet_clients=schemas.LONG,
    failed_logins=schemas.LONG,
    country_count=schemas.LONG,
)


@dataclass
class IncidentTracker(StreamJob):
    """Maintains one row per attack. Incidents can extend, merge, and split again when an alert is retracted.

    Each incident stores a partial aggregate for every period it spans. A micro-batch recomputes the affected
    periods and merges them with the rest, so even a week-long attack only requires reading recent alerts.
    """

    def __post_init__(self) -> None:
        self._alerts = self._live_table("alerts", schemas.ALERT)
        self._incidents = self._live_table("incidents", _INCIDENT, time="incident_end")

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            build_suspect_windows_flow(
                parse_valid_events(messages), self.settings, self._store
            )
        ]

    def _store(self, windows: DataFrame, write_id: str) -> None:
        periods = self._alerts.upsert(
            windows, write_id, filter_alert_windows(windows, self.settings.rules)
        )
        alert_spans = self._alerts.read(periods).select(
            "client_ip",
            self._alerts.period.alias("period"),
            F.col("window_start").alias("incident_start"),
            F.col("window_end").alias("incident_end"),
            F.lit(1).alias("window_count"),
            F.col("total_requests").alias("peak_requests"),
            F.col("attack_type").alias("first_attack_type"),
            F.col("severity").alias("top_severity"),
        )
        recomputed_parts = merge_spans(
            alert_spans,
            ["client_ip", "period"],
            *INCIDENT_BOUNDS,
            _tracked_incident_aggregates(),
        ).drop("period")

        def merge_incidents(existing_df: DataFrame) -> DataFrame:
            unchanged_parts = existing_df.select("client_ip", F.inline("parts")).filter(
                ~period_label("incident_start", self.period).isin(periods)
            )
            parts = F.collect_list(F.struct(*_INCIDENT_PART.names)).alias("parts")
            return merge_spans(
                unchanged_parts.unionByName(recomputed_parts),
                ["client_ip"],
                *INCIDENT_BOUNDS,
                [*_tracked_incident_aggregates(), parts],
            )

        # Incidents that ended before the earliest affected period cannot change or be merged.
        candidate_periods = [
            period for period in self._incidents.periods() if period >= periods[0]
        ]
        self._incidents.update(candidate_periods, merge_incidents, write_id)

    def result(self) -> DataFrame:
        return self._incidents.read().drop("parts")


def _tracked_incident_aggregates() -> list[Column]:
    return [
        *incident_aggregates(),
        F.min_by("first_attack_type", "incident_start").alias("first_attack_type"),
    ]


@dataclass
class DistributedLoginDetector(StreamJob):
    """Detects endpoints with failed logins from many IPs that each stay below the per-client threshold.

    A client may cross the threshold later in the window, so each micro-batch recomputes the findings for its
    affected periods from the stored failure counts.
    """

    period: int = MINUTE

    def __post_init__(self) -> None:
        self._failures = self._live_table("failures", _FAILURES)
        self._findings = self._live_table("findings", _BOTNET_WINDOW)

    def flows(self, messages: DataFrame) -> list[Flow]:
        failure_counts = streaming_sums(
            parse_valid_events(messages).filter(is_failed_login()),
            ["endpoint", "client_ip", "country"],
            [F.count("*").alias("failed_logins")],
            self.settings.windowing,
        )
        return [
            Flow(
                "failures",
                failure_counts.drop("window_end"),
                self._store,
                mode="update",
            )
        ]

    def _store(self, failure_counts: DataFrame, write_id: str) -> None:
        periods = self._failures.upsert(
            failure_counts, write_id, key=_FAILURE_KEY.names
        )
        findings = detect_distributed_logins(
            self._failures.read(periods), self.settings.rules
        )
        self._findings.update(periods, lambda _: findings, write_id)

    def result(self) -> DataFrame:
        return self._findings.read()
