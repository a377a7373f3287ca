"""Running dashboard metrics: event and alert totals, and hourly heavy-hitter client IPs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import HOUR, floor_time
from reqwatch.functions.numbers import or_zero
from reqwatch.functions.rules import SEVERITIES
from reqwatch.operators.dashboard import counter_name, severity_counters
from reqwatch.operators.detection import filter_alert_windows
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.operators.sketches import prune_frequent_items
from reqwatch.streaming.detector import build_suspect_windows_flow
from reqwatch.streaming.job import Flow, StreamJob
from reqwatch.streaming.live_table import Snapshot

_ALERT_COUNTERS = ["alerts_triggered", *map(counter_name, SEVERITIES)]
_EVENT_COUNT = schemas.struct_of(events_streamed=schemas.LONG)
_ALERT_COUNTS = schemas.struct_of(
    counted=schemas.STRING, **dict.fromkeys(_ALERT_COUNTERS, schemas.LONG)
)

# The row with a null client_ip holds the exact total for the hour.
_HOUR_SUMMARY = schemas.struct_of(
    hour_start=schemas.TIMESTAMP, client_ip=schemas.STRING, requests=schemas.LONG
)


@dataclass
class DashboardCounters(StreamJob):
    """Counts events, alerts and alerts per severity.

    An alert can change severity or be retracted, so the counters cannot simply be incremented. Instead, the periods
    affected by each micro-batch are recounted from the current alerts.
    """

    def __post_init__(self) -> None:
        self._alerts = self._live_table("alerts", schemas.ALERT)
        self._event_count = Snapshot(
            self.spark, f"{self.folder}/event-count", _EVENT_COUNT
        )
        self._alert_counts = Snapshot(
            self.spark, f"{self.folder}/alert-counts", _ALERT_COUNTS
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        # Count events in a separate query to include late events that the windowed aggregation drops.
        events = parse_valid_events(messages)
        return [
            Flow(
                "events",
                events.agg(F.count("*").alias("events_streamed")),
                self._count_events,
                mode="complete",
            ),
            build_suspect_windows_flow(events, self.settings, self._count_alerts),
        ]

    def _count_events(self, count_df: DataFrame, write_id: str) -> None:
        self._event_count.update(lambda _: count_df, write_id)

    def _count_alerts(self, windows: DataFrame, write_id: str) -> None:
        periods = self._alerts.upsert(
            windows, write_id, filter_alert_windows(windows, self.settings.rules)
        )
        updated_counts = (
            self._alerts.read(periods)
            .groupBy(self._alerts.period.alias("counted"))
            .agg(F.count("*").alias("alerts_triggered"), *severity_counters())
        )
        is_unchanged = ~F.col("counted").isin(periods)
        self._alert_counts.update(
            lambda existing: existing.filter(is_unchanged).unionByName(updated_counts),
            write_id,
        )

    def result(self) -> DataFrame:
        counts = self._event_count.read().unionByName(
            self._alert_counts.read(), allowMissingColumns=True
        )
        return counts.agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ["events_streamed", *_ALERT_COUNTERS]
            )
        )


@dataclass(kw_only=True)
class HeavyHitters(StreamJob):
    """Tracks the client IPs that send more than ``share`` of an hour's requests.

    Each hour keeps ``4 / share`` counters regardless of IP cardinality. A client's share is underestimated by at most
    ``share / 4``, so every IP above ``share`` is reported and none below ``0.75 * share`` is.
    """

    share: float = 0.01

    def __post_init__(self) -> None:
        self.capacity = math.ceil(4 / self.share)
        self.summaries = self._live_table("summaries", _HOUR_SUMMARY, "hour_start")

    def flows(self, messages: DataFrame) -> list[Flow]:
        hour = floor_time("event_timestamp", HOUR).alias("hour_start")
        return [
            Flow(
                "requests",
                parse_valid_events(messages).select(hour, "client_ip"),
                self._store,
            )
        ]

    def _store(self, requests: DataFrame, write_id: str) -> None:
        def merge_counts(existing: DataFrame) -> DataFrame:
            rollup_key = F.explode(F.array("client_ip", F.lit(None)))
            counts = (
                existing.union(requests.select("hour_start", rollup_key, F.lit(1)))
                .groupBy("hour_start", "client_ip")
                .agg(F.sum("requests").alias("requests"))
            )
            is_total = F.col("client_ip").isNull()
            client_counts = prune_frequent_items(
                counts.filter(~is_total), *_HOUR_SUMMARY.names, self.capacity
            )
            return client_counts.union(counts.filter(is_total))

        self.summaries.update(
            self.summaries.periods_of(requests), merge_counts, write_id
        )

    def result(self) -> DataFrame:
        total = F.max(F.when(F.col("client_ip").isNull(), F.col("requests"))).over(
            Window.partitionBy("hour_start")
        )
        min_share = self.share - 1 / self.capacity
        return (
            self.summaries.read()
            .select(
                "hour_start",
                "client_ip",
                F.col("requests").alias("approx_requests"),
                total.alias("hour_requests"),
            )
            .filter(
                F.col("client_ip").isNotNull()
                & (F.col("approx_requests") > min_share * F.col("hour_requests"))
            )
        )
