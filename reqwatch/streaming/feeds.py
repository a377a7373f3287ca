"""Live dashboard feeds: recent requests, recent alerts and the request rate."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import shift_time
from reqwatch.operators import dashboard
from reqwatch.operators.detection import filter_alert_windows
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.streaming.detector import build_suspect_windows_flow
from reqwatch.streaming.job import Flow, StreamJob
from reqwatch.streaming.live_table import Snapshot

FEED_ENTRY = schemas.struct_of(
    feed=schemas.STRING,
    feed_rank=schemas.INT,
    feed_time=schemas.TIMESTAMP,
    client_ip=schemas.STRING,
    endpoint=schemas.STRING,
    status_code=schemas.INT,
    response_time_ms=schemas.INT,
    attack_type=schemas.STRING,
    severity=schemas.STRING,
    clock_label=schemas.STRING,
    feed_value=schemas.LONG,
)


@dataclass
class DashboardFeeds(StreamJob):
    """Refreshes the three feeds on each trigger. They can be read while the job runs.

    The request feeds accept arbitrarily late data and need no state beyond their previous version. An alert in an open
    window may still be retracted, so the job retains all open alerts plus enough closed ones to fill the feed.
    """

    def __post_init__(self) -> None:
        self._request_feeds = Snapshot(
            self.spark, f"{self.folder}/request-feeds", FEED_ENTRY
        )
        self._alert_feed = Snapshot(self.spark, f"{self.folder}/alert-feed", FEED_ENTRY)
        self.contenders = Snapshot(
            self.spark, f"{self.folder}/contenders", schemas.ALERT
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        events = parse_valid_events(messages)
        return [
            Flow(
                "requests",
                events.select(*dashboard.LOG_FEED_COLUMNS),
                self._store_requests,
            ),
            build_suspect_windows_flow(events, self.settings, self._store_alerts),
        ]

    def _store_requests(self, requests: DataFrame, write_id: str) -> None:
        self._request_feeds.update(partial(_update_request_feeds, requests), write_id)

    def _store_alerts(self, windows: DataFrame, write_id: str) -> None:
        def merge_candidates(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(windows, schemas.WINDOW_KEY, "anti")
            cutoff = existing.select(
                shift_time(F.max("window_start"), -self.settings.windowing.lateness)
            ).scalar()
            closed = unchanged.filter(F.col("window_end") <= cutoff).orderBy(
                F.desc("window_start"), "client_ip"
            )
            return (
                filter_alert_windows(windows, self.settings.rules)
                .unionByName(unchanged.filter(F.col("window_end") > cutoff))
                .unionByName(closed.limit(dashboard.RECENT_ALERTS))
            )

        self.contenders.update(merge_candidates, write_id)
        recent_alerts = dashboard.recent_alerts(self.contenders.read())
        self._alert_feed.update(
            lambda _: _entries(
                "alerts", recent_alerts, "window_start", "headline_value"
            ),
            write_id,
        )

    def result(self) -> DataFrame:
        return self._request_feeds.read().union(self._alert_feed.read())


def _update_request_feeds(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    existing = feeds.withColumnsRenamed(
        {"feed_time": "event_timestamp", "feed_value": "request_count"}
    )
    logs = dashboard.recent_logs(
        requests.union(
            existing.filter(F.col("feed") == "logs").select(*requests.columns)
        )
    )
    counts = existing.filter(F.col("feed") == "rate").select(
        "event_timestamp", "request_count"
    )
    rate = dashboard.rate_series(
        counts.union(requests.select("event_timestamp", F.lit(1)))
    )
    rate_feed = _entries(
        "rate",
        dashboard.rank_latest_entries(rate, dashboard.RATE_POINTS),
        "minute_start",
        "request_count",
    )
    return _entries("logs", logs, "event_timestamp").union(rate_feed)


def _entries(
    feed: str, df: DataFrame, time_col: str, value_col: str = "feed_value"
) -> DataFrame:
    """Conform ``df`` to the ``FEED_ENTRY`` schema, filling missing columns with null."""
    renamed = df.withColumnsRenamed(
        {time_col: "feed_time", value_col: "feed_value"}
    ).withColumn("feed", F.lit(feed))
    return renamed.to(FEED_ENTRY)
