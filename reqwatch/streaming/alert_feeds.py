"""Streaming jobs that publish alerts, deduplicate them and join them with request evidence."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE, shift_time, time_bucket
from reqwatch.functions.numbers import saturating_sum
from reqwatch.functions.payloads import JSON_TIME_OPTIONS
from reqwatch.functions.requests import is_failed_login
from reqwatch.functions.rules import is_severe
from reqwatch.operators.history import deduplicate_alerts
from reqwatch.operators.spans import range_join
from reqwatch.operators.windows import (
    merge_partial_sums,
    watermark_event_time,
    with_watermark,
)
from reqwatch.session import cached, session_settings
from reqwatch.settings import Windowing
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.topics import decode_messages
from reqwatch.streaming.job import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    AlertingJob,
    Flow,
    StreamJob,
    await_all,
)

_EVIDENCE_KEY = schemas.struct_of(schemas.CLIENT_WINDOW, endpoint=schemas.STRING)
_EVIDENCE_SUMS = schemas.struct_of(
    request_count=schemas.LONG, failed_logins=schemas.LONG, total_bytes=schemas.LONG
)

# The evidence join key uses the minute modulo this value, which caps row explosion for long alert windows.
_NUM_BINS = 1024

_PREALLOCATE_CONF = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class AlertPublisher(AlertingJob):
    """Publishes alerts to a topic as JSON messages keyed by client IP."""

    def flows(self, alerts: DataFrame) -> list[Flow]:
        return [Flow("alerts", alerts, self._publish, single_pass=True)]

    def result(self) -> DataFrame:
        """Return the published messages with the main alert fields parsed from the payload."""
        alert_fields = [
            "window_start",
            "attack_type",
            "severity",
            "total_requests",
            "total_bytes",
        ]
        return (
            decode_messages(self.alert_topic.read())
            .withColumn(
                "alert", F.from_json("payload", schemas.ALERT, JSON_TIME_OPTIONS)
            )
            .select(
                "message_key", "payload", *(f"alert.{name}" for name in alert_fields)
            )
        )


@dataclass
class LatestAlerts(StreamJob):
    """Deduplicates alerts, keeping the most complete version of each regardless of arrival order."""

    def __post_init__(self) -> None:
        self._alerts = self._live_table("alerts", schemas.ARCHIVED_ALERT)

    def flows(self, alerts: DataFrame) -> list[Flow]:
        return [Flow("alerts", alerts, self._store, single_pass=True)]

    def _store(self, updates: DataFrame, write_id: str) -> None:
        periods = self._alerts.periods_of(updates)
        self._alerts.update(
            periods,
            lambda existing_df: deduplicate_alerts(existing_df.unionByName(updates)),
            write_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


@dataclass(kw_only=True)
class EvidenceMatcher(StreamJob):
    """Joins the alert and request streams to aggregate per-endpoint traffic for severe alerts.

    The join key is client IP, minute bin and salt. Salting spreads a high-volume client's requests across tasks.
    ``salts`` defaults to one per eight cores, with a minimum of four, and cannot change after the first start.

    State eviction follows the watermark of the slower stream, so neither stream loses matches by lagging. Every alert
    row counts towards the watermark, including non-severe alerts and heartbeats that have only a ``window_start``.

    Most windows in the initial backlog are closed by the backlog's own watermark, so later data cannot change them.
    A new job backfills those with a batch join, and only the open windows enter the far more expensive streaming state.
    This reads the backlog up to three times, so disable ``settles_backlog`` if requests are expensive to decode.
    """

    salts: int | None = None
    settles_backlog: bool = True

    def __post_init__(self) -> None:
        self._evidence = self._live_table(
            "evidence", schemas.struct_of(_EVIDENCE_KEY, _EVIDENCE_SUMS)
        )
        self._files = HadoopFileSystem(self.spark, self.folder)
        # An alert's event time is its window start, so add the window length to preserve the allowed lateness.
        windowing = self.settings.windowing
        self._windowing = replace(
            windowing, lateness=windowing.lateness + windowing.length
        )

    def start(
        self, *sources: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the job. The first start blocks until the backlog's closed windows have been written."""
        if (
            self.settles_backlog
            and trigger != AVAILABLE_NOW
            and not self._is_past_backlog()
        ):
            # Process the backlog in a separate run so that its filters do not hide later rows from the late-row count.
            self.run(*sources, trigger=AVAILABLE_NOW)
        elif self.settles_backlog and self._is_new():
            backlog_flow = Flow(
                "backlog", _union_streams(*sources), self._settle, single_pass=True
            )
            await_all([backlog_flow.start(self.folder, AVAILABLE_NOW)])
        # Each partition has five state stores, and RocksDB would preallocate 4 MB of disk for each, even if empty.
        with session_settings(
            self.spark,
            {_PREALLOCATE_CONF: self.spark.conf.get(_PREALLOCATE_CONF, "false")},
        ):
            return super().start(*sources, trigger=trigger)

    def flows(self, alerts: DataFrame, requests: DataFrame) -> list[Flow]:
        num_salts = self._fixed(
            "salts",
            self.salts or max(4, self.spark.sparkContext.defaultParallelism // 8),
        )
        alert_filter = _needs_evidence()
        if not self._is_past_backlog() and (
            backfill_cutoff := self._fixed("settled-until", 0)
        ):
            alert_filter &= F.col("window_end") > _timestamp_literal(backfill_cutoff)
            requests = requests.filter(
                F.col("event_timestamp")
                >= _timestamp_literal(self._fixed("open-from", 0))
            )
        matches = (
            _bin_and_salt_requests(requests, self._windowing, num_salts)
            .join(
                _bin_and_salt_alerts(alerts, alert_filter, self._windowing, num_salts),
                ["client_ip", "cell", "salt"],
            )
            .filter(F.col("time").between(F.col("opens"), F.col("closes")))
        )
        return [
            Flow(
                "matches", matches, self._store, condense=_compute_incremental_evidence
            )
        ]

    def _is_new(self) -> bool:
        """Return whether the job directory has no record of a completed backfill or a started streaming join."""
        return not any(
            self._files.names(f"{self.folder}/fixed/{name}")
            for name in ("settled-until", "salts")
        )

    def _is_past_backlog(self) -> bool:
        """Return whether the join has committed a micro-batch, after which its watermark drops backfilled windows."""
        return bool(self._files.names(f"{self.folder}/checkpoints/matches/commits"))

    def _settle(self, backlog: DataFrame, write_id: str) -> None:
        """Backfill evidence for windows that end at or before the watermark produced by the first micro-batch."""
        if not self._is_new():
            return
        # Let AQE use a shuffled hash join if the window partitions are small enough, to avoid sorting the requests.
        hash_join_conf = {
            _HASH_JOIN_THRESHOLD_CONF: self.spark.conf.get(_PARTITION_SIZE_CONF)
        }
        with session_settings(backlog.sparkSession, hash_join_conf), cached(
            _get_windows_and_max_event_times(backlog)
        ) as windows:
            max_event_times = windows.select(
                F.max("alert_clock"), F.max("request_clock")
            ).first()
            watermark = max(
                0,
                min(seconds or 0 for seconds in max_event_times)
                - self._windowing.lateness,
            )
            if watermark:
                is_closed = F.col("window_end") <= _timestamp_literal(watermark)
                # An alert may still arrive for any window that spans the watermark.
                earliest_open_start = F.least(
                    F.min("window_start"),
                    _timestamp_literal(watermark - self._windowing.length),
                )
                self._fixed(
                    "open-from",
                    windows.filter(~is_closed)
                    .select(F.unix_seconds(earliest_open_start))
                    .first()[0],
                )
                requests = backlog.filter(
                    F.col("event_timestamp") < _timestamp_literal(watermark)
                )
                self._evidence.update(
                    [],
                    lambda _: _compute_full_evidence(
                        windows.filter(is_closed), requests
                    ),
                    write_id,
                )
        self._fixed("settled-until", watermark)

    def _store(self, evidence: DataFrame, write_id: str) -> None:
        periods = self._evidence.periods_of(evidence)
        self._evidence.update(
            periods,
            lambda existing_df: _aggregate_evidence(existing_df.unionByName(evidence)),
            write_id,
        )

    def result(self) -> DataFrame:
        return self._evidence.read()


def _timestamp_literal(seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(seconds))


def _needs_evidence() -> Column:
    return is_severe() & (F.col("window_start") < F.col("window_end"))


def _request_evidence_columns() -> list[Column]:
    """Return the per-request metric columns that are summed into evidence totals."""
    return [
        F.lit(1).alias("request_count"),
        F.when(is_failed_login(), 1).otherwise(0).alias("failed_logins"),
        F.col("bytes_sent").alias("total_bytes"),
    ]


def _union_streams(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Union alerts and requests. As in the join, requests with a null client IP do not advance the watermark."""
    alerts = alerts.select(*schemas.CLIENT_WINDOW.names, "severity")
    requests = requests.select(
        "client_ip", "event_timestamp", "endpoint", "status_code", "bytes_sent"
    )
    return alerts.unionByName(
        requests.dropna(subset="client_ip"), allowMissingColumns=True
    )


def _get_windows_and_max_event_times(backlog: DataFrame) -> DataFrame:
    """Return each stream's maximum event time, in epoch seconds, per window that needs evidence.

    All other rows are aggregated into a single group with null keys.
    """
    window_keys = (
        F.when(_needs_evidence(), F.col(name)).alias(name)
        for name in schemas.CLIENT_WINDOW.names
    )
    return backlog.groupBy(*window_keys).agg(
        F.unix_seconds(F.max("window_start")).alias("alert_clock"),
        F.unix_seconds(F.max("event_timestamp")).alias("request_clock"),
    )


def _compute_full_evidence(windows: DataFrame, requests: DataFrame) -> DataFrame:
    requests = requests.select(
        "client_ip", "event_timestamp", "endpoint", *_request_evidence_columns()
    )
    return _aggregate_evidence(
        range_join(requests, "event_timestamp", windows, "window_start", "window_end")
    )


def _compute_incremental_evidence(
    matches: DataFrame, watermark: datetime | None
) -> DataFrame:
    event_time = F.col("event_timestamp")
    return _aggregate_evidence(
        matches.filter(
            (event_time >= F.col("window_start")) & (event_time < F.col("window_end"))
        )
    )


def _aggregate_evidence(evidence: DataFrame) -> DataFrame:
    aggregates = [
        *merge_partial_sums(["request_count", "failed_logins"]),
        saturating_sum("total_bytes").alias("total_bytes"),
    ]
    return evidence.groupBy(*_EVIDENCE_KEY.names).agg(*aggregates)


def _bin_and_salt_alerts(
    alerts: DataFrame, alert_filter: Column, windowing: Windowing, num_salts: int
) -> DataFrame:
    """Deduplicate the windows matching ``alert_filter`` and explode each into one row per minute bin and salt.

    Spark derives state eviction for requests from the join condition on ``opens``. It evicts windows based on the
    first column with watermark metadata, which is ``closes``.
    """
    watermarked_alerts = with_watermark(
        alerts.withColumn("opens", watermark_event_time("window_start")),
        "opens",
        windowing,
    )
    watermark_metadata = watermarked_alerts.schema["opens"].metadata
    first_minute = time_bucket("window_start", MINUTE)
    last_minute = time_bucket(shift_time("window_end", micros=-1), MINUTE)
    return (
        # Filter with a generator expression, because a plain predicate would be pushed down below the watermark.
        watermarked_alerts.select(
            F.inline(
                F.when(alert_filter, F.array(F.struct(*schemas.CLIENT_WINDOW.names)))
            )
        )
        .select(
            watermark_event_time("window_end").alias(
                "closes", metadata=watermark_metadata
            ),
            "*",
        )
        .dropDuplicates()
        .select(
            "*",
            watermark_event_time("window_start").alias(
                "opens", metadata=watermark_metadata
            ),
        )
        .withColumn(
            "minute",
            F.explode(
                F.sequence(
                    first_minute, F.least(last_minute, first_minute + (_NUM_BINS - 1))
                )
            ),
        )
        .withColumn("cell", F.pmod("minute", F.lit(_NUM_BINS)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )


def _bin_and_salt_requests(
    requests: DataFrame, windowing: Windowing, num_salts: int
) -> DataFrame:
    """Assign each request a minute bin and a salt, and apply the watermark.

    The salt includes the input partition ID, which spreads even duplicate requests and is stable across task retries.
    """
    binned_requests = requests.withColumn("split", F.spark_partition_id()).select(
        "client_ip",
        F.pmod(time_bucket("event_timestamp", MINUTE), F.lit(_NUM_BINS)).alias("cell"),
        F.pmod(
            F.hash("request_id", "event_timestamp", "split"), F.lit(num_salts)
        ).alias("salt"),
        watermark_event_time("event_timestamp").alias("time"),
        "event_timestamp",
        "endpoint",
        *_request_evidence_columns(),
    )
    return with_watermark(binned_requests, "time", windowing)
