"""Base classes and helpers for starting, resuming and awaiting streaming jobs."""

from __future__ import annotations

import json
import logging
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from reqwatch.functions.clock import HOUR
from reqwatch.functions.payloads import alert_envelope
from reqwatch.session import cached, is_local, run_concurrently, session_settings
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.topics import ALERT_TOPIC, FolderTopic, Topic
from reqwatch.streaming.live_table import LiveTable, UpdateLog

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "10 seconds"
# Pass instead of a trigger interval to process all available data as one backlog, then stop.
AVAILABLE_NOW = "available-now"

_STATE_SETTINGS = {
    # Each client has about 66 open windows, too much state for the JVM heap at scale.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No flow chains aggregations, and allowing it makes Spark filter late rows against a stale watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

# A task's state store holds three copies of each window updated in a batch, about 600 bytes in total.
_WINDOWS_PER_STORE = 1_500_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_WRITE_BUFFER_CONF = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
_USUAL_BUFFER_MB, _SMALLEST_BUFFER_MB = 64, 8

# A query copies the session config on startup, so threads must not start queries concurrently.
_START_LOCK = threading.Lock()

# Writes one micro-batch under a write ID.
BatchWriter = Callable[[DataFrame, str], object]


def _get_state_settings(spark: SparkSession, min_partitions: int) -> dict[str, str]:
    """Return a query's state config. Explicit session settings take precedence, but ``min_partitions`` is enforced."""
    base_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
        # A stream cannot adapt its partition count, and Spark's default would open 200 state stores on one machine.
        base_partitions = spark.sparkContext.defaultParallelism
    defaults = dict(_STATE_SETTINGS)
    if min_partitions > base_partitions:
        # Each state store retains its write buffer between batches, so shrink the buffers as the store count grows.
        defaults[_WRITE_BUFFER_CONF] = str(
            max(
                _SMALLEST_BUFFER_MB,
                _USUAL_BUFFER_MB * base_partitions // min_partitions,
            )
        )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return missing_conf | {
        _SHUFFLE_PARTITIONS_CONF: str(max(base_partitions, min_partitions))
    }


@dataclass(frozen=True)
class Flow:
    """A streaming query definition: a DataFrame and the function that writes each of its micro-batches.

    ``store`` also receives a write ID that is stable when a batch is replayed after a failure. Each batch is
    materialized and cached first, so its state is committed regardless of what ``store`` reads. Set
    ``single_pass`` to skip this for a stateless flow whose batch is cheap to read or read only once, or when
    ``store`` materializes the batch itself.

    Set ``emits_on_close`` if rows are emitted only after the watermark passes their window. An available-now run
    then executes a final no-data batch to flush them. Other flows skip that batch and evict expired state in
    the first batch of the next run.

    ``condense`` receives a batch and its watermark, and reduces the batch before it is cached.
    ``on_close`` runs after ``store`` whenever the watermark advances, with the old and new watermarks and the write ID.
    """

    name: str
    rows: DataFrame
    store: BatchWriter
    mode: str = "append"
    single_pass: bool = False
    emits_on_close: bool = False
    condense: Callable[[DataFrame, datetime | None], DataFrame] | None = None
    on_close: Callable[[datetime | None, datetime, str], object] | None = None

    def start(
        self, folder: str, trigger: str, min_partitions: int = 1
    ) -> StreamingQuery:
        spark = self.rows.sparkSession
        is_available_now = trigger == AVAILABLE_NOW
        trigger_options = (
            {"availableNow": True} if is_available_now else {"processingTime": trigger}
        )
        checkpoint = f"{folder}/checkpoints/{self.name}"
        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(
            partial(self._process, checkpoint)
        )
        no_data_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.emits_on_close or not is_available_now
            )
        }
        with _START_LOCK, session_settings(
            spark, _get_state_settings(spark, min_partitions) | no_data_conf
        ):
            return writer.trigger(**trigger_options).start(
                checkpointLocation=checkpoint
            )

    def _process(self, checkpoint: str, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_id = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        get_watermark = partial(_read_batch_watermark, spark, checkpoint)
        # Spark disables adaptive query execution for stateful queries, but the work below is plain batch processing.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            self._store_batch(
                (
                    self.condense(batch, get_watermark(batch_id))
                    if self.condense
                    else batch
                ),
                write_id,
            )
            if self.on_close and (previous := get_watermark(batch_id - 1)) != (
                current := get_watermark(batch_id)
            ):
                self.on_close(previous, current, write_id)

    def _store_batch(self, batch: DataFrame, write_id: str) -> None:
        if self.single_pass:
            self.store(batch, write_id)
            return
        with cached(batch):
            if batch.count():
                self.store(batch, write_id)


def _read_batch_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> datetime | None:
    """Read a batch's watermark from the offset log. Spark logs it before the batch runs, so it is stable on replay."""
    if batch_id <= 0:
        return None
    _, metadata, *_ = (
        HadoopFileSystem(spark, checkpoint)
        .read_text(f"{checkpoint}/offsets/{batch_id}")
        .splitlines()
    )
    watermark_ms = json.loads(metadata)["batchWatermarkMs"]
    return datetime.fromtimestamp(watermark_ms / 1000, UTC) if watermark_ms else None


class LateRowReporter(StreamingQueryListener):
    """Logs a warning for every batch in which late rows were dropped by the watermark."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            watermark = progress.eventTime.get("watermark")
            log.warning(
                "batch %d dropped %d rows behind the watermark %s",
                progress.batchId,
                dropped,
                watermark,
            )

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started", event.id)

    def onQueryTerminated(self, event) -> None:
        log.info("stream %s ended", event.id)


@dataclass
class StreamJob(ABC):
    """A streaming job that keeps its checkpoints and output in ``folder`` and resumes from there on restart.

    Tables updated in place are partitioned into intervals of ``period`` seconds. Short periods suit frequent
    triggers and long ones suit a large backlog. The period must not change for an existing folder.

    ``backlog`` is the maximum number of messages expected per trigger. The job opens enough state stores to keep
    the number of windows per task small. Spark fixes the number of state stores at the first start.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    period: int = HOUR
    backlog: int = field(default=0, kw_only=True)

    @abstractmethod
    def flows(self, *sources: DataFrame) -> list[Flow]:
        """Build the job's flows from its streaming ``sources``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *sources: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start all flows or none. ``trigger`` is an interval such as ``"10 seconds"``, or ``AVAILABLE_NOW``."""
        queries = []
        min_partitions = math.ceil(
            self.backlog * self.settings.windowing.overlap / _WINDOWS_PER_STORE
        )
        try:
            for flow in self.flows(*sources):
                queries.append(flow.start(self.folder, trigger, min_partitions))
        except BaseException:
            stop_all(queries)
            raise
        return queries

    def run(self, *sources: DataFrame, trigger: str = DEFAULT_TRIGGER) -> None:
        """Start the job and await termination. If one flow fails, the others are stopped and the job fails."""
        await_all(self.start(*sources, trigger=trigger))

    def drain(self, *sources: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.run(*sources, trigger=AVAILABLE_NOW)
        return self.result()

    def _live_table(
        self, name: str, schema: StructType, time: str = "window_start"
    ) -> LiveTable:
        return LiveTable(self.spark, f"{self.folder}/{name}", schema, self.period, time)

    def _update_log(self, name: str, schema: StructType) -> UpdateLog:
        open_seconds = self.settings.windowing.lateness + self.settings.windowing.length
        return UpdateLog(
            self.spark, f"{self.folder}/{name}", schema, self.period, open_seconds
        )

    def _fixed(self, name: str, initial_value: int) -> int:
        """Persist ``initial_value`` on the job's first start and return the persisted value on every start."""
        fs = HadoopFileSystem(self.spark, self.folder)
        folder = f"{self.folder}/fixed/{name}"
        if not fs.names(folder):
            fs.make_folder(f"{folder}/{initial_value}")
        return int(fs.names(folder)[0])


@dataclass(kw_only=True)
class AlertingJob(StreamJob):
    """A job that publishes alerts, by default to a topic inside its folder."""

    alert_topic: Topic | None = None

    def __post_init__(self) -> None:
        self.alert_topic = self.alert_topic or FolderTopic(
            self.spark, f"{self.folder}/{ALERT_TOPIC}"
        )

    def _publish(
        self, alerts: DataFrame, write_id: str, *other_writes: Callable[[], object]
    ) -> None:
        """Publish ``alerts`` concurrently with ``other_writes`` so that they do not block each other."""
        run_concurrently(
            self.spark,
            [
                partial(self.alert_topic.publish, alerts, alert_envelope(), write_id),
                *other_writes,
            ],
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        stop_all(running)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
