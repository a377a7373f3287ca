"""Guards the detector against future-dated and late events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import shift_time, time_bucket
from reqwatch.operators.parsing import is_valid, parse_messages, with_event_time
from reqwatch.session import cached
from reqwatch.sources.tables import TableLayout, Table
from reqwatch.streaming.detector import AlertDetector
from reqwatch.streaming.job import Flow

FUTURE, LATE = "FUTURE", "LATE"
MAX_SKEW_SECONDS = 10

_MESSAGE = schemas.struct_of(
    message_id=schemas.LONG,
    arrived_at=schemas.TIMESTAMP,
    client_ip=schemas.STRING,
    event_timestamp=schemas.TIMESTAMP,
    raw_payload=schemas.STRING,
)
MISTIMED = schemas.struct_of(_MESSAGE, reason=schemas.STRING, lost_windows=schemas.INT)


@dataclass(kw_only=True)
class GuardedDetector(AlertDetector):
    """An ``AlertDetector`` that writes events that missed any of their windows to a ``quarantine`` table.

    An event timestamped more than ``max_skew_seconds`` after its arrival is excluded before it can advance the
    watermark and make all other events late. A late event still counts toward its open windows. Windows and messages
    share one query, so lateness is evaluated against the same watermark that closed the windows.
    """

    max_skew_seconds: int = MAX_SKEW_SECONDS

    def __post_init__(self) -> None:
        super().__post_init__()
        self.quarantine = Table(
            self.spark, f"{self.folder}/quarantine", TableLayout(MISTIMED)
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        events = parse_messages(messages).filter(is_valid())
        windows = self._windows(events.filter(~self._is_future())).rows.select(
            F.struct("*").alias("totals")
        )
        timestamped = with_event_time(
            messages.select("message_id", "arrived_at", "payload")
        )
        combined = windows.unionByName(timestamped, allowMissingColumns=True)
        drop_on_time = self._without_punctual
        return [
            Flow(
                "guarded-windows",
                combined,
                self._store_both,
                mode="update",
                single_pass=True,
                condense=drop_on_time,
            )
        ]

    def _is_future(self) -> Column:
        return F.col("event_timestamp") > shift_time(
            "arrived_at", self.max_skew_seconds
        )

    def _without_punctual(
        self, batch: DataFrame, watermark: datetime | None
    ) -> DataFrame:
        """Drop on-time messages by timestamp alone, so only the few remaining messages are fully parsed."""
        slide = self.settings.windowing.slide
        overlap = self.settings.windowing.overlap
        slides_behind = (
            time_bucket(F.lit(watermark), slide) - time_bucket("event_timestamp", slide)
            if watermark
            else F.lit(0)
        )
        lost_windows = F.when(
            self._is_future() | (slides_behind > overlap), overlap
        ).otherwise(slides_behind)
        reason = F.when(self._is_future(), FUTURE).otherwise(LATE)
        candidates = batch.filter(
            F.col("event_timestamp").isNull() | (lost_windows > 0)
        ).drop("event_timestamp")
        classified = parse_messages(candidates).withColumns(
            {"reason": reason, "lost_windows": lost_windows.cast("int")}
        )
        is_mistimed = is_valid() & (F.col("lost_windows") > 0)
        return classified.filter(F.col("totals").isNotNull() | is_mistimed).select(
            "totals", *MISTIMED.names
        )

    def _store_both(self, batch: DataFrame, write_id: str) -> None:
        is_window = F.col("totals").isNotNull()
        with cached(batch):
            # Counting materializes the whole batch, which commits its state, and lets us skip empty writes.
            window_count, mistimed_count = batch.select(
                F.count_if(is_window), F.count_if(~is_window)
            ).first()
            if window_count:
                self._store(batch.filter(is_window).select("totals.*"), write_id)
            if mistimed_count:
                self.quarantine.append(batch.filter(~is_window), write_id)
