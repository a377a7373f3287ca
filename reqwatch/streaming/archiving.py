"""Streaming jobs that ingest the raw-log topic into the warehouse. Each job's ``folder`` is the warehouse root."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.functions.clock import day_label
from reqwatch.operators.detection import detect_alerts
from reqwatch.operators.parsing import (
    dead_letters,
    is_valid,
    parse_messages,
    filter_valid,
    parse_valid_events,
)
from reqwatch.sources.warehouse import (
    ALERT_TABLE,
    DEAD_LETTER_TABLE,
    LOG_TABLE,
    Warehouse,
    with_alert_date,
    with_event_date,
)
from reqwatch.streaming.job import AlertingJob, Flow, StreamJob


class _WarehouseJob(StreamJob):
    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _archive(self, events: DataFrame, write_id: str) -> None:
        """Append requests to the archive without a shuffle; ``compact_logs`` merges the files later."""
        self.warehouse.logs.append(with_event_date(events), write_id, rebalance=False)


class LogArchiver(_WarehouseJob):
    """Appends every valid request to the archive, including late-arriving ones."""

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            Flow("logs", parse_valid_events(messages), self._archive, single_pass=True)
        ]

    def result(self) -> DataFrame:
        return self.warehouse.logs.read()


class AlertArchiver(_WarehouseJob):
    """Appends each alert once, after its window closes. Open windows remain in state for the next run."""

    def flows(self, messages: DataFrame) -> list[Flow]:
        alerts = with_alert_date(
            detect_alerts(parse_valid_events(messages), self.settings)
        )
        return [
            Flow("alerts", alerts, self.warehouse.alerts.append, emits_on_close=True)
        ]

    def result(self) -> DataFrame:
        return self.warehouse.alerts.read()


class DeadLetterCollector(_WarehouseJob):
    """Quarantines every invalid message with its raw payload, ingestion time and rejection reason."""

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [
            Flow(
                "dead-letters",
                dead_letters(parse_messages(messages)),
                self.warehouse.dead_letters.append,
            )
        ]

    def result(self) -> DataFrame:
        return self.warehouse.dead_letters.read()


@dataclass
class WarehouseLoader(_WarehouseJob, AlertingJob):
    """Runs the end-to-end pipeline: writes requests, dead letters and final alerts, and publishes the alerts."""

    def flows(self, messages: DataFrame) -> list[Flow]:
        # Only dead letters need the raw payload, so null it for valid rows to keep the cached batch small.
        invalid_payload = F.when(~is_valid(), F.col("raw_payload"))
        parsed_df = (
            parse_messages(messages)
            .withColumn("raw_payload", invalid_payload)
            .drop("payload", "message_key")
        )
        alerts = detect_alerts(parse_valid_events(messages), self.settings)
        return [
            Flow("alerts", alerts, self._store_alerts, emits_on_close=True),
            Flow("messages", parsed_df, self._store_messages),
        ]

    def _store_messages(self, parsed_df: DataFrame, write_id: str) -> None:
        self._archive(filter_valid(parsed_df), write_id)
        invalid_df = dead_letters(parsed_df)
        if not invalid_df.isEmpty():
            self.warehouse.dead_letters.append(invalid_df, write_id)

    def _store_alerts(self, alerts: DataFrame, write_id: str) -> None:
        self._publish(
            alerts,
            write_id,
            partial(self.warehouse.alerts.append, with_alert_date(alerts), write_id),
        )

    def result(self) -> DataFrame:
        """Return the row count and distinct client count per table and date."""
        warehouse = self.warehouse
        logs = warehouse.logs.read()
        alerts = warehouse.alerts.read()
        dead_letters_df = warehouse.dead_letters.read()
        combined_df = (
            logs.select(F.lit(LOG_TABLE).alias("target_table"), "dt", "client_ip")
            .union(alerts.select(F.lit(ALERT_TABLE), "dt", "client_ip"))
            .union(
                dead_letters_df.select(
                    F.lit(DEAD_LETTER_TABLE), day_label("ingestion_time"), F.lit(None)
                )
            )
        )
        return combined_df.groupBy("target_table", "dt").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("client_ip").alias("client_count"),
        )
