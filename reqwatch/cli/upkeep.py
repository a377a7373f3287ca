"""Warehouse maintenance and model training commands. Tables do not support concurrent writers."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reqwatch.cli.options import Command, UsageError
from reqwatch.functions.payloads import request_envelope
from reqwatch.jobs import maintenance, retention
from reqwatch.jobs.models import BaselineStore, ForestStore
from reqwatch.operators.windows import window_metrics
from reqwatch.settings import Settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.topics import open_topic
from reqwatch.sources.warehouse import Warehouse, summarize_catalog_tables

log = logging.getLogger(__name__)


def load(spark: SparkSession, data: str, warehouse: str) -> None:
    """Overwrite a warehouse with the logs, alerts and dead letters from a data folder."""
    inputs = DataFolder(spark, data)
    Warehouse(spark, warehouse).load(
        inputs.logs(), inputs.alerts(), inputs.dead_letters()
    )


def declare(spark: SparkSession, warehouse: str, database: str, rows: int) -> None:
    """Create the database and its external tables if missing, and register their date partitions."""
    Warehouse(spark, warehouse).declare(database)
    summarize_catalog_tables(spark, database).orderBy("table_name", "dt").show(
        rows, truncate=False
    )


def backfill(
    spark: SparkSession,
    warehouse: str,
    first_day: date | None,
    last_day: date | None,
    settings: Settings,
) -> None:
    """Overwrite the alerts in a date range with alerts recomputed from the archive.

    Omitted bounds default to the first and last archived dates, so alerts whose logs have expired are preserved.
    """
    tables = Warehouse(spark, warehouse)
    dates = _list_archived_dates(tables, first_day, last_day)
    first_day = first_day or date.fromisoformat(dates[0])
    last_day = last_day or date.fromisoformat(dates[-1])
    maintenance.backfill_alerts(
        tables.logs.read(), tables.alerts, first_day, last_day, settings
    )
    log.info("replaced the alerts from %s to %s", first_day, last_day)


def merge_alerts(spark: SparkSession, warehouse: str, settings: Settings) -> None:
    """Upsert recomputed alerts into the alert table, leaving one row per window and client."""
    tables = Warehouse(spark, warehouse)
    merged_df = maintenance.merge_recomputed_alerts(
        tables.logs.read(), tables.alerts, settings
    )
    merged_df.groupBy("merge_action").count().show()


def merge_logs(spark: SparkSession, source: str, warehouse: str, rows: int) -> None:
    """Replay a topic and insert the requests that are missing from the archive."""
    counts_df = maintenance.merge_replayed_logs(
        open_topic(spark, source).read(), Warehouse(spark, warehouse).logs
    )
    counts_df.orderBy("dt").show(rows)


def compact(
    spark: SparkSession,
    warehouse: str,
    first_day: date | None,
    last_day: date | None,
    rows: int,
) -> None:
    """Compact the archive partitions in a date range into a few large files, deduplicating retried requests."""
    tables = Warehouse(spark, warehouse)
    tables.logs.recover()
    maintenance.compact_logs(
        _read_logs_between(tables, first_day, last_day), tables.logs
    ).orderBy("dt").show(rows)


def expire(spark: SparkSession, warehouse: str, first_kept: date) -> None:
    """Replace expired archive partitions with hourly rollups per client."""
    retention.expire_logs(Warehouse(spark, warehouse), first_kept)


def replay_dead_letters(spark: SparkSession, warehouse: str, output: str) -> None:
    """Revalidate dead letters and write both recovered and still-invalid records to a separate warehouse."""
    source = Warehouse(spark, warehouse)
    target = Warehouse(spark, output)
    if target.root == source.root:
        raise UsageError(
            "--output must not be the warehouse itself: its tables are replaced"
        )
    outcomes_df = maintenance.replay_dead_letters(
        source.dead_letters.read(), target.logs, target.dead_letters
    )
    outcomes_df.groupBy("outcome").count().show(truncate=False)


def publish(
    spark: SparkSession,
    warehouse: str,
    topic: str,
    first_day: date | None,
    last_day: date | None,
) -> None:
    """Publish the archived logs in a date range to a topic, in the gateway's format.

    Dates are published in order, so a failed run can be resumed from the date after the last one logged.
    """
    tables = Warehouse(spark, warehouse)
    target = open_topic(spark, topic)
    for day in _list_archived_dates(tables, first_day, last_day):
        target.publish(tables.logs.read([day]), request_envelope())
        log.info("published %s", day)


def train_forest(
    spark: SparkSession,
    warehouse: str,
    models: str,
    first_day: date | None,
    last_day: date | None,
    settings: Settings,
) -> None:
    """Train an isolation forest on the archived logs in a date range and save it as the next version."""
    logs_df = _read_logs_between(Warehouse(spark, warehouse), first_day, last_day)
    store = ForestStore(spark, models)
    store.train(window_metrics(logs_df, settings.windowing), settings)
    log.info("saved forest version %d", store.latest_version())


def learn_baselines(
    spark: SparkSession,
    warehouse: str,
    baselines: str,
    first_day: date | None,
    last_day: date | None,
) -> None:
    """Compute client baselines from the archived logs in a date range and save them as the next version."""
    BaselineStore(spark, baselines).learn(
        _read_logs_between(Warehouse(spark, warehouse), first_day, last_day)
    )


def _list_archived_dates(
    tables: Warehouse, first_day: date | None, last_day: date | None
) -> list[str]:
    dates = maintenance.list_date_partitions(tables.logs, first_day, last_day)
    if not dates:
        raise UsageError(f"{tables.logs.path} holds no requests for these dates")
    return dates


def _read_logs_between(
    tables: Warehouse, first_day: date | None, last_day: date | None
) -> DataFrame:
    return tables.logs.read(_list_archived_dates(tables, first_day, last_day))


COMMANDS = [
    Command(load),
    Command(declare),
    Command(backfill),
    Command(merge_alerts),
    Command(merge_logs),
    Command(compact),
    Command(expire),
    Command(replay_dead_letters),
    Command(publish),
    Command(train_forest),
    Command(learn_baselines),
]
