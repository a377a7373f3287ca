"""Entry points for the warehouse jobs. Each runs on a working copy, so the input data is never modified."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reqwatch.jobs import maintenance, reports, retention
from reqwatch.operators import history
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import get_persistent_dir, create_scratch_dir
from reqwatch.sources.warehouse import DATABASE, Warehouse, summarize_catalog_tables


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables, register them in the catalog and return row counts by table and date.

    A data directory always maps to the same working copy and database, so a rerun reuses and reloads them.
    """
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(
        spark,
        get_persistent_dir(
            spark,
            "warehouse",
            HadoopFileSystem(spark, source.path).qualified(source.path),
        ),
    )
    database = f"{DATABASE}_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    warehouse.load(source.logs(), source.alerts(), source.dead_letters())
    warehouse.declare(database)
    return summarize_catalog_tables(spark, database)


def forensic_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the six standard warehouse reports and return the totals for each."""
    source = DataFolder(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(source.logs(), source.alerts())
    return reports.report_totals(
        reports.save_reports(warehouse, create_scratch_dir(spark, "reports"))
    )


def backfill_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill alerts from the archive for a date range (all dates by default) and return the alert table."""
    alert_table = _create_scratch_warehouse(spark).alerts
    maintenance.backfill_alerts(
        DataFolder(spark, data_dir).logs(), alert_table, first_day, last_day, settings
    )
    return alert_table.read()


def merge_recomputed_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert recomputed alerts into the alert history and return one row per window and client."""
    source = DataFolder(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(alerts=source.alerts())
    return maintenance.merge_recomputed_alerts(
        source.logs(), warehouse.alerts, settings
    )


def merge_replayed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replayed topic messages into the archive, skipping duplicates, and return counts by date."""
    source = DataFolder(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(logs=source.logs())
    return maintenance.merge_replayed_logs(source.messages(), warehouse.logs)


def compact_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few large files, deduplicate retried requests and return counts by date."""
    return maintenance.compact_logs(
        DataFolder(spark, data_dir).logs(), _create_scratch_warehouse(spark).logs
    )


def expire_raw_logs(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 30)
) -> DataFrame:
    """Replace archive partitions before ``day`` with rollups and return the hourly traffic history."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(logs=DataFolder(spark, data_dir).logs())
    retention.expire_logs(warehouse, day)
    return retention.traffic_history(warehouse)


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover stored dead letters that now pass validation and assign a specific rejection reason to the rest."""
    warehouse = _create_scratch_warehouse(spark)
    return maintenance.replay_dead_letters(
        DataFolder(spark, data_dir).dead_letters(),
        warehouse.logs,
        warehouse.dead_letters,
    )


def reconcile_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stored and recomputed alerts, flagging those that are missed, unsupported or mismatched."""
    source = DataFolder(spark, data_dir)
    return history.reconcile_stored_alerts(source.alerts(), source.logs(), settings)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))
