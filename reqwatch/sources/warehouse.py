"""The security warehouse: request archive, alert history and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import day_label
from reqwatch.functions.payloads import JSON_TIME_OPTIONS
from reqwatch.session import run_concurrently
from reqwatch.sources.tables import TableLayout, Table

# Catalog names that analysts use to query the warehouse.
DATABASE = "api_security"
LOG_TABLE = "raw_api_logs"
ALERT_TABLE = "threat_alerts"
DEAD_LETTER_TABLE = "dead_letter_events"

LOG_LAYOUT = TableLayout(
    schemas.ARCHIVED_EVENT, "parquet", "dt", {"compression": "snappy"}
)
ALERT_LAYOUT = TableLayout(schemas.ARCHIVED_ALERT, "orc", "dt")
# Unlike delimited text, JSON Lines represents nulls, empty strings and line breaks unambiguously.
DEAD_LETTER_LAYOUT = TableLayout(
    schemas.CAPTURED_DEAD_LETTER, "json", options=JSON_TIME_OPTIONS
)
LAYOUTS = {
    LOG_TABLE: LOG_LAYOUT,
    ALERT_TABLE: ALERT_LAYOUT,
    DEAD_LETTER_TABLE: DEAD_LETTER_LAYOUT,
}

# Small-file threshold for the archive (about 5 MB). Avoiding smaller files justifies a shuffle.
_SMALL_FILE_ROWS = 100_000


def with_event_date(events: DataFrame) -> DataFrame:
    """Select the event columns and add the ``dt`` partition column, derived from ``event_timestamp``."""
    return events.select(*schemas.EVENT.names, day_label("event_timestamp").alias("dt"))


def with_alert_date(alerts: DataFrame) -> DataFrame:
    """Select the alert columns and add the ``dt`` partition column, derived from ``window_start``."""
    return alerts.select(*schemas.ALERT.names, day_label("window_start").alias("dt"))


def with_message_id(dead_letters: DataFrame) -> DataFrame:
    """Conform dead letters to the storage schema by adding a null ``message_id`` if the column is missing."""
    if "message_id" in dead_letters.columns:
        return dead_letters
    return dead_letters.withColumn("message_id", F.lit(None).cast("long"))


def _needs_date_repartition(logs: DataFrame) -> bool:
    """Return whether writing without a shuffle would produce too many small files per date partition.

    Scanning the date column is much cheaper than shuffling the entire archive unnecessarily.
    """
    rows_per_file = (
        logs.select(F.spark_partition_id().alias("task"), "dt")
        .groupBy("task", "dt")
        .count()
    )
    max_files = 2 * F.count_distinct("dt") + F.sum("count") / _SMALL_FILE_ROWS
    return bool(rows_per_file.select(F.count("*") > max_files).first()[0])


class Warehouse:
    """The log, alert and dead-letter tables, each stored at ``<root>/<table name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.logs = Table(spark, f"{root}/{LOG_TABLE}", LOG_LAYOUT)
        self.alerts = Table(spark, f"{root}/{ALERT_TABLE}", ALERT_LAYOUT)
        self.dead_letters = Table(
            spark, f"{root}/{DEAD_LETTER_TABLE}", DEAD_LETTER_LAYOUT
        )
        self.root = self.logs.path.rpartition("/")[0]

    def load(
        self,
        logs: DataFrame | None = None,
        alerts: DataFrame | None = None,
        dead_letters: DataFrame | None = None,
    ) -> None:
        """Fully overwrite each table for which a DataFrame is given."""
        load_tasks = []
        if logs is not None:
            load_tasks.append(
                lambda: self.logs.replace(logs, rebalance=_needs_date_repartition(logs))
            )
        if alerts is not None:
            load_tasks.append(lambda: self.alerts.replace(alerts))
        if dead_letters is not None:
            load_tasks.append(
                lambda: self.dead_letters.replace(with_message_id(dead_letters))
            )
        run_concurrently(self.spark, load_tasks)

    def declare(self, database: str = DATABASE) -> None:
        """Create the database and external tables if they do not exist, and register their partitions.

        Call this again after jobs add or overwrite date partitions.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(self.root)}"
        )
        for name, table in [
            (LOG_TABLE, self.logs),
            (ALERT_TABLE, self.alerts),
            (DEAD_LETTER_TABLE, self.dead_letters),
        ]:
            self._declare_table(f"{_quote_identifier(database)}.{name}", table)

    def _declare_table(self, name: str, table: Table) -> None:
        table.create()
        layout = table.layout
        # message_id only traces a dead letter back to its topic, so it is excluded from the catalog schema.
        columns = [
            f"{f.name} {f.dataType.simpleString()}"
            for f in layout.schema
            if f.name != "message_id"
        ]
        options = [
            f"{key} {_text(value)}"
            for key, value in {"path": table.path, **layout.options}.items()
        ]
        partition_clause = (
            f"PARTITIONED BY ({layout.partition})" if layout.partition else ""
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({', '.join(columns)}) "
            f"USING {layout.format} OPTIONS ({', '.join(options)}) {partition_clause}"
        )
        self.spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if layout.partition
            else f"REFRESH TABLE {name}"
        )


def summarize_catalog_tables(
    spark: SparkSession, database: str = DATABASE
) -> DataFrame:
    """Return the row count and time range per table and date, reading through the catalog."""

    def summarize_table(name: str, time_column: str) -> DataFrame:
        df = spark.table(f"{_quote_identifier(database)}.{name}")
        date = F.col("dt") if "dt" in df.columns else F.lit("ALL")
        return df.groupBy(F.lit(name).alias("table_name"), date.alias("dt")).agg(
            F.count("*").alias("row_count"),
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
        )

    return (
        summarize_table(LOG_TABLE, "event_timestamp")
        .union(summarize_table(ALERT_TABLE, "window_start"))
        .union(summarize_table(DEAD_LETTER_TABLE, "ingestion_time"))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
