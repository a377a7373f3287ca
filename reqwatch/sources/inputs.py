"""Input readers for a warehouse root or a directory with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqwatch import schemas
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.tables import Table
from reqwatch.sources.warehouse import (
    ALERT_TABLE,
    DEAD_LETTER_TABLE,
    LAYOUTS,
    LOG_TABLE,
)

# Spark's minimum input split size for a Parquet file.
_SMALLEST_SPLIT_BYTES = 4 * 2**20


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.schema(schema).options(**options).parquet(path)


class DataFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)

    def logs(self) -> DataFrame:
        """Read the archive of validated requests."""
        return self._read(LOG_TABLE, schemas.ARCHIVED_EVENT)

    def alerts(self) -> DataFrame:
        """Read the alert history, which may contain multiple versions of a window's alert."""
        return self._read(ALERT_TABLE, schemas.ARCHIVED_ALERT)

    def dead_letters(self) -> DataFrame:
        return self._read(DEAD_LETTER_TABLE, schemas.DEAD_LETTER)

    def labels(self) -> DataFrame:
        """Read the per-client traffic intervals that analysts have labeled with a scenario."""
        return self._read("attack_labels", schemas.LABEL)

    def routes(self) -> DataFrame:
        """Read the endpoints served by the gateway."""
        return self._read("api_endpoints", schemas.ROUTE)

    def profiles(self) -> DataFrame:
        """Read the named JSON config profiles."""
        return self._read("threshold_profiles", schemas.PROFILE)

    def last_date(self, table_name: str) -> DataFrame:
        """Read the latest date partition of the logs or alerts. In a warehouse, only its files are listed."""
        if table := self._in_warehouse(table_name):
            return table.read(table.partitions()[-1:])
        df = self._read(table_name, LAYOUTS[table_name].schema)
        return df.filter(F.col("dt") == df.select(F.max("dt")).scalar())

    def messages(self) -> DataFrame:
        """Read the messages retained in the raw-log topic."""
        return self._spread(self._read("log_messages", schemas.MESSAGE))

    def message_count(self) -> int:
        """Count the retained messages without reading their payloads."""
        return self._read("log_messages", schemas.MESSAGE).count()

    def message_stream(self) -> DataFrame:
        return self._spread(self._stream("log_messages", schemas.MESSAGE))

    def log_stream(self) -> DataFrame:
        return self._stream(LOG_TABLE, schemas.ARCHIVED_EVENT)

    def alert_stream(self) -> DataFrame:
        return self._stream(ALERT_TABLE, schemas.ARCHIVED_ALERT)

    def _location(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def _in_warehouse(self, table_name: str) -> Table | None:
        table_dir = f"{self.path}/{table_name}"
        return (
            Table(self.spark, table_dir, LAYOUTS[table_name])
            if table_name in LAYOUTS and self._files.exists(table_dir)
            else None
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        if table := self._in_warehouse(table_name):
            return table.read().select(*schema.names)
        return self.spark.read.schema(schema).parquet(self._location(table_name))

    def _stream(self, table_name: str, schema: StructType) -> DataFrame:
        if table := self._in_warehouse(table_name):
            return table.stream()
        return stream_parquet(self.spark, self._location(table_name), schema)

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition across all cores if there are too few input splits; parsing costs far more than a shuffle."""
        parallelism = self.spark.sparkContext.defaultParallelism
        estimated_splits = (
            self._files.size(self._location("log_messages")) / _SMALLEST_SPLIT_BYTES
        )
        return (
            messages.repartition(parallelism, "message_id")
            if 2 * estimated_splits < parallelism
            else messages
        )
