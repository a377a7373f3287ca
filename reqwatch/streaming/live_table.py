"""Versioned tables that support concurrent reads while a stream updates them.

Rows are stored in ``period=<label>/version=<number>`` folders, and readers use each period's latest version. A write
never modifies files that a planned read may reference: it adds a new version and deletes the old one only after a grace
period. Versions left by earlier runs are not cleaned up.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE, period_label, shift_time
from reqwatch.operators.history import deduplicate_alerts
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.literals import empty_df, single_row_df
from reqwatch.sources.tables import TableLayout, Table

# Retention for superseded versions. A read must finish within this time of being planned.
GRACE_SECONDS = 15 * MINUTE

# Maximum number of periods to look up by name. Beyond this, listing all partitions is cheaper.
_MAX_LOOKUP_PERIODS = 1000


class _VersionedPeriods:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, period: Column
    ):
        self.period = period
        self._spark = spark
        self._schema = schema
        self._files = HadoopFileSystem(spark, path)
        # A marker row ensures that a period's new version is written even when it has no data rows.
        self._stored = schemas.struct_of(schema, is_marker=schemas.BOOLEAN)
        table_schema = schemas.struct_of(
            self._stored, period=schemas.STRING, version=schemas.LONG
        )
        self._table = Table(
            spark,
            path,
            TableLayout(table_schema, partition="period", subfolder="version"),
        )
        self._own: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def _versions(self, periods: Iterable[str] | None = None) -> dict[str, int]:
        """Return the current version of each existing period, optionally restricted to ``periods``."""
        version_dirs = {
            period: self._files.names(self._table.folder(period))
            for period in (self._table.partitions() if periods is None else periods)
        }
        return {
            period: max(int(name.partition("=")[2]) for name in dirs)
            for period, dirs in version_dirs.items()
            if dirs
        }

    def _folders(self, versions: Mapping[str, int]) -> list[str]:
        return [
            f"{self._table.folder(period)}/version={version}"
            for period, version in versions.items()
        ]

    def _read(self, versions: Mapping[str, int]) -> DataFrame:
        if not versions:
            return empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._stored).parquet(*self._folders(versions))
        return df.filter(F.col("is_marker").isNull()).drop("is_marker")

    def _write(
        self,
        df: DataFrame,
        current_versions: Mapping[str, int],
        target_versions: Mapping[str, int],
        write_id: str,
    ) -> None:
        """Append each row to its period's target version, or to version 1 for periods not in ``target_versions``."""
        superseded = {
            period: version
            for period, version in current_versions.items()
            if target_versions[period] != version
        }
        df = df.withColumns(
            {"period": self.period, "is_marker": F.lit(None).cast("boolean")}
        )
        if superseded:
            markers = single_row_df(self._spark).select(
                F.explode(F.lit(list(superseded))).alias("period")
            )
            df = df.unionByName(
                markers.withColumn("is_marker", F.lit(True)), allowMissingColumns=True
            )
        version_map = F.from_json(
            F.lit(json.dumps(target_versions)), "map<string, long>"
        )
        self._table.append(
            df.withColumn(
                "version", F.coalesce(version_map[F.col("period")], F.lit(1))
            ),
            write_id,
        )
        self._own |= {*self._folders(target_versions)} - {
            *self._folders(current_versions)
        }

        now = time.monotonic()
        self._superseded.extend(
            (now, folder) for folder in self._folders(superseded) if folder in self._own
        )
        while self._superseded and self._superseded[0][0] + GRACE_SECONDS <= now:
            _, folder = self._superseded.popleft()
            self._files.remove(folder)
            self._own.remove(folder)

    def _update(
        self,
        periods: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        write_id: str,
    ) -> None:
        if not self._table.has_stored(write_id):
            current_versions = self._versions(periods)
            target_versions = {
                period: current_versions.get(period, 0) + 1 for period in periods
            }
            self._write(
                transform(self._read(current_versions)),
                current_versions,
                target_versions,
                write_id,
            )


class Snapshot(_VersionedPeriods):
    """A small table that is fully rewritten on each trigger."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, F.lit("all"))

    def read(self) -> DataFrame:
        return self._read(self._versions(["all"]))

    def update(
        self, transform: Callable[[DataFrame], DataFrame], write_id: str
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to it. Idempotent per ``write_id``."""
        self._update(["all"], transform, write_id)


class LiveTable(_VersionedPeriods):
    """A table partitioned by its ``time`` column into intervals of ``period`` seconds.

    Each trigger rewrites only the affected partitions, so its cost does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: int,
        time: str = "window_start",
    ):
        super().__init__(spark, path, schema, period_label(time, period))

    def periods(self) -> list[str]:
        """Run table recovery and return all periods in time order. Intended for writers about to call ``update``."""
        self._table.recover()
        return self._table.partitions()

    def periods_of(self, df: DataFrame) -> list[str]:
        return sorted(
            period for (period,) in df.select(self.period).distinct().collect()
        )

    def read(self, periods: list[str] | None = None) -> DataFrame:
        return self._read(self._versions(periods))

    def update(
        self,
        periods: list[str],
        transform: Callable[[DataFrame], DataFrame],
        write_id: str,
    ) -> None:
        """Overwrite ``periods`` with the result of applying ``transform`` to their rows. Idempotent per ``write_id``.

        Output rows must belong to ``periods`` or to periods that do not exist yet.
        """
        self._update(periods, transform, write_id)

    def upsert(
        self,
        changes: DataFrame,
        write_id: str,
        new_rows: DataFrame | None = None,
        key: Sequence[str] = schemas.WINDOW_KEY,
    ) -> list[str]:
        """Replace the rows whose keys appear in ``changes`` with ``new_rows``, and return the affected periods.

        ``new_rows`` defaults to ``changes``. A changed key with no row in ``new_rows`` is deleted.
        """
        new_rows = changes if new_rows is None else new_rows
        periods = self.periods_of(changes)
        self.update(
            periods,
            lambda existing: new_rows.unionByName(_anti_join(existing, changes, key)),
            write_id,
        )
        return periods


def _anti_join(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    return existing.join(
        changes, [existing[name].eqNullSafe(changes[name]) for name in key], "anti"
    )


class UpdateLog(_VersionedPeriods):
    """A merge-on-read table for client window data that is too large to rewrite on each trigger.

    While a period is open, updates are appended to version 0 and readers select each window's latest row by
    ``total_requests``. The period closes once a window starts ``open_seconds`` after its end, and is then compacted to
    its final rows. The file count therefore scales with the number of periods rather than triggers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: int,
        open_seconds: int,
    ):
        super().__init__(spark, path, schema, period_label("window_start", period))
        self._seconds = period
        self._first_open = period_label(
            shift_time(F.max("window_start"), -open_seconds), period
        )
        self._open: set[str] | None = None

    def append(self, windows: DataFrame, write_id: str) -> None:
        if self._table.has_stored(write_id):
            return
        if self._open is None:
            self._open = {
                period for period, version in self._versions().items() if version == 0
            }
        cutoff_by_period = dict(
            windows.groupBy(self.period).agg(self._first_open).collect()
        )
        periods = self._open | cutoff_by_period.keys()
        first_open = max(cutoff_by_period.values(), default="")
        current_versions = self._versions(periods)
        closed_periods = {
            period
            for period in periods
            if period < first_open or current_versions.get(period)
        }
        superseded = {
            period: version
            for period, version in current_versions.items()
            if period in closed_periods
        }
        if superseded:
            needs_compaction = self.period.isin(*superseded)
            compacted = deduplicate_alerts(
                self._read(superseded).unionByName(windows.filter(needs_compaction))
            )
            windows = compacted.unionByName(windows.filter(~needs_compaction))
        target_versions = {
            period: current_versions.get(period, 0) + (period in closed_periods)
            for period in periods
        }
        self._write(windows, current_versions, target_versions, write_id)
        self._open = periods - closed_periods

    def latest(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the latest row per window and client.

        Passing both bounds prunes partitions by window start. Rows outside the bounds may still be returned.
        """
        versions = self._versions(
            self._periods_between(start, end) if start and end else None
        )
        compacted = self._read(
            {period: version for period, version in versions.items() if version > 0}
        )
        uncompacted = self._read(
            {period: version for period, version in versions.items() if version == 0}
        )
        return compacted.union(deduplicate_alerts(uncompacted))

    def _periods_between(self, start: datetime, end: datetime) -> list[str] | None:
        buckets = range(
            int(start.timestamp() // self._seconds),
            int(end.timestamp() // self._seconds) + 1,
        )
        if len(buckets) > _MAX_LOOKUP_PERIODS:
            return None
        return [
            f"{datetime.fromtimestamp(bucket * self._seconds, UTC):%Y-%m-%d-%H%M%S}"
            for bucket in buckets
        ]
