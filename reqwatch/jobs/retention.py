"""Log retention: roll up expired partitions of the request archive into hourly summaries per client.

A partition is summarised before it is deleted. Each summary records one of its source files and is ignored while
that file is still in the archive, so a run that fails between the two steps does not double count.
Late-arriving requests for an expired date are summarised by the next run and added to the existing summaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import HOUR, floor_time
from reqwatch.operators.windows import (
    SUMS,
    merge_partial_sums,
    metrics_from_sums,
    request_sums,
)
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.tables import TableLayout, Table
from reqwatch.sources.warehouse import Warehouse

SUMMARY_TABLE = "hourly_traffic"

_GROUP_KEY_SCHEMA = schemas.struct_of(
    dt=schemas.STRING, hour_start=schemas.TIMESTAMP, client_ip=schemas.STRING
)
_SUMMARY_SCHEMA = schemas.struct_of(
    _GROUP_KEY_SCHEMA, **dict.fromkeys(SUMS, schemas.LONG), made_from=schemas.STRING
)


class IncompleteSummaryError(RuntimeError):
    """Raised when a date's stored summaries do not match its request count in the archive."""


def expire_logs(warehouse: Warehouse, cutoff_date: date) -> None:
    """Replace partitions before ``cutoff_date`` with summaries. Rerun a failed run to completion before compacting."""
    archive = warehouse.logs
    summaries = _get_summary_table(warehouse)
    archive.recover()
    expired_dates = [
        day for day in archive.partitions() if day < cutoff_date.isoformat()
    ]
    if not expired_dates:
        return
    files = _list_files_by_date(archive, expired_dates)
    requests = archive.read(expired_dates)
    first_file_by_date = F.map_from_arrays(
        F.lit(list(files)), F.lit([min(names, default="") for names in files.values()])
    )
    new_summaries = _aggregate_hourly(requests).withColumn(
        "made_from", first_file_by_date[F.col("dt")]
    )
    summaries.update(
        lambda existing: existing.filter(~_is_pending(files)).unionByName(
            new_summaries
        ),
        expired_dates,
    )

    summary_counts = (
        summaries.read(expired_dates)
        .filter(_is_pending(files))
        .groupBy("dt")
        .sum("total_requests")
    )
    if dict(summary_counts.collect()) != dict(requests.groupBy("dt").count().collect()):
        raise IncompleteSummaryError(
            f"{summaries.path} does not account for all requests; nothing was removed"
        )
    archive.replace(requests.limit(0), expired_dates, based_on=requests)


def traffic_history(warehouse: Warehouse) -> DataFrame:
    """Return the five metrics per date partition, hour and client. ``held_in`` is the source: summary or archive."""
    archive = warehouse.logs
    summaries = _get_summary_table(warehouse)
    overlapping_dates = sorted({*archive.partitions()} & {*summaries.partitions()})
    committed = summaries.read().filter(
        ~_is_pending(_list_files_by_date(archive, overlapping_dates))
    )

    def select_metrics(sums: DataFrame, source: str) -> DataFrame:
        return sums.select(
            *_GROUP_KEY_SCHEMA.names,
            F.lit(source).alias("held_in"),
            *metrics_from_sums(),
        )

    summary_metrics = select_metrics(
        committed.groupBy(*_GROUP_KEY_SCHEMA.names).agg(*merge_partial_sums(SUMS)),
        "summary",
    )
    return summary_metrics.union(
        select_metrics(_aggregate_hourly(archive.read()), "archive")
    )


def _get_summary_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark,
        f"{warehouse.root}/{SUMMARY_TABLE}",
        TableLayout(_SUMMARY_SCHEMA, partition="dt"),
    )


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    hour = floor_time("event_timestamp", HOUR).alias("hour_start")
    return requests.groupBy("dt", hour, "client_ip").agg(*request_sums())


def _list_files_by_date(archive: Table, days: list[str]) -> dict[str, list[str]]:
    filesystem = HadoopFileSystem(archive.spark, archive.path)
    return {day: filesystem.names(archive.folder(day)) for day in days}


def _is_pending(archive_files: Mapping[str, list[str]]) -> Column:
    """Return whether a summary's source file is still among ``archive_files``."""
    paths = [f"{day}/{name}" for day, names in archive_files.items() for name in names]
    return F.concat_ws("/", "dt", "made_from").isin(paths)
