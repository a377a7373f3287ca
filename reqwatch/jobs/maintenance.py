"""Warehouse maintenance jobs. Each job is idempotent and safe to rerun after a failure."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import day_label
from reqwatch.functions.numbers import or_zero, saturating_sum
from reqwatch.operators.detection import filter_alert_windows, detect_alerts
from reqwatch.operators.history import merge_alerts
from reqwatch.operators.parsing import is_valid, parse_payloads, parse_valid_events
from reqwatch.operators.windows import window_metrics_between
from reqwatch.session import run_concurrently
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.scratch import materialize
from reqwatch.sources.tables import Table
from reqwatch.sources.warehouse import with_alert_date, with_event_date, with_message_id

RECOVERED = "RECOVERED"

# Size limits for the approx_top_k sketch used to detect retry storms.
_STORMS_PER_DATE = 100
_TRACKED_REQUESTS = 1000


def backfill_alerts(
    logs: DataFrame,
    alerts: Table,
    first_day: date | None = None,
    last_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute alerts for an inclusive date range. Pass None to leave either end unbounded.

    Overwrites every partition in the range, including those that end up with no alerts, and leaves the rest unchanged.
    Windows that span midnight also read requests from the following date.
    """
    start = first_day and datetime.combine(first_day, time(), UTC)
    end = last_day and datetime.combine(last_day + timedelta(days=1), time(), UTC)
    recomputed = filter_alert_windows(
        window_metrics_between(logs, start, end, settings.windowing), settings.rules
    )
    alerts.recover()
    alerts.replace(
        with_alert_date(recomputed), list_date_partitions(alerts, first_day, last_day)
    )


def list_date_partitions(
    table: Table, first_day: date | None, last_day: date | None
) -> list[str]:
    """List the table's date partitions within an inclusive range."""
    first = (first_day or date.min).isoformat()
    last = (last_day or date.max).isoformat()
    return [day for day in table.partitions() if first <= day <= last]


def merge_recomputed_alerts(
    logs: DataFrame, alerts: Table, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert alerts recomputed from ``logs`` into the alert history, keeping one row per window and client.

    Returns the merged table with a ``merge_action`` column. The column is persisted, but is not visible to
    readers that use the standard twelve-column schema.
    """
    target = alerts.with_columns(merge_action=schemas.STRING)
    recomputed = with_alert_date(detect_alerts(logs, settings))
    target.update(
        lambda existing: merge_alerts(existing.drop("merge_action"), recomputed)
    )
    return target.read()


def merge_replayed_logs(messages: DataFrame, archive: Table) -> DataFrame:
    """Append the requests in ``messages`` that are missing from the archive, and return row counts by date.

    Existing files are never rewritten. The full-archive scan reads only the timestamp column; entire rows are
    compared only in partitions that contain requests from the replayed dates.
    """
    archive.recover()
    replayed = materialize(with_event_date(parse_valid_events(messages)), "replayed")
    replayed_dates = [day for (day,) in replayed.select("dt").distinct().collect()]
    stats_before = materialize(
        archive.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("stored_rows"),
            F.bool_or(day_label("event_timestamp").isin(replayed_dates)).alias(
                "overlaps"
            ),
        ),
        "archive-dates",
    )
    existing = archive.read(
        day for (day,) in stats_before.filter("overlaps").select("dt").collect()
    )
    columns = schemas.EVENT.names
    inserts = materialize(
        with_event_date(replayed.select(*columns).subtract(existing.select(*columns))),
        "new-requests",
    )
    archive.append(inserts, rebalance=False)

    counts = stats_before.drop("overlaps")
    for name, df in {
        "replayed_rows": replayed,
        "inserted_rows": inserts,
        "final_rows": archive.read(),
    }.items():
        counts = counts.unionByName(
            df.select("dt", F.lit(1).alias(name)), allowMissingColumns=True
        )
    totals = {name: or_zero(F.sum(name)) for name in counts.columns[1:]}
    return counts.groupBy("dt").agg(
        totals["stored_rows"].alias("stored_rows"),
        totals["inserted_rows"].alias("inserted_rows"),
        (totals["replayed_rows"] - totals["inserted_rows"]).alias("skipped_rows"),
        totals["final_rows"].alias("final_rows"),
    )


def compact_logs(
    logs: DataFrame, archive: Table, file_rows: int = 2_000_000
) -> DataFrame:
    """Deduplicate retries in ``logs`` and rewrite its ``archive`` partitions as files of about ``file_rows`` rows.

    Rows without a request ID are always kept, since identical rows may be distinct requests. ``logs`` may be read
    from ``archive`` itself. Returns row counts by date, before and after compaction.
    """
    top_requests = F.call_function(
        "approx_top_k",
        _request_hash(),
        F.lit(_STORMS_PER_DATE),
        F.lit(_TRACKED_REQUESTS),
    )
    storms = F.filter(top_requests, lambda request: request["count"] > file_rows)[
        "item"
    ]
    stats_before = materialize(
        logs.groupBy("dt").agg(
            F.count("*").alias("rows_before"), storms.alias("storms")
        ),
        "dates",
    )
    date_stats = stats_before.collect()
    file_counts = {row.dt: math.ceil(row.rows_before / file_rows) for row in date_stats}
    compacted = in_compact_files(
        logs,
        file_counts,
        [request_hash for row in date_stats for request_hash in row.storms],
    )
    archive.replace(compacted, partitions=[], rebalance=False, based_on=logs)
    stats_after = (
        archive.read(file_counts)
        .groupBy("dt")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("client_ip").alias("client_count"),
            saturating_sum("bytes_sent").alias("total_bytes"),
        )
    )
    return stats_before.drop("storms").join(stats_after, "dt")


def in_compact_files(
    logs: DataFrame, files: Mapping[str, int], storms: Sequence[int] = ()
) -> DataFrame:
    """Repartition each date into ``files[date]`` files in one shuffle, deduplicate retries, and sort by timestamp.

    Duplicates of a request must land in the same file. ``storms`` lists the hashes of requests with too many
    duplicates for one file; these hot keys are deduplicated first. Regardless of archive size, each task handles one
    file and buffers it only once, because the timestamp sort also groups the duplicates.
    """

    def lookup_by_date(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files)), F.lit(list(values))).cast(
            "map<string, int>"
        )[F.col("dt")]

    has_request_id = F.col("request_id").isNotNull()
    if storms:
        is_hot_key = has_request_id & _request_hash().isin(*storms)
        logs = logs.filter(~is_hot_key).union(logs.filter(is_hot_key).distinct())
    # Identical rows without an ID need not be co-located, so salt them with their input partition ID.
    salted_hash = F.xxhash64(
        _request_hash(), F.when(~has_request_id, F.spark_partition_id())
    )
    file_id = (
        lookup_by_date(accumulate(files.values()))
        - 1
        - F.pmod(salted_hash, lookup_by_date(files.values()))
    )
    sort_keys = ["dt", "event_timestamp"]
    dedup_window = Window.partitionBy(
        *sort_keys, *(name for name in logs.columns if name not in sort_keys), "file"
    ).orderBy("file")
    return (
        logs.withColumn("file", file_id.cast("int"))
        .repartitionById(max(1, sum(files.values())), "file")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(~has_request_id | (F.col("copy") == 1))
        .sortWithinPartitions(*sort_keys)
        .drop("file", "copy")
    )


def _request_hash() -> Column:
    return F.xxhash64("request_id", "event_timestamp")


def replay_dead_letters(
    dead_letters: DataFrame, recovered: Table, rejected: Table
) -> DataFrame:
    """Revalidate stored dead letters against the current rules and return the ``outcome`` of each.

    Overwrites ``recovered`` with the valid records, in the log archive's layout, and ``rejected`` with the
    invalid records and their specific error reasons.
    """
    parsed = materialize(
        parse_payloads(dead_letters.withColumnRenamed("error_reason", "old_reason")),
        "replayed",
    )
    run_concurrently(
        dead_letters.sparkSession,
        [
            partial(recovered.replace, with_event_date(parsed.filter(is_valid()))),
            partial(rejected.replace, with_message_id(parsed.filter(~is_valid()))),
        ],
    )
    event_columns = ["request_id", "client_ip", "endpoint", "event_timestamp"]
    return parsed.select(
        "ingestion_time",
        "old_reason",
        F.coalesce("error_reason", F.lit(RECOVERED)).alias("outcome"),
        *(F.when(is_valid(), F.col(name)).alias(name) for name in event_columns),
    )
