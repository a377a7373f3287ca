"""Traffic metrics over sliding event-time windows.

Metrics are carried as sums that can be added up further, and turned into their final form last.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE, floor_time, time_bucket, time_bucket_start
from reqwatch.functions.numbers import (
    or_zero,
    saturate_split_sum,
    split_sum,
    truncated_quotient,
)
from reqwatch.functions.requests import is_failed_login, is_server_error
from reqwatch.settings import DEFAULTS, Windowing

SUMS = [
    "total_requests",
    "failed_logins",
    "error_5xx_count",
    "latency_sum",
    "latency_count",
    "bytes_high",
    "bytes_low",
]

# How many consecutive windows of one key are added up in the same task.
_WINDOWS_PER_BLOCK = 360


def request_sums() -> list[Column]:
    """Aggregates of requests, named ``SUMS``."""
    bytes_high, bytes_low = split_sum("bytes_sent")
    return [
        F.count("*").alias("total_requests"),
        F.count_if(is_failed_login()).alias("failed_logins"),
        F.count_if(is_server_error()).alias("error_5xx_count"),
        F.sum("response_time_ms").alias("latency_sum"),
        F.count("response_time_ms").alias("latency_count"),
        bytes_high.alias("bytes_high"),
        bytes_low.alias("bytes_low"),
    ]


def merge_partial_sums(names: Sequence[str]) -> list[Column]:
    """Aggregates that add up partial sums under their own names."""
    return [F.sum(name).alias(name) for name in names]


def metrics_from_sums() -> list[Column]:
    """The five metrics, from columns named ``SUMS``.

    The mean latency is truncated toward zero, and a size beyond 64 bits counts as the greatest that fits.
    """
    derived = {
        "avg_response_time": truncated_quotient(
            F.col("latency_sum"), F.col("latency_count")
        ).cast("int"),
        "total_bytes": saturate_split_sum(F.col("bytes_high"), F.col("bytes_low")),
    }
    return [
        derived[name].alias(name) if name in derived else F.col(name)
        for name in schemas.FEATURES
    ]


def features() -> list[Column]:
    """The five metrics as model input: all ``bigint``, with 0 for a missing one."""
    return [or_zero(name).cast("long").alias(name) for name in schemas.FEATURES]


def slice_number(windowing: Windowing) -> Column:
    """The slide-long slice of time that a request falls into. Window ``n`` begins with slice ``n``."""
    return time_bucket("event_timestamp", windowing.slide).alias("slice")


def explode_slice_windows(windowing: Windowing) -> Column:
    """Generator: the number of each window that the row's ``slice`` is part of."""
    return F.explode(
        F.sequence(F.col("slice") - (windowing.overlap - 1), "slice")
    ).alias("window")


def sliding_sums(
    events: DataFrame, keys: Sequence[str], sums: Sequence[Column], windowing: Windowing
) -> DataFrame:
    """Additive aggregates per ``keys`` and window, with ``window_start`` and ``window_end``.

    ``F.window`` would copy every request six times and shuffle the copies. Here requests are first
    reduced to one row per slice, which is what shrinks a flood, and only slices are shuffled: by key and
    block of windows, so that no group exceeds a few hundred rows, however busy its key. The sixfold
    expansion comes last, when the sums are complete, so a task holds its slices but never its windows.
    """
    slices = events.groupBy(*keys, slice_number(windowing)).agg(*sums)
    names = slices.columns[len(keys) + 1 :]
    first = F.col("slice") - (windowing.overlap - 1)
    last = F.col("slice")
    blocks = F.sequence(
        F.floor(first / _WINDOWS_PER_BLOCK), F.floor(last / _WINDOWS_PER_BLOCK)
    )
    return (
        _aggregate_window_runs(
            slices.withColumn("block", F.explode(blocks)),
            keys,
            names,
            windowing.overlap,
        )
        .withColumn("window", F.explode(F.sequence("first_window", "last_window")))
        .select(
            time_bucket_start(F.col("window"), windowing.slide).alias("window_start"),
            time_bucket_start(
                F.col("window") + windowing.overlap, windowing.slide
            ).alias("window_end"),
            *keys,
            *names,
        )
    )


def _aggregate_window_runs(
    slices: DataFrame, keys: Sequence[str], names: Sequence[str], overlap: int
) -> DataFrame:
    """The sums of each run of a block's windows, ``first_window`` to ``last_window``, that hold the same slices.

    A run begins where a slice enters the window or has just left it, so each slice opens two at most. It lasts
    until its oldest slice leaves or the next one enters.
    """
    in_order = Window.partitionBy(*keys, "block").orderBy("slice")
    block_start = F.col("block") * _WINDOWS_PER_BLOCK
    block_end = block_start + (_WINDOWS_PER_BLOCK - 1)

    def run_from(offset: int) -> Column:
        held, coming = (
            in_order.rangeBetween(start, start + overlap - 1)
            for start in (offset, offset + overlap)
        )
        last = F.least(
            F.min("slice").over(held), F.min("slice").over(coming) - overlap, block_end
        )
        return F.struct(
            # Null for windows without slices. Where one slice enters as another leaves, the run is the newcomer's.
            (F.max("slice").over(held) < F.col("slice") + overlap).alias("is_own"),
            F.greatest(F.col("slice") + offset, block_start).alias("first_window"),
            last.alias("last_window"),
            *(F.sum(name).over(held).alias(name) for name in names),
        )

    return (
        slices.select(*keys, F.array(run_from(1 - overlap), run_from(1)).alias("runs"))
        .select(*keys, F.inline("runs"))
        .filter(F.col("is_own") & (F.col("first_window") <= F.col("last_window")))
    )


def streaming_sums(
    events: DataFrame, keys: Sequence[str], sums: Sequence[Column], windowing: Windowing
) -> DataFrame:
    """``sliding_sums`` for a stream. A window's state is released once the lateness allowance is over."""
    window = F.window(
        "event_timestamp", f"{windowing.length} seconds", f"{windowing.slide} seconds"
    )
    windowed = with_watermark(events, "event_timestamp", windowing).withColumn(
        "window", window
    )
    bounds = {f"window_{bound}": F.col(f"window.{bound}") for bound in ("start", "end")}
    # The window's metadata is what ties a key to the watermark.
    expiry = watermark_event_time("window.end").alias(
        "expiry", metadata=windowed.schema["window"].metadata
    )
    return (
        windowed.select("*", expiry)
        .withColumns(bounds)
        .groupBy("expiry", *bounds, *keys)
        .agg(*sums)
        .drop("expiry")
    )


def with_watermark(stream: DataFrame, time: str, windowing: Windowing) -> DataFrame:
    return stream.withWatermark(time, f"{windowing.lateness} seconds")


def watermark_event_time(time: Column | str) -> Column:
    """``time`` as the watermark should see it.

    A new stream's watermark is the epoch. Rows from a reset clock, dated then or earlier, would be dropped
    as late even from the very first batch.
    """
    return F.greatest(time, F.timestamp_seconds(F.lit(1)))


def window_metrics(
    events: DataFrame,
    windowing: Windowing = DEFAULTS.windowing,
    keys: Sequence[str] = ("client_ip",),
) -> DataFrame:
    """The five metrics for every window in which a key has requests, of a batch or a stream."""
    totals = (streaming_sums if events.isStreaming else sliding_sums)(
        events, keys, request_sums(), windowing
    )
    return totals.select("window_start", "window_end", *keys, *metrics_from_sums())


def window_metrics_between(
    logs: DataFrame,
    start: datetime | None,
    end: datetime | None,
    windowing: Windowing = DEFAULTS.windowing,
) -> DataFrame:
    """``window_metrics`` of an archive for the windows that start in ``[start, end)``; None leaves a side open.

    A filter on ``window_start`` never reaches the scan, so it is restated on request time and date folder.
    """
    wanted = F.lit(True)
    if start is not None:
        logs = logs.filter(
            (F.col("event_timestamp") >= start)
            & (F.col("dt") >= _to_partition_date(start))
        )
        wanted &= F.col("window_start") >= start
    if end is not None:
        reach = end + timedelta(seconds=windowing.length)
        logs = logs.filter(
            (F.col("event_timestamp") < reach)
            & (F.col("dt") <= _to_partition_date(reach))
        )
        wanted &= F.col("window_start") < end
    return window_metrics(logs, windowing).filter(wanted)


def _to_partition_date(instant: datetime) -> str:
    return instant.astimezone(UTC).date().isoformat()


def compute_minute_samples(
    events: DataFrame, lateness: int = DEFAULTS.windowing.lateness
) -> DataFrame:
    """``features`` per client and minute with requests. Unlike sliding windows, samples share no request."""
    if events.isStreaming:
        totals = streaming_sums(
            events, ["client_ip"], request_sums(), Windowing(MINUTE, MINUTE, lateness)
        )
    else:
        minute = floor_time("event_timestamp", MINUTE).alias("window_start")
        totals = events.groupBy(minute, "client_ip").agg(*request_sums())
    return totals.select(*schemas.WINDOW_KEY, *metrics_from_sums()).select(
        *schemas.WINDOW_KEY, *features()
    )
