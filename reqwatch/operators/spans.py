"""Merging, range joins and aggregation for per-client half-open time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions.clock import DAY, HOUR, shift_time, time_bucket
from reqwatch.operators.running import with_preceding_aggregates
from reqwatch.sources.scratch import materialize

_BIN_SECONDS = 300
_NUM_BINS = 8192


def range_join(
    events: DataFrame,
    time_col: str,
    spans: DataFrame,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``events`` to the spans with the same ``client_ip`` where ``start_col <= time_col < end_col``.

    Joining on the client alone would compare all of its rows with all of its spans in one task, so five-minute
    time bins are added to the join key. Bin numbers wrap around after four weeks, which bounds how many times
    a long span is replicated. The range condition keeps the result exact.
    """
    first_bin = time_bucket(start_col, _BIN_SECONDS)
    last_bin = time_bucket(shift_time(end_col, micros=-1), _BIN_SECONDS)
    binned_spans = (
        spans.filter(F.col(start_col) < F.col(end_col))
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(first_bin, F.least(last_bin, first_bin + (_NUM_BINS - 1)))
            ),
        )
        .withColumnRenamed("client_ip", "_span_client")
    )
    join_conditions = [
        F.col("client_ip") == F.col("_span_client"),
        F.pmod(time_bucket(time_col, _BIN_SECONDS), F.lit(_NUM_BINS))
        == F.pmod("_cell", F.lit(_NUM_BINS)),
        F.col(time_col) >= F.col(start_col),
        F.col(time_col) < F.col(end_col),
    ]
    return events.join(binned_spans, join_conditions, how).drop("_span_client", "_cell")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge overlapping or adjacent spans per key, computing ``aggregates`` over each merged group."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.col("_reach").isNull() | (F.col(start_col) > F.col("_reach"))
    return (
        spans.withColumn("_reach", previous_max_end)
        .withColumn(
            "_chain", F.max(F.when(is_group_start, F.col(start_col))).over(window_spec)
        )
        .groupBy(*keys, "_chain")
        .agg(F.max(end_col).alias(end_col), *aggregates)
        .withColumnRenamed("_chain", start_col)
    )


def merge_spans_by_day(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``merge_spans`` within each day, then across days, to keep partitions small for long histories.

    ``aggregates`` are reapplied to their own output, so each must be aliased to its input column name.
    """
    daily = merge_spans(
        spans.withColumn("_day", time_bucket(start_col, DAY)),
        [*keys, "_day"],
        start_col,
        end_col,
        aggregates,
    )
    return merge_spans(daily, keys, start_col, end_col, aggregates)


def filter_nonempty_windows(alerts: DataFrame) -> DataFrame:
    """Return the alerts whose window has a positive duration."""
    return alerts.filter(F.col("window_end") > F.col("window_start"))


def get_alerted_spans(alerts: DataFrame, *keys: str) -> DataFrame:
    """Merge alert windows into disjoint spans per client and any additional ``keys``."""
    keys = ["client_ip", *keys]
    bounds = ["window_start", "window_end"]
    return merge_spans_by_day(
        filter_nonempty_windows(alerts).select(*keys, *bounds).distinct(), keys, *bounds
    )


def split_at_boundaries(
    spans: DataFrame, start_col: str, end_col: str, **weights: Column
) -> DataFrame:
    """Split each client's overlapping spans into disjoint segments ``[span_start, span_end)``.

    Each segment has a ``depth`` (the number of spans covering it) and the sum of each of their ``weights``.
    A request then matches at most one segment, however many spans overlap.
    """
    weights = {"depth": F.lit(1), **weights}
    delta_cols = {name: f"_{name}_change" for name in weights}
    boundaries = (
        _explode_boundaries(spans, start_col, end_col)
        .groupBy("client_ip", "span_end")
        .agg(
            *(
                F.sum(F.col("_opens") * weights[name]).alias(delta_col)
                for name, delta_col in delta_cols.items()
            )
        )
        .withColumn("_hour", time_bucket("span_end", HOUR))
    )
    previous_boundary = {"span_start": "span_end"}
    segments = with_preceding_aggregates(
        boundaries,
        ["client_ip"],
        ["span_end"],
        ["_hour"],
        sums=delta_cols,
        maxima=previous_boundary,
    )
    return segments.filter(F.col("depth") > 0).select(
        "client_ip", "span_start", "span_end", *weights
    )


def aggregate_within_spans(
    events: DataFrame,
    time_col: str,
    spans: DataFrame,
    start_col: str,
    end_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute additive integer ``aggregates`` over the ``events`` in each distinct, non-empty span.

    Events are aggregated once per segment from ``split_at_boundaries``. A span's total is the client's running
    total at its end minus that at its start, so the cost does not depend on how many spans overlap.
    """
    span_keys = ["client_ip", start_col, end_col]
    segment_keys = ["client_ip", "span_end"]
    spans = spans.select(*span_keys).distinct()
    # Materialize the segments so the planner knows their size when deciding whether to shuffle the events.
    segments = materialize(split_at_boundaries(spans, start_col, end_col), "pieces")
    segment_totals = (
        range_join(events, time_col, segments, "span_start", "span_end")
        .groupBy(*segment_keys)
        .agg(*aggregates)
    )
    running_sums = {
        f"_{name}_so_far": name for name in segment_totals.columns[len(segment_keys) :]
    }
    timeline = segment_totals.unionByName(
        _explode_boundaries(spans, start_col, end_col), allowMissingColumns=True
    )
    helper_cols = {
        "_is_edge": F.col("_opens").isNotNull(),
        "_hour": time_bucket("span_end", HOUR),
    }
    timeline = materialize(timeline.withColumns(helper_cols), "piece-totals")
    return (
        with_preceding_aggregates(
            timeline,
            ["client_ip"],
            ["span_end", "_is_edge"],
            ["_hour"],
            sums=running_sums,
        )
        .filter("_is_edge")
        .groupBy(*span_keys)
        .agg(
            *(
                F.sum(-F.col("_opens") * F.col(running_col)).alias(name)
                for running_col, name in running_sums.items()
            )
        )
    )


def _explode_boundaries(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each non-empty span into start (``_opens`` = 1) and end (-1) rows, with the time in ``span_end``."""
    boundaries = (
        F.struct(F.col(name).alias("span_end"), F.lit(delta).alias("_opens"))
        for name, delta in ((start_col, 1), (end_col, -1))
    )
    return spans.filter(F.col(start_col) < F.col(end_col)).select(
        "*", F.inline(F.array(*boundaries))
    )
