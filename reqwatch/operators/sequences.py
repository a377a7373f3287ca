"""Per-client surprisal scores from a first-order Markov model of route transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions.clock import MINUTE, shift_time, utc_date
from reqwatch.operators.lookups import broadcast_if_small, with_routes
from reqwatch.sources.scratch import materialize

_TRANSITION_KEY = ["previous_route", "route"]


def compute_sequence_surprisal(
    logs: DataFrame, routes: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute the mean and maximum transition surprisal, ``-ln P(route | previous route)``, per client and day."""
    transitions = count_route_transitions(with_routes(logs, routes), max_gap_seconds)
    outgoing_total = F.sum("seen").over(Window.partitionBy("previous_route"))
    model = (
        transitions.groupBy(*_TRANSITION_KEY)
        .agg(F.sum("steps").alias("seen"))
        .select(
            *_TRANSITION_KEY, F.log(outgoing_total / F.col("seen")).alias("surprise")
        )
    )
    return (
        transitions.join(
            broadcast_if_small(materialize(model, "route-model")), _TRANSITION_KEY
        )
        .groupBy("client_ip", "request_day")
        .agg(
            F.sum("steps").alias("transition_count"),
            (F.sum(F.col("steps") * F.col("surprise")) / F.sum("steps")).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
        )
    )


def count_route_transitions(requests: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Count ``previous_route`` to ``route`` transitions within ``max_gap_seconds``, per client and day.

    Requests are range-partitioned, which splits high-volume clients into even blocks and leaves most others in
    a single block. Transitions across blocks are derived from just the first and last request of each block.
    """

    def is_within_gap(time_col: str, previous_time_col: str) -> Column:
        return F.col(time_col) <= shift_time(previous_time_col, max_gap_seconds)

    order_cols = ["event_timestamp", "route"]
    block_keys = ["client_ip", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order_cols)
    event_time = F.col("event_timestamp")
    within_blocks = materialize(
        # Break ties on the input partition ID so that even duplicate requests are spread across partitions.
        requests.select("client_ip", *order_cols, F.spark_partition_id().alias("split"))
        .repartitionByRange("client_ip", *order_cols, "split")
        .withColumn("block", F.spark_partition_id())
        .withColumns(
            {
                "previous_time": F.lag(event_time).over(block_window),
                "previous_route": F.lag("route").over(block_window),
                "next_time": F.lead(event_time).over(block_window),
            }
        )
        .withColumn(
            "previous_route",
            F.when(
                is_within_gap("event_timestamp", "previous_time"),
                F.col("previous_route"),
            ),
        )
        .groupBy(
            *block_keys, utc_date(event_time).alias("request_day"), *_TRANSITION_KEY
        )
        .agg(
            F.count("*").alias("steps"),
            F.max(F.when(F.col("previous_time").isNull(), event_time)).alias(
                "opens_at"
            ),
            F.max(F.when(F.col("next_time").isNull(), event_time)).alias("closes_at"),
        ),
        "route-steps",
    )
    # Each block has one row with ``opens_at`` set and one with ``closes_at`` set. They may be the same row.
    boundary_window = Window.partitionBy("client_ip").orderBy(
        "block", F.col("opens_at").isNull()
    )
    between_blocks = (
        within_blocks.filter(F.coalesce("opens_at", "closes_at").isNotNull())
        .withColumns(
            {
                "previous_route": F.lag("route").over(boundary_window),
                "closed_at": F.lag("closes_at").over(boundary_window),
            }
        )
        .filter(is_within_gap("opens_at", "closed_at"))
        .select("client_ip", "request_day", *_TRANSITION_KEY, F.lit(1).alias("steps"))
    )
    return (
        within_blocks.dropna(subset="previous_route")
        .select(*between_blocks.columns)
        .union(between_blocks)
    )
