"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import utc_date
from reqwatch.functions.numbers import or_zero
from reqwatch.operators.forensics import get_attacker_origins
from reqwatch.operators.lookups import with_routes

# Distinct-count sketches hold 2^14 entries, for a standard error of 0.8%.
_SKETCH_BITS = 14

CLIENT_SUMMARY = schemas.struct_of(
    route=schemas.STRING,
    request_count=schemas.LONG,
    clients=schemas.BINARY,
    dt=schemas.STRING,
)


def _client_hash() -> Column:
    """Hash ``client_ip`` for use as sketch input, because sketches ignore empty strings."""
    return F.xxhash64("client_ip")


def estimate_geo_attackers(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Estimate distinct attackers per country and attack type.

    Attackers are deduplicated first because sketch updates run outside codegen and cost several times as much.
    A theta sketch keeps the lowest hashes, so its estimate does not depend on row order.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(_client_hash(), _SKETCH_BITS))
    return (
        get_attacker_origins(alerts, logs)
        .groupBy("country", "attack_type")
        .agg(estimate.alias("approx_attackers"))
    )


def build_client_sketches(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of clients (at most 17 kB) per route and day."""
    return (
        with_routes(logs, routes)
        .groupBy("route", utc_date("event_timestamp").alias("dt"))
        .agg(
            F.count("*").alias("request_count"),
            F.hll_sketch_agg(_client_hash(), _SKETCH_BITS).alias("clients"),
        )
        .withColumn("dt", F.col("dt").cast("string"))
    )


def estimate_distinct_clients(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing distinct clients per route using only the output of ``build_client_sketches``."""
    trailing_window = (
        Window.partitionBy("route")
        .orderBy(F.unix_date("request_day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.withColumn("request_day", F.col("dt").cast("date")).select(
        "route",
        "request_day",
        "request_count",
        F.hll_sketch_estimate("clients").alias("day_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(trailing_window)).alias(
            "week_clients"
        ),
    )


def estimate_latency_percentiles(
    logs: DataFrame, routes: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and tail latency per route and day, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "response_time_ms", list(quantiles.values()), accuracy
    )
    return (
        with_routes(logs.filter(F.col("response_time_ms").isNotNull()), routes)
        .groupBy("route", utc_date("event_timestamp").alias("request_day"))
        .agg(
            F.count("*").alias("request_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def prune_frequent_items(
    counts: DataFrame, group_col: str, item_col: str, weight_col: str, capacity: int
) -> DataFrame:
    """Keep at most ``capacity`` items per group as a mergeable Misra-Gries summary (Agarwal et al., PODS 2012).

    ``counts`` must have one row per group and item. The weight of the item ranked ``capacity + 1`` is subtracted
    from all weights. After any number of merges and prunes, the undercount is at most the group's total
    divided by ``capacity + 1``. Spark applies the top-k limit before the shuffle, so groups can be very large.
    """
    group_window = Window.partitionBy(group_col)
    rank = F.col("_position")
    cutoff_weight = F.max(F.when(rank > capacity, F.col(weight_col))).over(group_window)
    return (
        counts.withColumn(
            "_position",
            F.row_number().over(group_window.orderBy(F.desc(weight_col), item_col)),
        )
        .filter(rank <= capacity + 1)
        .select(
            group_col,
            item_col,
            (F.col(weight_col) - or_zero(cutoff_weight)).alias(weight_col),
        )
        .filter(F.col(weight_col) > 0)
    )
