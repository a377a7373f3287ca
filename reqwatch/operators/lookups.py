"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reqwatch.functions.numbers import MEBIBYTE, or_zero
from reqwatch.functions.requests import request_path

BROADCAST_BYTES = 32 * MEBIBYTE
_BYTES_PER_FIELD = 16

# Fallback route for requests whose path the gateway does not serve.
OTHER_ROUTE = "OTHER"


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a table of numeric, string and binary data, possibly nested, is small enough to broadcast.

    Checks the size in bytes rather than the row count, because path and address lengths are client-controlled.
    """
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    (total_bytes,) = rows.select(or_zero(F.sum(row_bytes))).first()
    return total_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it is small enough; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def with_routes(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each request's ``path``, whether the gateway serves it (``is_served``), and its ``route``."""
    served_routes = broadcast_if_small(routes.select(F.col("endpoint").alias("route")))
    return (
        events.withColumn("path", request_path())
        .join(served_routes, F.col("path") == F.col("route"), "left")
        .withColumns(
            {
                "is_served": F.col("route").isNotNull(),
                "route": F.coalesce("route", F.lit(OTHER_ROUTE)),
            }
        )
    )


def filter_sensitive_routes(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the requests to routes marked sensitive, with a ``route`` column added."""
    sensitive_routes = routes.filter("is_sensitive").select(
        F.col("endpoint").alias("route")
    )
    return events.withColumn("route", request_path()).join(
        broadcast_if_small(sensitive_routes), "route", "semi"
    )


def join_attacker_requests(
    attackers: DataFrame, logs: DataFrame, dimension: str
) -> DataFrame:
    """Join ``attackers`` to the ``dimension`` column of their requests. Each row represents ``calls`` requests.

    If ``attackers`` can be broadcast, other clients' requests are dropped in the scan stage and the logs are
    not shuffled. Otherwise the logs are pre-aggregated by client and value, so request floods do not skew the join.
    """
    if is_broadcastable(attackers):
        return logs.select("client_ip", dimension, F.lit(1).alias("calls")).join(
            F.broadcast(attackers), "client_ip"
        )
    return (
        logs.groupBy("client_ip", dimension)
        .agg(F.count("*").alias("calls"))
        .join(attackers, "client_ip")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    match kind:
        case StringType() | BinaryType():
            return base_bytes + or_zero(F.octet_length(value))
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                base_bytes,
            )
        case ArrayType():
            return or_zero(
                F.aggregate(
                    value,
                    base_bytes,
                    lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
                )
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    return base_bytes
