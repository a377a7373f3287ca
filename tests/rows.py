"""Builders for small test inputs. All IP addresses, paths and user agents in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Test timestamps are expressed as offsets in seconds from this UTC midnight.
START = datetime(2025, 1, 10, tzinfo=UTC)

_id_counter = count(1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def seconds_since_start(timestamp: datetime) -> float:
    return (timestamp - START).total_seconds()


def request(seconds: float = 0, client_ip: str | None = "a", **fields) -> dict:
    """Build a benign archived request with a unique ID."""
    return {
        "request_id": f"r{next(_id_counter)}",
        "client_ip": client_ip,
        "endpoint": "/list",
        "http_method": "GET",
        "status_code": 200,
        "response_time_ms": 50,
        "bytes_sent": 1000,
        "user_agent": "browser",
        "country": "XA",
        "event_timestamp": at(seconds),
        "dt": at(seconds).date().isoformat(),
    } | fields


def burst(size: int, seconds: float = 0, client_ip: str = "a", **fields) -> list[dict]:
    """Build ``size`` requests with the same timestamp, so they all fall into the same six sliding windows."""
    return [request(seconds, client_ip, **fields) for _ in range(size)]


def failures(
    size: int, seconds: float = 0, client_ip: str = "a", **fields
) -> list[dict]:
    return burst(
        size, seconds, client_ip, **{"endpoint": "/login", "status_code": 401} | fields
    )


def make_alert(
    seconds: float = 0, client_ip: str = "a", length: float = 60, **fields
) -> dict:
    return {
        "window_start": at(seconds),
        "window_end": at(seconds + length),
        "client_ip": client_ip,
        "total_requests": 150,
        "failed_logins": 0,
        "error_5xx_count": 0,
        "avg_response_time": 50,
        "total_bytes": 150_000,
        "attack_type": "DDoS_ATTACK",
        "severity": "CRITICAL",
        "anomaly_score": 0.95,
        "dt": at(seconds).date().isoformat(),
    } | fields


def payload(event: dict, **fields) -> str:
    """Serialize a request in the gateway's JSON format, applying ``fields`` as overrides."""
    body = {
        name: value
        for name, value in event.items()
        if name not in ("event_timestamp", "dt")
    }
    return json.dumps(
        {"timestamp": event["event_timestamp"].isoformat()} | body | fields
    )


def message(content: dict | str | bytes | None, **fields) -> dict:
    """Build a topic message from a request or raw payload. A request's arrival time defaults to its event time."""
    key, arrived_at = None, START
    if isinstance(content, dict):
        key = content["client_ip"]
        arrived_at = content["event_timestamp"]
        content = payload(content)
    return {
        "message_id": next(_id_counter),
        "topic_partition": 0,
        "arrived_at": arrived_at,
        "message_key": None if key is None else key.encode(),
        "payload": content.encode() if isinstance(content, str) else content,
    } | fields


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def records(result: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return result.toArrow().to_pylist()


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples sorted nulls first, with timestamps as seconds since ``START``."""
    rows = (
        tuple(
            seconds_since_start(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in records(result.select(*columns or result.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
