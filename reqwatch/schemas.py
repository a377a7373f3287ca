"""Schemas for the messages and tables shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, appending ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


REQUEST = struct_of(
    request_id=STRING,
    client_ip=STRING,
    endpoint=STRING,
    http_method=STRING,
    status_code=INT,
    response_time_ms=INT,
    bytes_sent=LONG,
    user_agent=STRING,
    country=STRING,
)

# The JSON object that the gateway sends for each request.
LOG_PAYLOAD = struct_of(struct_of(timestamp=STRING), REQUEST)
EVENT = struct_of(REQUEST, event_timestamp=TIMESTAMP)
ARCHIVED_EVENT = struct_of(EVENT, dt=STRING)

# topic_partition comes last because Spark appends partition columns discovered from directory names.
MESSAGE = struct_of(
    message_id=LONG,
    arrived_at=TIMESTAMP,
    message_key=BINARY,
    payload=BINARY,
    topic_partition=INT,
)

CLIENT_WINDOW = struct_of(
    window_start=TIMESTAMP, window_end=TIMESTAMP, client_ip=STRING
)
METRICS = struct_of(
    total_requests=LONG,
    failed_logins=LONG,
    error_5xx_count=LONG,
    avg_response_time=INT,
    total_bytes=LONG,
)
WINDOW_METRICS = struct_of(CLIENT_WINDOW, METRICS)
ALERT = struct_of(
    WINDOW_METRICS, attack_type=STRING, severity=STRING, anomaly_score=DOUBLE
)
ARCHIVED_ALERT = struct_of(ALERT, dt=STRING)

DEAD_LETTER = struct_of(
    raw_payload=STRING, ingestion_time=TIMESTAMP, error_reason=STRING
)
CAPTURED_DEAD_LETTER = struct_of(struct_of(message_id=LONG), DEAD_LETTER)

LABEL = struct_of(
    label_id=LONG,
    client_ip=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    scenario=STRING,
)
ROUTE = struct_of(endpoint=STRING, http_method=STRING, is_sensitive=BOOLEAN)
PROFILE = struct_of(profile_name=STRING, config_json=STRING)

WINDOW_KEY = ["window_start", "client_ip"]
FEATURES = METRICS.fieldNames()

# Short feature names, used as prefixes for derived columns such as ``bytes_z``.
FEATURE_STEMS = {
    "total_requests": "requests",
    "failed_logins": "failed_logins",
    "error_5xx_count": "errors",
    "avg_response_time": "response_time",
    "total_bytes": "bytes",
}
