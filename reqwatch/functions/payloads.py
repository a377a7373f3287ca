"""Parse gateway JSON payloads and serialize rows as keyed messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqwatch import schemas

# Spark's default JSON timestamp format truncates to milliseconds and uses the session time zone.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Message key for requests with a null client_ip.
DEFAULT_KEY = "default_key"

# Field of a decoded payload that is populated when the JSON, or one of its values, fails to parse.
CORRUPT_RECORD_COLUMN = "_flaw"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Disable the parser limits: JSON defines none, and message size already bounds the parsing cost.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?({_TIMEZONE_PATTERN})?)?\z"


def decode_json(text: Column, schema: StructType) -> Column:
    """Parse the leading JSON object in ``text`` into a struct of ``schema`` plus ``CORRUPT_RECORD_COLUMN``."""
    return F.from_json(
        text,
        schemas.struct_of(schema, **{CORRUPT_RECORD_COLUMN: schemas.STRING}),
        _STRICT_JSON_OPTIONS,
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC and the time to midnight.

    A plain cast is too permissive: it accepts ``2025`` as a year and ``12:30`` as a time on the current date, and
    interprets strings without an offset in the session time zone.
    """

    def get_group(index: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, index)
        return F.when(extracted == "", default).otherwise(
            F.translate(extracted, ",", ".")
        )

    normalized = F.concat(
        get_group(1, ""),
        F.lit("T"),
        get_group(2, "00:00"),
        get_group(3, ":00"),
        get_group(4, "Z"),
    )
    timestamp_str = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return timestamp_str.try_cast("timestamp")


def encode_json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), JSON_TIME_OPTIONS)


@dataclass(frozen=True, eq=False)
class Envelope:
    """Expressions that serialize a row as a message: key, payload and the timestamp used for per-key ordering."""

    key: Column
    payload: Column
    time: Column


def request_envelope() -> Envelope:
    """Build the envelope for requests in the gateway's format, keyed by client IP. An empty IP yields a null key."""
    return Envelope(
        key=F.nullif(F.coalesce("client_ip", F.lit(DEFAULT_KEY)), F.lit("")),
        payload=encode_json(
            F.col("event_timestamp").alias("timestamp"), *schemas.REQUEST.names
        ),
        time=F.col("event_timestamp"),
    )


def alert_envelope() -> Envelope:
    return Envelope(
        F.col("client_ip"), encode_json(*schemas.ALERT.names), F.col("window_start")
    )


def dead_letter_envelope() -> Envelope:
    """Build the envelope for dead letters. The null key spreads a burst of similar failures across all partitions."""
    null_key = F.lit(None).cast("string")
    return Envelope(
        null_key,
        encode_json(*schemas.CAPTURED_DEAD_LETTER.names),
        F.col("ingestion_time"),
    )
