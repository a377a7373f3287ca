"""Parse raw messages into typed requests and dead letters. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reqwatch import schemas
from reqwatch.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    decode_json,
    parse_iso_timestamp,
)

# Error reasons for invalid messages, in the order they are checked.
EMPTY_PAYLOAD = "EMPTY_PAYLOAD"
MALFORMED_JSON = "MALFORMED_JSON"
MISSING_CLIENT_IP = "MISSING_CLIENT_IP"
MISSING_ENDPOINT = "MISSING_ENDPOINT"
BAD_TIMESTAMP = "BAD_TIMESTAMP"

_NUMBER_FIELDS = [
    field.name for field in schemas.LOG_PAYLOAD if field.dataType != schemas.STRING
]
_TEXT_FIELDS = [
    name for name in schemas.LOG_PAYLOAD.names if name not in _NUMBER_FIELDS
]
_ALL_STRINGS_SCHEMA = schemas.struct_of(
    **dict.fromkeys(schemas.LOG_PAYLOAD.names, schemas.STRING)
)
_TIMESTAMP_ONLY_SCHEMA = schemas.struct_of(timestamp=schemas.STRING)

_VALUE_END_PATTERN = r"\s*+[,}]"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches numeric literals that Spark would reformat when reading them as strings.
_REFORMATTED_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?\d++[.eE])'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each topic message's payload as the string column ``raw_payload`` and apply ``parse_payloads``."""
    return parse_payloads(
        messages.withColumn("raw_payload", F.col("payload").cast("string"))
    )


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse ``raw_payload`` into request columns and add ``error_reason``, which is null for valid rows.

    Spark marks both malformed JSON and numeric type mismatches as corrupt, and reformats decimals in string fields.
    Only the few payloads that may be affected are sanitized and parsed again to avoid both problems.
    """
    raw_payload = F.col("raw_payload")
    parsed = F.col("_typed")
    reparsed = F.col("_careful")
    well_formed = parsed.isNotNull() & reparsed[CORRUPT_RECORD_COLUMN].isNull()
    needs_reparse = parsed[CORRUPT_RECORD_COLUMN].isNotNull() | raw_payload.rlike(
        _REFORMATTED_NUMBER_PATTERN
    )

    def resolve_field(field: StructField) -> Column:
        parsed_value = parsed[field.name]
        reparsed_value = reparsed[field.name]
        if field.name in _NUMBER_FIELDS:
            return F.when(reparsed.isNull(), parsed_value).otherwise(
                reparsed_value.try_cast(field.dataType)
            )
        return F.when(reparsed_value.rlike(r"\A-?\d"), reparsed_value).otherwise(
            parsed_value
        )

    request = F.struct(
        *(
            F.when(well_formed, resolve_field(field)).alias(field.name)
            for field in schemas.REQUEST
        ),
        F.when(well_formed, parse_iso_timestamp(parsed["timestamp"])).alias(
            "event_timestamp"
        ),
        well_formed.alias("_well_formed"),
    )
    error_reason = (
        F.when(raw_payload.isNull() | (raw_payload == ""), EMPTY_PAYLOAD)
        .when(~F.col("_well_formed"), MALFORMED_JSON)
        .when(F.col("client_ip").isNull(), MISSING_CLIENT_IP)
        .when(F.col("endpoint").isNull(), MISSING_ENDPOINT)
        .when(F.col("event_timestamp").isNull(), BAD_TIMESTAMP)
    )
    return (
        df.withColumn("_typed", decode_json(raw_payload, schemas.LOG_PAYLOAD))
        .withColumn(
            "_careful",
            F.when(
                needs_reparse,
                decode_json(_sanitize_field_types(raw_payload), _ALL_STRINGS_SCHEMA),
            ),
        )
        # The generator blocks predicate pushdown. With a plain projection, each filter would reparse the JSON.
        .select(*df.columns, F.inline(F.array(request)))
        .select(*df.columns, *schemas.EVENT.names, error_reason.alias("error_reason"))
    )


def _sanitize_field_types(payload: Column) -> Column:
    """Rewrite JSON so its fields can be read losslessly as strings, without changing whether it is well formed.

    A numeric field with a non-integer value is set to null, and the value is moved to a key outside the schema.
    Numbers in string fields are quoted.
    """
    mistyped_pattern = (
        rf"({_json_key_pattern(_NUMBER_FIELDS)})(?!-?\d{{1,19}}+{_VALUE_END_PATTERN})"
    )
    unquoted_pattern = rf"({_json_key_pattern(_TEXT_FIELDS)})({_NUMBER_PATTERN})(?={_VALUE_END_PATTERN})"
    return F.regexp_replace(
        F.regexp_replace(payload, mistyped_pattern, '$1null,"":'),
        unquoted_pattern,
        '$1"$2"',
    )


def _json_key_pattern(names: list[str]) -> str:
    """Build a regex matching the start of a JSON member whose key is in ``names``, allowing Unicode escapes."""
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf'[{{,]\s*+"(?:{"|".join(key_patterns)})"\s*+:\s*+'


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` by parsing only the payload's timestamp. Other fields are not validated."""
    return (
        messages.withColumn(
            "_stamp",
            decode_json(F.col("payload").cast("string"), _TIMESTAMP_ONLY_SCHEMA)[
                "timestamp"
            ],
        )
        # As in ``parse_payloads``, the generator keeps timestamp filters from reparsing the JSON.
        .select(
            *messages.columns,
            F.explode(F.array(parse_iso_timestamp(F.col("_stamp")))).alias(
                "event_timestamp"
            ),
        )
    )


def is_valid() -> Column:
    return F.col("error_reason").isNull()


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse ``messages`` and return the valid requests, keeping all message columns except the payload."""
    return filter_valid(parse_messages(messages))


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_valid()).drop("payload", "raw_payload", "error_reason")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages as dead-letter records, with the raw payload unchanged."""
    return parsed.filter(~is_valid()).select(
        "message_id",
        "raw_payload",
        F.col("arrived_at").alias("ingestion_time"),
        "error_reason",
    )


def parse_alerts(messages: DataFrame, heartbeats: bool = False) -> DataFrame:
    """Parse messages from the alert topic, dropping any that lack a window or client.

    If ``heartbeats`` is true, also keep messages with only a ``window_start``, which report detector progress.
    """
    alert = F.from_json(
        F.col("payload").cast("string"), schemas.ALERT, {"timeZone": "UTC"}
    )
    required_cols = ["window_start"] if heartbeats else schemas.CLIENT_WINDOW.names
    return messages.select(F.inline(F.array(alert))).dropna(subset=required_cols)
