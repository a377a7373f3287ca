"""Tests for parsing valid, edge-case and malformed payloads. The corrupt payloads are synthetic."""

from datetime import UTC, datetime

import pytest

from reqwatch import schemas
from reqwatch.operators.parsing import (
    dead_letters,
    parse_alerts,
    parse_messages,
    parse_valid_events,
)
from reqwatch.session import session_settings
from tests.rows import (
    at,
    make_df,
    message,
    payload,
    records,
    request,
    collect_sorted_tuples,
)

EVENT = request(90.25)
VALID_PAYLOAD = payload(EVENT)
EVENT_FIELDS = {name: EVENT[name] for name in schemas.EVENT.names}
DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000


def payload_with_extra_fields(fields_json: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields_json}}}"


# Payloads that parse to valid events, paired with the fields expected to differ from EVENT.
VALID_CASES = {
    "plain": (VALID_PAYLOAD, {}),
    "white space before": (" \r\n\t" + VALID_PAYLOAD, {}),
    "text after": (VALID_PAYLOAD + " trailing } {", {}),
    "second object after": (VALID_PAYLOAD + payload(EVENT, client_ip="b"), {}),
    "line breaks": (VALID_PAYLOAD.replace(", ", ",\n"), {}),
    "unknown fields": (
        payload(EVENT, extra={"client_ip": "b", "list": [1, {}]}, _flaw="x"),
        {},
    ),
    "other case is another field": (payload(EVENT, Client_IP="b"), {}),
    "empty address and path": (
        payload(EVENT, client_ip="", endpoint=""),
        {"client_ip": "", "endpoint": ""},
    ),
    "escapes": (payload(EVENT, endpoint='/é"\n😀'), {"endpoint": '/é"\n😀'}),
    "long text": (
        payload(EVENT, user_agent="x" * 200_000),
        {"user_agent": "x" * 200_000},
    ),
    "quoted number": (payload(EVENT, status_code="401"), {"status_code": None}),
    "empty number": (payload(EVENT, status_code=""), {"status_code": None}),
    "decimal point": (payload(EVENT, status_code=401.0), {"status_code": None}),
    "exponent": (payload_with_extra_fields('"bytes_sent": 1e3'), {"bytes_sent": None}),
    "boolean number": (payload(EVENT, bytes_sent=True), {"bytes_sent": None}),
    "nested number": (
        payload(EVENT, status_code={"country": "XB"}),
        {"status_code": None},
    ),
    "list number": (payload(EVENT, status_code=[401]), {"status_code": None}),
    "beyond 32 bits": (
        payload(EVENT, response_time_ms=2**31),
        {"response_time_ms": None},
    ),
    "beyond 64 bits": (payload(EVENT, bytes_sent=2**63), {"bytes_sent": None}),
    "largest size beside a flaw": (
        payload(EVENT, bytes_sent=2**63 - 1, status_code="x"),
        {"bytes_sent": 2**63 - 1, "status_code": None},
    ),
    "other values as text": (
        payload(EVENT, client_ip=7, endpoint=False, country=[1]),
        {"client_ip": "7", "endpoint": "false", "country": "[1]"},
    ),
    "repeated names in a mistyped number": (
        payload_with_extra_fields('"status_code":{"a":1,"a":2}'),
        {"status_code": None},
    ),
    "a thousand digits": (
        payload_with_extra_fields(f'"bytes_sent": {"9" * 1001}'),
        {"bytes_sent": None},
    ),
    "deep unknown field": (
        payload_with_extra_fields(f'"extra": {DEEPLY_NESTED_JSON}'),
        {},
    ),
    "deep mistyped number": (
        payload_with_extra_fields(f'"status_code": {DEEPLY_NESTED_JSON}'),
        {"status_code": None},
    ),
    "escaped name": (
        payload_with_extra_fields(r'"status\u005Fcode" : "401"'),
        {"status_code": None},
    ),
    "numbers as text keep their spelling": (
        payload_with_extra_fields(
            '"request_id": 12345678901234567890.123, "endpoint":1.50 , "country": 1e2, "client_ip": -0'
        ),
        {
            "request_id": "12345678901234567890.123",
            "endpoint": "1.50",
            "country": "1e2",
            "client_ip": "-0",
        },
    ),
    "members quoted in a text": (
        payload(EVENT, user_agent=',"status_code":1.0,', bytes_sent=0.5),
        {"user_agent": ',"status_code":1.0,', "bytes_sent": None},
    ),
    "last name counts": (
        payload_with_extra_fields('"client_ip": "b", "status_code": 401'),
        {"client_ip": "b", "status_code": 401},
    ),
    "last name counts when mistyped": (
        payload_with_extra_fields('"status_code": "401"'),
        {"status_code": None},
    ),
    "last name counts when null": (
        payload_with_extra_fields('"country": null'),
        {"country": None},
    ),
    "last name mends a flaw": ('{"status_code": "x", ' + VALID_PAYLOAD[1:], {}),
    "bytes that are no UTF-8": (
        VALID_PAYLOAD.encode().replace(b"browser", b"\xff"),
        {"user_agent": "�"},
    ),
}

UNPARSEABLE_CASES = {
    "null": (None, "EMPTY_PAYLOAD"),
    "empty": ("", "EMPTY_PAYLOAD"),
    "white space": (" \n", "MALFORMED_JSON"),
    "plain text": ("GET /list 200", "MALFORMED_JSON"),
    "cut off": (VALID_PAYLOAD[:-1], "MALFORMED_JSON"),
    "cut off in a text": (VALID_PAYLOAD[:-3], "MALFORMED_JSON"),
    "cut off after a flaw": (payload(EVENT, status_code="x")[:-1], "MALFORMED_JSON"),
    "array": (f"[{VALID_PAYLOAD}]", "MALFORMED_JSON"),
    "empty array": ("[]", "MALFORMED_JSON"),
    "number": ("17", "MALFORMED_JSON"),
    "json null": ("null", "MALFORMED_JSON"),
    "json text": ('""', "MALFORMED_JSON"),
    "single quotes": (VALID_PAYLOAD.replace('"', "'"), "MALFORMED_JSON"),
    "trailing comma": (payload_with_extra_fields(""), "MALFORMED_JSON"),
    "not a number": (payload_with_extra_fields('"bytes_sent": NaN'), "MALFORMED_JSON"),
    "leading zero": (
        payload_with_extra_fields('"status_code": 0401'),
        "MALFORMED_JSON",
    ),
    "bad escape": (VALID_PAYLOAD.replace("browser", r"\q"), "MALFORMED_JSON"),
    "raw line break in a text": (
        VALID_PAYLOAD.replace("browser", "a\nb"),
        "MALFORMED_JSON",
    ),
    "endless nesting": (
        VALID_PAYLOAD[:-1] + ', "status_code": ' + "[" * 50_000,
        "MALFORMED_JSON",
    ),
    "binary": (b"\x00\xfe\xff\x01", "MALFORMED_JSON"),
}

INCOMPLETE_CASES = {
    "nothing at all": ("{}", "MISSING_CLIENT_IP"),
    "only a flaw": ('{"status_code": "x"}', "MISSING_CLIENT_IP"),
    "null address": (
        payload(EVENT, client_ip=None, endpoint=None),
        "MISSING_CLIENT_IP",
    ),
    "null path": (payload(EVENT, endpoint=None, timestamp=None), "MISSING_ENDPOINT"),
    "null time": (payload(EVENT, timestamp=None), "BAD_TIMESTAMP"),
}

TIMESTAMP_CASES = {
    "2025-01-10T00:01:30Z": at(90),
    "2025-01-10 00:01:30": at(90),
    "2025-01-10T00:01": at(60),
    "2025-01-10T05:31:30.5+05:30": at(90.5),
    "2025-01-09T16:01:30-0800": at(90),
    "2025-01-10T01:01:30+01": at(90),
    "2025-01-10T00:01:30.123456789": at(90.123456),
    "2025-01-10T00:01:30,5Z": at(90.5),
    "2025-01-10": at(0),
    "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    **dict.fromkeys(
        ["", "yesterday", "now", "epoch", "2025", "2025-01", "12:30:00", "10/01/2025"]
    ),
    **dict.fromkeys(
        ["2025-02-30T00:00:00Z", "2025-01-10T25:00:00Z", "2025-01-10T00:00:00+25:00"]
    ),
    **dict.fromkeys([1736467290, "1736467290", 2025]),
}

PAYLOADS = {
    name: text
    for name, (text, _) in (VALID_CASES | UNPARSEABLE_CASES | INCOMPLETE_CASES).items()
} | {timestamp: payload(EVENT, timestamp=timestamp) for timestamp in TIMESTAMP_CASES}


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(
        spark,
        (message(text, message_id=n) for n, text in enumerate(PAYLOADS.values())),
        schemas.MESSAGE,
    )


@pytest.fixture(scope="module")
def parsed(spark, messages):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        rows = records(
            parse_messages(messages)
            .orderBy("message_id")
            .select(*EVENT_FIELDS, "error_reason")
        )
    return dict(zip(PAYLOADS, rows, strict=True))


@pytest.mark.parametrize("name", VALID_CASES)
def test_parses_valid_payload(parsed, name):
    assert parsed[name] == EVENT_FIELDS | VALID_CASES[name][1] | {"error_reason": None}


@pytest.mark.parametrize("name", UNPARSEABLE_CASES)
def test_unparseable_payload_yields_null_fields(parsed, name):
    assert parsed[name] == dict.fromkeys(EVENT_FIELDS) | {
        "error_reason": UNPARSEABLE_CASES[name][1]
    }


@pytest.mark.parametrize("name", INCOMPLETE_CASES)
def test_incomplete_payload_reports_first_validation_error(parsed, name):
    assert parsed[name]["error_reason"] == INCOMPLETE_CASES[name][1]


@pytest.mark.parametrize("text", TIMESTAMP_CASES)
def test_event_timestamp_parsing(parsed, text):
    expected_reason = None if TIMESTAMP_CASES[text] else "BAD_TIMESTAMP"
    assert parsed[text] == EVENT_FIELDS | {
        "event_timestamp": TIMESTAMP_CASES[text],
        "error_reason": expected_reason,
    }


def test_every_message_is_either_valid_or_a_dead_letter(messages):
    output_ids = collect_sorted_tuples(
        parse_valid_events(messages), "message_id"
    ) + collect_sorted_tuples(dead_letters(parse_messages(messages)), "message_id")
    assert sorted(output_ids) == collect_sorted_tuples(messages, "message_id")


def test_parse_alerts_skips_invalid_messages(spark):
    window_json = '"window_start": "2025-01-10T00:00:00Z", "window_end": "2025-01-10T01:01:00.000000+01:00"'
    payloads = [
        None,
        "noise",
        "{}",
        f"{{{window_json}}}",
        f'{{{window_json}, "client_ip": "a", "total_requests": 150}}',
    ]
    alerts = parse_alerts(make_df(spark, map(message, payloads), schemas.MESSAGE))
    assert collect_sorted_tuples(
        alerts, "window_start", "window_end", "client_ip", "total_requests"
    ) == [(0, 60, "a", 150)]
