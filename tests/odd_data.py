"""A small synthetic test dataset of edge cases that the table schemas allow but that rarely occur.

Timestamps cluster around the day and hour boundaries where jobs partition their work, and fall on a coarse
grid so that ties and exact boundary values are common.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

from reqwatch import schemas
from reqwatch.functions.clock import DAY, HOUR
from reqwatch.functions.rules import RULES
from tests.rows import (
    make_alert,
    at,
    burst,
    failures,
    message,
    payload,
    request,
    seconds_since_start,
    write_parquet,
)

SCHEMAS = {
    "raw_api_logs": schemas.ARCHIVED_EVENT,
    "threat_alerts": schemas.ARCHIVED_ALERT,
    "log_messages": schemas.MESSAGE,
    "dead_letter_events": schemas.DEAD_LETTER,
    "attack_labels": schemas.LABEL,
    "api_endpoints": schemas.ROUTE,
    "threshold_profiles": schemas.PROFILE,
}

_CLIENTS = ["240.0.0.1"] * 5 + [
    "",
    " 240.0.0.1",
    "unknown",
    "240.0.0.01",
    "240.0.0.2\n",
    "fd00::1",
    "é",
    "😀",
    "～",
]
_ENDPOINTS = [
    "/list",
    "/list",
    "/list?q=?",
    "/LIST",
    "/list/",
    "/login",
    "/export",
    "",
    "?",
    "OTHER",
    "/é" * 900,
]
_TIME_BOUNDARIES = [0, HOUR, DAY, DAY + 600, 3 * DAY]
_ROUTES = {"/list": False, "/login": True, "/export": True, "/unused": True, "": None}
_INVALID_PAYLOADS = [
    None,
    "",
    " \n",
    "plain\r\ntext",
    "[]",
    "17",
    "null",
    "{}",
    '{"client_ip": "a"',
    '{"client_ip": "a"}',
]
_PROFILES = {
    "defaults": "{}",
    "": '{"rule_thresholds": {"ddos_max_requests_per_min": 20.5, "max_payload_bytes": 1e3}}',
    "zero": '{"rule_thresholds": {"brute_force_failed_logins_per_min": 0, "http_5xx_error_rate_threshold": -1}}',
    "mistyped": '{"rule_thresholds": {"ddos_max_requests_per_min": "5", "max_payload_bytes": true}}',
    "no section": '{"rule_thresholds": [1], "statistical_thresholds": {"z_score_multiplier": -1}}',
    "array": "[]",
    "cut off": '{"rule_thresholds": {',
    "absent": None,
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    logs = [_make_edge_case_request(rng) for _ in range(1500)] + _make_attack_requests()
    messages = _make_messages(
        rng,
        rng.sample(logs, 300)
        + [_make_edge_case_request(rng) for _ in range(600)]
        + _make_attack_requests(),
    )
    alerts = [_make_edge_case_alert(rng) for _ in range(300)] + [
        make_alert(0, "chain-5"),
        make_alert(-40 * DAY, "é", length=41 * DAY),
    ]
    dead_letters = [
        {
            "raw_payload": text,
            "ingestion_time": at(_random_time_offset(rng)),
            "error_reason": rng.choice([None, "", "bad"]),
        }
        for text in [*_INVALID_PAYLOADS, *map(payload, logs[:10])]
    ]
    return {
        "raw_api_logs": _shuffle_with_duplicates(rng, logs),
        "threat_alerts": _shuffle_with_duplicates(rng, alerts),
        "log_messages": messages,
        "dead_letter_events": _shuffle_with_duplicates(rng, dead_letters),
        "attack_labels": [
            _make_edge_case_label(rng, label_id) for label_id in range(80)
        ],
        "api_endpoints": [
            {"endpoint": path, "is_sensitive": is_sensitive}
            for path, is_sensitive in _ROUTES.items()
        ],
        "threshold_profiles": [
            {"profile_name": name, "config_json": text}
            for name, text in _PROFILES.items()
        ],
    }


def _random_time_offset(rng: Random) -> float:
    return (
        rng.choice(_TIME_BOUNDARIES)
        + 5 * rng.randint(-20, 20)
        + rng.choice([0, 0, 0, -1e-6, 1e-6])
    )


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_edge_case_request(rng: Random) -> dict:
    return request(
        _random_time_offset(rng),
        rng.choice(_CLIENTS),
        request_id=rng.choice([None, "", "reused", f"r-{rng.random()}"]),
        endpoint=rng.choice(_ENDPOINTS),
        http_method=rng.choice(["GET", "POST", None]),
        status_code=rng.choice(
            [200, 200, 200, 204, 299, 300, 401, 401, 499, 500, 999, 0, None]
        ),
        response_time_ms=rng.choice([-7, -1, 0, 3, 40, 2**31 - 1, None]),
        bytes_sent=rng.choice(
            [
                0,
                100,
                100,
                5000,
                5000,
                None,
                None,
                rng.choice([-(2**33), 10_485_760, 2**33]),
            ]
        ),
        user_agent=rng.choice(["browser", "Browser", "", None, "x" * 3000]),
        country=rng.choice(["XA", "xa", "XB", "", " ", None]),
    )


def _make_attack_requests() -> list[dict]:
    """Build requests for each pattern the jobs detect. Most patterns span a time boundary."""
    return [
        *(request(DAY + step / 4, "flood") for step in range(-200, 200)),
        *burst(100, 5000, "at-the-limit", response_time_ms=None, bytes_sent=None),
        *(
            request(
                HOUR + step / 2, "costly", endpoint="/export?all", response_time_ms=1500
            )
            for step in range(-40, 40)
        ),
        *(request(7000, "scanner", endpoint=f"/probe/{step}") for step in range(25)),
        *(
            request(DAY + 300 * step, "drip", bytes_sent=3_000_000)
            for step in range(-6, 6)
        ),
        *(
            row
            for step in range(-20, 20)
            for row in failures(1, DAY + 240 * step, "patient")
        ),
        *(
            row
            for bot in range(26)
            for row in failures(
                bot // 2, DAY - bot, f"241.7.0.{bot}", country=f"X{bot % 3}"
            )
        ),
        *(
            request(9000, f"chain-{step + end}", user_agent=f"tool-{step}")
            for step in range(12)
            for end in (0, 1)
        ),
        *(
            request(60 * step, "steady", bytes_sent=1000 + 10 ** (step - 35))
            for step in range(36, 42)
        ),
        *(
            request(60 * step, "steady", bytes_sent=1000 + step % 2)
            for step in range(36)
        ),
        *(request(1800 * step + step // 3 * 1e-6, "half-hourly") for step in range(6)),
        *failures(30, DAY - 1800, "loud-then-quiet"),
        *(
            row
            for offset in (1799, 1800)
            for row in failures(1, DAY + offset, "loud-then-quiet")
        ),
        *(
            row
            for offset in (-1e-6, 0, 600)
            for row in failures(11, DAY - 300 + offset, "lucky")
        ),
        *burst(2, DAY + 300, "lucky", endpoint="/login"),
    ]


def _make_edge_case_alert(rng: Random) -> dict:
    alert = make_alert(
        _random_time_offset(rng),
        rng.choice([*_CLIENTS, "flood", "never-logged"]),
        length=rng.choice([60, 60, 60, 60, 60, 0, -60, 0.5, 4000]),
        total_requests=rng.choice([0, 11, 150]),
        failed_logins=rng.choice([0, 10, 11]),
        error_5xx_count=rng.choice([0, 7]),
        avg_response_time=rng.choice([None, -1, 1500]),
        total_bytes=rng.choice([None, -1, 2**33]),
        attack_type=rng.choice(
            [*(rule.attack_type for rule in RULES), "ddos_attack", "DDoS_BRUTE", ""]
        ),
        severity=rng.choice(["CRITICAL", "HIGH", "MEDIUM", "LOW", "high", " HIGH"]),
    )
    return alert | {"dt": "2025-01-12"} if rng.random() < 0.1 else alert


def _make_edge_case_label(rng: Random, label_id: int) -> dict:
    start = _random_time_offset(rng)
    return {
        "label_id": label_id,
        "client_ip": rng.choice([*_CLIENTS, "flood", "never-logged"]),
        "started_at": at(start),
        "ended_at": at(start + rng.choice([30, 30, 300, 0, -20, -500, 50 * DAY])),
        "scenario": rng.choice(["ddos", "benign", "Benign", "", None]),
    }


def _make_messages(rng: Random, events: list[dict]) -> list[dict]:
    def make_delivery_fields(sent_seconds: float) -> dict:
        delay = rng.choice([0, 0, 0, 0, 10, 20, 600, 660, -30, 2 * HOUR])
        return {
            "arrived_at": at(round(sent_seconds + delay, 3)),
            "topic_partition": rng.choice([0, 0, 0, 0, 2]),
        }

    edge_case_payloads = [
        *_INVALID_PAYLOADS,
        payload(request(), timestamp="yesterday"),
        payload(request(), timestamp="2025-01-10"),
        payload(
            request(),
            timestamp="2025-01-10T02:00:00+02:00",
            status_code="401",
            bytes_sent=1.0,
        )
        + " tail",
        # Epoch timestamps from a gateway whose clock was reset, both in UTC and with a positive UTC offset.
        *(payload(event, timestamp="1970-01-01T00:00:00Z") for event in failures(11)),
        *(
            payload(event, timestamp="1970-01-01T00:00:00+01:00")
            for event in failures(11)
        ),
    ]
    return [
        *(
            message(
                event,
                **make_delivery_fields(seconds_since_start(event["event_timestamp"])),
            )
            for event in _shuffle_with_duplicates(rng, events)
        ),
        *(
            message(text, **make_delivery_fields(_random_time_offset(rng)))
            for text in edge_case_payloads * 2
        ),
    ]
