"""Tests for state management in the evidence matcher's stream-stream join."""

from unittest import mock

import pytest

from reqwatch import schemas
from reqwatch.functions.clock import DAY, HOUR
from reqwatch.session import session_settings
from reqwatch.streaming.alert_feeds import EvidenceMatcher
from reqwatch.streaming.job import AVAILABLE_NOW, await_all
from tests.inbox import Inbox, await_batches
from tests.rows import (
    START,
    make_alert,
    burst,
    failures,
    request,
    collect_sorted_tuples,
)
from tests.support import dying_before_move

FALLOCATE_CONF_KEY = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


@pytest.fixture
def alerts(spark, tmp_path):
    return Inbox(spark, tmp_path / "alerts", schemas.ALERT)


@pytest.fixture
def requests(spark, tmp_path):
    return Inbox(spark, tmp_path / "logs", schemas.EVENT)


@pytest.fixture
def job(spark, tmp_path):
    return EvidenceMatcher(spark, str(tmp_path / "job"))


def get_state_operators(query, name):
    return [
        op
        for progress in query.recentProgress
        for op in progress.stateOperators
        if name in op.operatorName
    ]


@pytest.mark.parametrize(
    "chosen, expected", [({}, "false"), ({FALLOCATE_CONF_KEY: "true"}, "true")]
)
def test_state_store_disk_preallocation_is_disabled_unless_configured(
    spark, alerts, requests, job, chosen, expected
):
    alerts.put([make_alert(0)])
    requests.put([request(0)])
    with session_settings(spark, chosen), mock.patch.object(
        job, "_store"
    ) as store_mock:
        job.drain(alerts.stream(), requests.stream())
    batch_df, _ = store_mock.call_args.args
    assert batch_df.sparkSession.conf.get(FALLOCATE_CONF_KEY, None) == expected
    assert spark.conf.get(FALLOCATE_CONF_KEY, None) is None


@pytest.mark.parametrize(
    "options, held", [({}, 3 + 1), ({"settles_backlog": False}, 103 + 2)]
)
def test_finalized_backlog_rows_bypass_join_state(
    spark, alerts, requests, tmp_path, options, held
):
    alerts.put([make_alert(0), make_alert(HOUR)])
    requests.put([*failures(50, 1), *burst(50, 1, "bystander"), *burst(3, HOUR)])
    job = EvidenceMatcher(spark, str(tmp_path / "job"), salts=1, **options)
    (query,) = job.start(alerts.stream(), requests.stream(), trigger=AVAILABLE_NOW)
    await_all([query])
    assert collect_sorted_tuples(
        job.result(), "window_start", "request_count", "failed_logins"
    ) == [(0, 50, 50), (HOUR, 3, 0)]
    assert [op.numRowsUpdated for op in get_state_operators(query, "Join")] == [held]


def test_windows_near_initial_watermark_count_once_and_accept_later_events(
    alerts, requests, job
):
    # The "clock" rows advance the watermark to 100 seconds.
    initial_alerts = [
        make_alert(40),
        make_alert(41),
        make_alert(-HOUR, length=2 * HOUR),
    ]
    alerts.put([*initial_alerts, make_alert(760, "clock")])
    requests.put(
        [
            *map(request, (-HOUR, 40, 41, 99.5, 100)),
            request(41, "b"),
            request(HOUR, "clock"),
        ]
    )
    job.drain(alerts.stream(), requests.stream())
    alerts.put([*initial_alerts, make_alert(40, "b"), make_alert(41, "b")])
    requests.put([request(99), request(100.5)])
    actual = collect_sorted_tuples(
        job.drain(alerts.stream(), requests.stream()),
        "client_ip",
        "window_start",
        "request_count",
    )
    assert actual == [("a", -HOUR, 6), ("a", 40, 3), ("a", 41, 4), ("b", 41, 1)]


def test_alert_arriving_after_backlog_matches_requests_before_watermark(
    alerts, requests, job
):
    alerts.put([make_alert(DAY, "clock")])
    requests.put([request(41), request(760, "clock"), request(DAY, None)])
    assert job.drain(alerts.stream(), requests.stream()).isEmpty()
    alerts.put([make_alert(41)])
    assert collect_sorted_tuples(
        job.drain(alerts.stream(), requests.stream()), "window_start", "request_count"
    ) == [(41, 1)]


def test_closed_windows_handle_nulls_duplicates_and_edge_case_bounds(
    alerts, requests, job
):
    before_epoch = -START.timestamp() - 30
    max_long = 2**63 - 1
    invalid_alerts = [
        make_alert(0, None),
        make_alert(0, length=0),
        make_alert(30, length=-60),
        make_alert(0, window_end=None),
    ]
    severe_alerts = [
        make_alert(0),
        make_alert(0, severity="HIGH"),
        make_alert(before_epoch),
        make_alert(DAY),
    ]
    alerts.put([*severe_alerts, make_alert(1, severity=None), *invalid_alerts])
    duplicates = [
        request(1, bytes_sent=max_long),
        request(2, endpoint=None, status_code=None, bytes_sent=None),
    ] * 2
    unmatched = [
        request(1, None),
        request(1, event_timestamp=None),
        request(60),
        request(DAY, "clock"),
    ]
    requests.put([*duplicates, request(before_epoch), *unmatched])
    assert collect_sorted_tuples(job.drain(alerts.stream(), requests.stream())) == [
        (before_epoch, before_epoch + 60, "a", "/list", 1, 0, 1000),
        (0, 60, "a", None, 2, 0, None),
        (0, 60, "a", "/list", 2, 0, max_long),
    ]


def test_backlog_replay_is_idempotent(spark, alerts, requests, job):
    alerts.put([make_alert(0), make_alert(HOUR)])
    requests.put([request(0), request(HOUR)])
    with dying_before_move(lambda target: "/.writes/done" in target):
        job.drain(alerts.stream(), requests.stream())
    resumed_df = EvidenceMatcher(spark, job.folder).drain(
        alerts.stream(), requests.stream()
    )
    assert collect_sorted_tuples(resumed_df, "window_start", "request_count") == [
        (0, 1),
        (HOUR, 1),
    ]


def test_running_job_drops_late_requests_for_finalized_windows(alerts, requests, job):
    alerts.put([make_alert(0), make_alert(HOUR)])
    requests.put([request(0), request(HOUR)])
    (query,) = job.start(alerts.stream(), requests.stream(), trigger="1 second")
    try:
        requests.put([request(1), request(HOUR + 1)])
        await_batches(query, 1)
    finally:
        query.stop()
    assert (
        sum(op.numRowsDroppedByWatermark for op in get_state_operators(query, "Join"))
        == 1
    )
    assert collect_sorted_tuples(job.result(), "window_start", "request_count") == [
        (0, 1),
        (HOUR, 2),
    ]
