"""Tests for the streaming detector and warehouse loader across triggers, restarts and failures."""

import pytest

from reqwatch import schemas
from reqwatch.functions.clock import HOUR
from reqwatch.functions.payloads import request_envelope
from reqwatch.operators.audits import replay_alert_updates
from reqwatch.operators.detection import detect_alerts
from reqwatch.operators.parsing import parse_alerts, parse_valid_events
from reqwatch.sources.topics import FolderTopic, decode_messages
from reqwatch.streaming.archiving import WarehouseLoader
from reqwatch.streaming.counters import DashboardCounters
from reqwatch.streaming.detector import AlertDetector, TopicDetector, WindowTracker
from reqwatch.streaming.job import stop_all
from tests.inbox import await_batches
from tests.rows import (
    at,
    burst,
    failures,
    make_df,
    message,
    request,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, dying_before_move


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_restart_restores_open_windows_and_drops_late_events_for_closed_windows(inbox):
    run = inbox.runs_of(WindowTracker)
    run([request(5), request(630, "clock")])
    totals_df = run([request(5), request(-3000)]).filter("client_ip = 'a'")
    assert collect_sorted_tuples(totals_df, "window_end", "total_requests") == [
        (10, 1),
        (20, 1),
        (30, 1),
        (40, 2),
        (50, 2),
        (60, 2),
    ]


def test_detector_alerts_before_windows_close_then_evicts_state(
    spark, inbox, topic, tmp_path
):
    inbox.send(failures(11))
    (query,) = AlertDetector(spark, str(tmp_path / "job"), alert_topic=topic).start(
        inbox.stream(), trigger="1 second"
    )
    try:
        await_batches(query, 1)
        assert (
            collect_sorted_tuples(parse_alerts(topic.read()), "attack_type")
            == [("BRUTE_FORCE",)] * 6
        )
        for num_batches in (2, 3):
            inbox.send([request(HOUR)])
            await_batches(query, num_batches)
        assert (
            sum(
                progress.stateOperators[0].numRowsRemoved
                for progress in query.recentProgress
            )
            == 6
        )
    finally:
        query.stop()


def test_detector_started_on_empty_topic_processes_later_messages(
    spark, topic, tmp_path
):
    source_topic = FolderTopic(spark, str(tmp_path / "requests"))
    queries = TopicDetector(spark, str(tmp_path / "job"), alert_topic=topic).start(
        source_topic.stream(), trigger="1 second"
    )
    try:
        source_topic.publish(
            make_df(spark, failures(11), schemas.EVENT), request_envelope()
        )
        for query in queries:
            await_batches(query, 1)
    finally:
        stop_all(queries)
    assert (
        collect_sorted_tuples(decode_messages(topic.read()), "message_key")
        == [("a",)] * 6
    )


def test_alerts_are_updated_or_retracted_as_events_arrive(inbox, topic):
    run = inbox.runs_of(AlertDetector, alert_topic=topic)
    initial_df = run(
        failures(11, 0, "escalates")
        + burst(11, 0, "recovers", status_code=503)
        + burst(51, 0, "speeds up", response_time_ms=1001)
        + burst(1, 0, "refunds", bytes_sent=2**30)
    )
    assert initial_df.count() == 4 * 6
    updated_df = run(
        burst(90, 0, "escalates")
        + burst(44, 0, "recovers")
        + burst(1, 0, "speeds up")
        + burst(1, 0, "refunds", bytes_sent=-(2**30))
    )
    assert (
        collect_sorted_tuples(updated_df, "client_ip", "attack_type")
        == [("escalates", "DDoS_ATTACK")] * 6
    )
    assert topic.read().count() == 5 * 6


@pytest.mark.parametrize("fatal_target", ["/alerts/period=", "/topic/first_id="])
def test_failed_batch_is_stored_and_published_exactly_once_after_restart(
    inbox, topic, fatal_target
):
    run = inbox.runs_of(AlertDetector, alert_topic=topic)
    with dying_before_move(lambda target: fatal_target in target):
        run(failures(11))
    expected_df = detect_alerts(parse_valid_events(inbox.everything()))
    assert_same_rows(run(), expected_df)
    assert_same_rows(parse_alerts(topic.read()), expected_df)


def test_recomputing_batch_after_cache_loss_does_not_double_count(inbox, topic):
    class UnpersistingDetector(AlertDetector):
        def _store(self, windows, write_id):
            super()._store(windows.unpersist(blocking=True), write_id)

    run = inbox.runs_of(UnpersistingDetector, alert_topic=topic)
    run(failures(11))
    assert collect_sorted_tuples(run(failures(2)), "failed_logins") == [(13,)] * 6
    assert (
        collect_sorted_tuples(parse_alerts(topic.read()), "failed_logins")
        == [(11,)] * 6 + [(13,)] * 6
    )


def test_batch_replay_matches_published_alert_updates(spark, inbox, topic, tmp_path):
    batches = [
        failures(11, 5) + [request(630, "clock")],
        failures(2, 5) + failures(11, -500),
        burst(100, 25),
    ]
    for batch_index, events in enumerate(batches):
        inbox.put(message(event, arrived_at=at(10 * batch_index)) for event in events)
    AlertDetector(spark, str(tmp_path / "job"), alert_topic=topic).drain(
        inbox.stream(maxFilesPerTrigger="1")
    )
    replayed_df = replay_alert_updates(inbox.everything()).drop("batch_start")
    assert replayed_df.count() == 6 + 3 + 3
    assert_same_rows(
        parse_alerts(topic.read()).select(*replayed_df.columns), replayed_df
    )


def test_loader_stores_closed_windows_once_and_archives_late_requests(inbox, topic):
    def get_row_counts(result_df):
        return dict(
            collect_sorted_tuples(result_df.groupBy("target_table").sum("row_count"))
        )

    run = inbox.runs_of(WarehouseLoader, alert_topic=topic)
    first_run_df = run([*failures(11, 5), request(630, "clock"), None])
    assert get_row_counts(first_run_df) == {
        "raw_api_logs": 12,
        "threat_alerts": 3,
        "dead_letter_events": 1,
    }
    second_run_counts = get_row_counts(
        run([*failures(1, 5), request(-HOUR), request(HOUR, "clock"), "two\nlines"])
    )
    assert (
        second_run_counts
        == get_row_counts(run())
        == {"raw_api_logs": 15, "threat_alerts": 6, "dead_letter_events": 2}
    )
    published = collect_sorted_tuples(
        parse_alerts(topic.read()), "window_end", "failed_logins"
    )
    assert published == [(10, 11), (20, 11), (30, 11), (40, 12), (50, 12), (60, 12)]


@pytest.mark.parametrize(
    "fatal_target", ["/dead_letter_events/part-", "/threat_alerts/dt="]
)
def test_loader_stops_all_queries_on_failure_and_recovers_all_sinks(
    spark, inbox, topic, fatal_target
):
    run = inbox.runs_of(WarehouseLoader, alert_topic=topic)
    with dying_before_move(lambda target: fatal_target in target):
        run([*failures(11, 100), request(HOUR), "noise"])
    assert spark.streams.active == []
    counts = collect_sorted_tuples(run(), "target_table", "row_count")
    assert counts == [
        ("dead_letter_events", 1),
        ("raw_api_logs", 12),
        ("threat_alerts", 6),
    ]
    assert topic.read().count() == 6


def test_counters_reflect_alert_updates_retractions_and_late_events(inbox):
    run = inbox.runs_of(DashboardCounters)
    assert collect_sorted_tuples(
        run([*failures(11), *burst(11, 0, "b", status_code=500), "noise"])
    ) == [(22, 12, 0, 6, 6, 0)]
    with dying_before_move(lambda target: "/alert-counts/period=" in target):
        run([*burst(90), *burst(44, 0, "b"), request(-HOUR)])
    assert collect_sorted_tuples(run()) == [(157, 6, 6, 0, 0, 0)]
