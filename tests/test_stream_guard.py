"""Tests for the guarded detector's quarantine rules and overhead. The corrupted payloads are synthetic."""

from contextlib import ExitStack
from unittest import mock

import pytest

from reqwatch.functions.clock import DAY, HOUR
from reqwatch.operators.parsing import is_valid, parse_messages
from reqwatch.streaming import guard
from reqwatch.streaming.guard import GuardedDetector
from tests.rows import at, failures, message, payload, request, collect_sorted_tuples
from tests.support import assert_same_rows
from tests.test_parsing import PAYLOADS


@pytest.fixture
def job(spark, tmp_path):
    return GuardedDetector(spark, str(tmp_path / "job"))


def test_on_time_messages_are_fully_parsed_only_for_detection(inbox, job):
    inbox.put(
        message(request(seconds, f"client-{seconds}"), arrived_at=at(20))
        for seconds in (*range(20), DAY)
    )
    (flow,) = job.flows(inbox.everything())
    assert (
        flow.rows._jdf.queryExecution().analyzed().toString().count(" AS _typed#") == 1
    )
    with mock.patch.object(guard, "parse_messages", wraps=parse_messages) as parse_spy:
        assert collect_sorted_tuples(
            flow.condense(flow.rows, None), "event_timestamp", "reason"
        ) == [(DAY, "FUTURE")]
    assert parse_spy.call_args.args[0].count() == 1


def test_single_action_per_batch_determines_which_sinks_to_write(inbox, job):
    inbox.put([*map(message, failures(11)), message(request(DAY), arrived_at=at(0))])
    df_class = type(inbox.stream())
    with ExitStack() as stack:
        write_mocks = [
            stack.enter_context(mock.patch.object(*target))
            for target in ((job, "_store"), (job.quarantine, "append"))
        ]
        action_spies = [
            stack.enter_context(
                mock.patch.object(
                    df_class,
                    action,
                    autospec=True,
                    side_effect=getattr(df_class, action),
                )
            )
            for action in ("collect", "count", "isEmpty")
        ]
        job.drain(inbox.stream())
    assert [write_mock.call_count for write_mock in write_mocks] == [1, 1]
    assert sum(action.call_count for action in action_spies) == 1


def test_batch_without_output_still_commits_window_state(inbox):
    run = inbox.runs_of(GuardedDetector)
    assert run(failures(6)).isEmpty()
    assert (
        collect_sorted_tuples(run(failures(5)), "attack_type", "failed_logins")
        == [("BRUTE_FORCE", 11)] * 6
    )


def test_future_dated_edge_case_payloads_are_quarantined_only_if_valid(inbox, job):
    inbox.put(message(text, arrived_at=at(-DAY)) for text in PAYLOADS.values())
    job.drain(inbox.stream())
    future_events_df = (
        parse_messages(inbox.everything())
        .filter(is_valid())
        .filter("event_timestamp > arrived_at")
    )
    columns = [
        "message_id",
        "arrived_at",
        "client_ip",
        "event_timestamp",
        "raw_payload",
    ]
    assert not future_events_df.isEmpty()
    assert_same_rows(
        job.quarantine.read().select(*columns), future_events_df.select(*columns)
    )


def test_quarantines_late_messages_with_nulls_duplicate_ids_and_conflicting_timestamps(
    inbox, job
):
    inbox.send([request(HOUR)])
    job.drain(inbox.stream())
    duplicate_key_json = f'{payload(request(HOUR, "overruled"))[:-1]}, "timestamp": "{at(1).isoformat()}"}}'
    nested_json = payload(
        request(2, "nested"), extra={"timestamp": at(HOUR).isoformat()}
    )
    duplicate = message(request(3, "twice"))
    undated = message(request(4, "undated"), arrived_at=None, message_id=None)
    inbox.put(
        [
            *map(
                message,
                [
                    duplicate_key_json,
                    nested_json,
                    request(5, None),
                    None,
                    request(HOUR),
                ],
            ),
            duplicate,
            duplicate,
            undated,
        ]
    )
    job.drain(inbox.stream())
    late_events = [
        (1, "overruled"),
        (2, "nested"),
        (3, "twice"),
        (3, "twice"),
        (4, "undated"),
    ]
    actual = collect_sorted_tuples(
        job.quarantine.read(), "event_timestamp", "client_ip", "reason", "lost_windows"
    )
    assert actual == [(*event, "LATE", 6) for event in late_events]
