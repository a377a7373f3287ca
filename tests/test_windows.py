"""Compare sliding-window metrics with a brute-force reference implementation."""

from collections import defaultdict
from fractions import Fraction
from math import floor

from hypothesis import given, settings
from hypothesis import strategies as st

from reqwatch import schemas
from reqwatch.functions.clock import DAY, HOUR
from reqwatch.operators.windows import (
    compute_minute_samples,
    window_metrics,
    window_metrics_between,
)
from reqwatch.settings import Windowing
from reqwatch.streaming.detector import WindowTracker
from tests.rows import (
    START,
    at,
    make_df,
    request,
    seconds_since_start,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows

# Generate times near the Unix epoch and near hour boundaries, where a client's windows are split across tasks.
instants = st.builds(
    lambda *parts: sum(parts),
    st.sampled_from([-START.timestamp(), 0, HOUR]),
    st.integers(-70, 70),
    st.sampled_from([0, -0.001, 0.5]),
)
requests = st.builds(
    request,
    instants,
    st.sampled_from(["a", "A", ""]),
    status_code=st.sampled_from([None, 200, 401, 499, 500, 999]),
    response_time_ms=st.none() | st.integers(-9, 9) | st.just(2**31 - 1),
    bytes_sent=st.none() | st.integers(-(2**40), 2**40),
)


def brute_force_window_metrics(events, windowing):
    events_by_window = defaultdict(list)
    for event in events:
        latest_start = (
            floor(seconds_since_start(event["event_timestamp"]) / windowing.slide)
            * windowing.slide
        )
        for start in range(
            latest_start, latest_start - windowing.length, -windowing.slide
        ):
            events_by_window[
                start, start + windowing.length, event["client_ip"]
            ].append(event)

    def compute_metrics(group):
        statuses, latencies, sizes = (
            [event[name] for event in group if event[name] is not None]
            for name in ("status_code", "response_time_ms", "bytes_sent")
        )
        mean_latency = (
            int(Fraction(sum(latencies), len(latencies))) if latencies else None
        )
        server_errors = sum(status >= 500 for status in statuses)
        return (
            len(group),
            statuses.count(401),
            server_errors,
            mean_latency,
            sum(sizes) if sizes else None,
        )

    return sorted(
        (*window, *compute_metrics(group)) for window, group in events_by_window.items()
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(requests, min_size=20, max_size=80),
    windowing=st.sampled_from([Windowing(), Windowing(60, 60), Windowing(600, 1)]),
)
def test_window_metrics_match_reference_implementation(spark, events, windowing):
    result = collect_sorted_tuples(
        window_metrics(make_df(spark, events, schemas.EVENT), windowing)
    )
    assert result == brute_force_window_metrics(events, windowing)
    assert sum(row[3] for row in result) == windowing.overlap * len(events)


def test_total_bytes_is_exact_and_clamped_to_int64_range(spark, inbox):
    sizes_by_client = {
        "over": [2**62, 2**62, 5],
        "back": [2**62, 2**62, -7],
        "under": [-(2**63), -1, None],
    }
    events = [
        request(5 * i, client, bytes_sent=size)
        for client, sizes in sizes_by_client.items()
        for i, size in enumerate(sizes)
    ]
    for windows_df in (
        window_metrics(make_df(spark, events, schemas.EVENT)),
        inbox.runs_of(WindowTracker)(events),
    ):
        totals = collect_sorted_tuples(
            windows_df.filter(windows_df.window_start == at(0)),
            "client_ip",
            "total_bytes",
        )
        assert totals == [("back", 2**63 - 7), ("over", 2**63 - 1), ("under", -(2**63))]


def test_each_window_is_emitted_once_for_any_pattern_of_empty_slices(spark):
    events = [
        request(
            HOUR + 10 * (slice_index - 4),
            f"client-{bitmask}",
            bytes_sent=None if slice_index % 3 else 2**slice_index,
        )
        for bitmask in range(2**9)
        for slice_index in range(9)
        if bitmask >> slice_index & 1
    ]
    assert collect_sorted_tuples(
        window_metrics(make_df(spark, events, schemas.EVENT))
    ) == brute_force_window_metrics(events, Windowing())


def test_last_windows_in_range_include_next_day_requests(spark):
    events = [
        request(midnight + offset)
        for midnight in (0, DAY)
        for offset in range(-70, 70, 7)
    ]
    logs_df = make_df(spark, events, schemas.ARCHIVED_EVENT)
    windows_df = window_metrics(logs_df)
    expected_df = windows_df.filter(
        (windows_df.window_start >= at(0)) & (windows_df.window_start < at(DAY))
    )
    assert_same_rows(window_metrics_between(logs_df, at(0), at(DAY)), expected_df)


def test_minute_samples_do_not_overlap_and_have_no_nulls(spark):
    events = [
        request(0),
        request(59.999999),
        request(60, response_time_ms=None, bytes_sent=None),
    ]
    samples_df = compute_minute_samples(make_df(spark, events, schemas.EVENT))
    assert collect_sorted_tuples(samples_df) == [
        (0, "a", 2, 0, 0, 50, 2000),
        (60, "a", 1, 0, 0, 0, 0),
    ]
