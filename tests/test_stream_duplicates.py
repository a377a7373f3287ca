"""Tests that the deduplicator scans its first batch once and deduplicates it like any later batch."""

from unittest import mock

import pytest

from reqwatch.sources.tables import Table
from reqwatch.streaming.requests import RequestDeduplicator
from tests.rows import message, request, collect_sorted_tuples


def test_initial_backlog_is_scanned_once_without_caching(inbox):
    def append_spy(table, df, write_id):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_names.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
        original_append(table, df, write_id)

    leaf_names, original_append = [], Table.append
    with mock.patch.object(Table, "append", append_spy):
        assert (
            inbox.runs_of(RequestDeduplicator)(
                [request(0), request(0, request_id=None)] * 2
            ).count()
            == 3
        )
    assert leaf_names == ["LogicalRDD"]


# The malformed payload is synthetic test data.
@pytest.mark.parametrize(
    "earlier",
    [[], ["{broken"], [request(0, "other")]],
    ids=["first", "after junk", "later"],
)
def test_nulls_and_duplicate_ids_are_handled_consistently_across_batches(
    inbox, earlier
):
    run = inbox.runs_of(RequestDeduplicator)
    run(earlier)
    retried = request(0, request_id="r", country=None)
    without_id = request(0, request_id=None)
    payloads = [
        retried,
        retried,
        retried | {"country": ""},
        request(0, request_id=""),
        without_id,
        without_id,
        None,
        "",
    ]
    inbox.put([*map(message, payloads)] * 2)
    deduplicated = collect_sorted_tuples(
        run().filter("client_ip = 'a'"), "request_id", "country"
    )
    assert deduplicated == [*[(None, "XA")] * 4, ("", "XA"), ("r", None), ("r", "")]
