"""Warehouse maintenance jobs: idempotency, preservation of unaffected data, and failure recovery."""

from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqwatch import schemas
from reqwatch.functions.clock import DAY
from reqwatch.jobs import maintenance, retention
from reqwatch.jobs.reports import report_totals, save_reports
from reqwatch.plans.warehouse import warehouse_setup
from reqwatch.plans.warehouse_sql import MERGED_ALERTS, REPORT_TOTALS
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.tables import ConcurrentWriteError
from reqwatch.sources.warehouse import Warehouse, summarize_catalog_tables
from tests.rows import (
    make_alert,
    failures,
    make_df,
    message,
    request,
    collect_sorted_tuples,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    dying_before_move,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def odd(spark, odd_dir):
    return DataFolder(spark, odd_dir)


def test_loading_and_registering_tables_is_idempotent(spark, warehouse, odd, tmp_path):
    for _ in range(2):
        warehouse.load(odd.logs(), odd.alerts(), odd.dead_letters())
        warehouse.declare("twice")
    assert_same_rows(spark.table("twice.raw_api_logs"), odd.logs())
    assert_same_rows(spark.table("twice.threat_alerts"), odd.alerts())
    assert_same_rows(spark.table("twice.dead_letter_events"), odd.dead_letters())
    assert {table.tableType for table in spark.catalog.listTables("twice")} == {
        "EXTERNAL"
    }
    for table, suffix in {
        "raw_api_logs": ".snappy.parquet",
        "threat_alerts": ".orc",
    }.items():
        assert {
            path.match(f"dt=*/*{suffix}") for path in list_data_files(tmp_path / table)
        } == {True}


def test_repeated_setup_of_same_data_dir_reuses_database(spark, odd_dir):
    first_result = collect_sorted_tuples(warehouse_setup(spark, odd_dir))
    databases = spark.catalog.listDatabases()
    assert collect_sorted_tuples(warehouse_setup(spark, f"{odd_dir}/")) == first_result
    assert spark.catalog.listDatabases() == databases


@pytest.mark.parametrize("tasks, files", [(2, 6), (8, 3)])
def test_load_repartitions_by_date_only_when_dates_span_many_tasks(
    spark, warehouse, tmp_path, tasks, files
):
    logs_df = make_df(
        spark, (request(i % 3 * DAY) for i in range(300)), schemas.ARCHIVED_EVENT
    )
    warehouse.load(logs_df.repartition(tasks, "request_id"))
    assert len(list_data_files(tmp_path)) == files


def test_reregistering_tables_adds_new_partitions_and_drops_stale_ones(
    spark, warehouse
):
    warehouse.declare("growing")
    assert summarize_catalog_tables(spark, "growing").count() == 0
    for day, dt in enumerate(["2025-01-10", "2025-01-11"]):
        warehouse.logs.replace(
            make_df(spark, [request(day * DAY)], schemas.ARCHIVED_EVENT)
        )
        warehouse.declare("growing")
        assert collect_sorted_tuples(
            summarize_catalog_tables(spark, "growing"), "dt", "row_count"
        ) == [(dt, 1)]


def test_daily_backfills_overwrite_only_target_dates_and_produce_all_alerts(
    spark, warehouse
):
    logs_df = make_df(
        spark,
        failures(6, DAY - 5) + failures(6, DAY + 5) + failures(6, DAY + 45),
        schemas.ARCHIVED_EVENT,
    )
    stale_alerts = [make_alert(day * DAY, "stale") for day in (-1, 0, 2, 3)]
    warehouse.load(alerts=make_df(spark, stale_alerts, schemas.ARCHIVED_ALERT))
    for day in (10, 11, 12, 10):
        maintenance.backfill_alerts(
            logs_df, warehouse.alerts, date(2025, 1, day), date(2025, 1, day)
        )
    midnight_alerts = [
        ("a", DAY + start, 18 if start == -10 else 12) for start in range(-50, 10, 10)
    ]
    retained_alerts = [("stale", -DAY, 0), ("stale", 3 * DAY, 0)]
    assert (
        collect_sorted_tuples(
            warehouse.alerts.read(), "client_ip", "window_start", "failed_logins"
        )
        == midnight_alerts + retained_alerts
    )


def test_merge_retried_after_crash_loses_no_alerts(spark, warehouse, odd, odd_dir):
    warehouse.load(alerts=odd.alerts())
    with dying_before_move(
        lambda target: target.endswith("threat_alerts/dt=2025-01-10")
    ):
        maintenance.merge_recomputed_alerts(odd.logs(), warehouse.alerts)
    merged_df = maintenance.merge_recomputed_alerts(
        odd.logs(), Warehouse(spark, warehouse.root).alerts
    )
    assert set(collect_sorted_tuples(merged_df, "merge_action")) == {
        ("kept",),
        ("replaced",),
    }
    assert_matches_sql(
        warehouse.alerts.read(),
        f"SELECT * EXCLUDE (merge_action) FROM ({MERGED_ALERTS})",
        odd_dir,
    )


def test_replayed_requests_are_inserted_once_without_rewriting_existing_files(
    spark, warehouse, tmp_path
):
    old_request = request(0)
    existing_request = request(DAY, request_id=None, country=None)
    new_request = request(DAY)
    warehouse.load(
        logs=make_df(
            spark,
            [old_request, existing_request, existing_request],
            schemas.ARCHIVED_EVENT,
        )
    )
    existing_files = set(list_data_files(tmp_path))
    replay_df = make_df(
        spark,
        map(message, [existing_request, new_request, new_request, "noise"]),
        schemas.MESSAGE,
    )
    for expected_counts in [(2, 1, 2, 3), (3, 0, 3, 3)]:
        result_df = maintenance.merge_replayed_logs(replay_df, warehouse.logs)
        assert collect_sorted_tuples(result_df) == [
            ("2025-01-10", 1, 0, 0, 1),
            ("2025-01-11", *expected_counts),
        ]
    assert existing_files < set(list_data_files(tmp_path))


def test_in_place_compaction_merges_files_and_is_idempotent(spark, warehouse, tmp_path):
    retried_request = request(0, country=None)
    null_id_request = request(0, request_id=None)
    batch_df = make_df(
        spark,
        [
            retried_request,
            retried_request | {"country": "XB"},
            null_id_request,
            request(DAY),
        ],
        schemas.ARCHIVED_EVENT,
    )
    for _ in range(3):
        warehouse.logs.append(batch_df)
    for rows_before in (9, 5):
        counts_df = maintenance.compact_logs(
            warehouse.logs.read(["2025-01-10"]), warehouse.logs
        )
        assert collect_sorted_tuples(counts_df, "dt", "rows_before", "rows_after") == [
            ("2025-01-10", rows_before, 5)
        ]
    assert [path.parent.name for path in list_data_files(tmp_path)] == [
        "dt=2025-01-10"
    ] + ["dt=2025-01-11"] * 3


def test_compaction_deduplicates_retry_storm_before_shuffle(
    spark, warehouse, monkeypatch
):
    rows = [request(0)] * 500 + [request(0, request_id=None)] * 300 + [request(DAY)]
    monkeypatch.setattr(
        maintenance,
        "in_compact_files",
        compaction_spy := Mock(wraps=maintenance.in_compact_files),
    )
    counts_df = maintenance.compact_logs(
        make_df(spark, rows, schemas.ARCHIVED_EVENT), warehouse.logs, file_rows=400
    )
    assert collect_sorted_tuples(counts_df, "rows_before", "rows_after") == [
        (1, 1),
        (800, 301),
    ]
    assert len(compaction_spy.call_args.args[2]) == 1


@pytest.mark.parametrize(
    "fatal_target",
    ["hourly_traffic/dt=2025-01-11", "raw_api_logs/.writes/ready", "/.replaced/"],
)
def test_crash_during_log_expiry_does_not_lose_or_double_count_requests(
    spark, warehouse, tmp_path, fatal_target
):
    def collect_history():
        return collect_sorted_tuples(
            retention.traffic_history(warehouse),
            "dt",
            "held_in",
            "total_requests",
            "avg_response_time",
        )

    def append_requests(latency):
        requests = (request(day * DAY, response_time_ms=latency) for day in range(3))
        warehouse.logs.append(make_df(spark, requests, schemas.ARCHIVED_EVENT))

    append_requests(latency=10)
    with dying_before_move(lambda target: fatal_target in target):
        retention.expire_logs(warehouse, date(2025, 1, 12))
    assert [row[2:] for row in collect_history()] == [(1, 10)] * 3
    append_requests(latency=21)
    retained_files = list_data_files(tmp_path / "raw_api_logs/dt=2025-01-12")
    for day in (11, 12, 12):
        retention.expire_logs(Warehouse(spark, warehouse.root), date(2025, 1, day))
    assert collect_history() == [
        (f"2025-01-{day}", "summary" if day < 12 else "archive", 2, 15)
        for day in (10, 11, 12)
    ]
    assert list_data_files(tmp_path / "raw_api_logs") == retained_files


def test_compaction_aborts_on_concurrent_append(spark, warehouse):
    batch_df = make_df(spark, [request(0)], schemas.ARCHIVED_EVENT)
    warehouse.logs.append(batch_df)
    snapshot_df = warehouse.logs.read()
    Warehouse(spark, warehouse.root).logs.append(batch_df)
    with pytest.raises(ConcurrentWriteError):
        maintenance.compact_logs(snapshot_df, warehouse.logs)
    assert warehouse.logs.read().count() == 2


def test_dead_letter_replay_is_idempotent(warehouse, odd):
    for _ in range(2):
        outcomes_df = maintenance.replay_dead_letters(
            odd.dead_letters(), warehouse.logs, warehouse.dead_letters
        )
    is_recovered = outcomes_df["outcome"] == maintenance.RECOVERED
    event_columns = ["request_id", "client_ip", "endpoint", "event_timestamp"]
    assert (
        collect_sorted_tuples(warehouse.logs.read(), *event_columns)
        == collect_sorted_tuples(outcomes_df.filter(is_recovered), *event_columns)
        != []
    )
    unrecovered_rows = collect_sorted_tuples(
        warehouse.dead_letters.read(), "ingestion_time", "error_reason"
    )
    assert (
        unrecovered_rows
        == collect_sorted_tuples(
            outcomes_df.filter(~is_recovered), "ingestion_time", "outcome"
        )
        != []
    )


def test_reports_are_saved_sorted_and_overwritten_on_rerun(
    warehouse, odd, odd_dir, tmp_path
):
    warehouse.load(odd.logs(), odd.alerts())
    for _ in range(2):
        saved_reports = save_reports(warehouse, str(tmp_path / "reports"))
    assert_matches_sql(report_totals(saved_reports), REPORT_TOTALS, odd_dir)
    sort_keys_by_report = {
        "top_attackers": [("total_volume", "descending")],
        "brute_force_detail": [("window_start", "descending")],
        "hourly_attack_distribution": [("attack_hour", "ascending")],
        "targeted_endpoints": [("total_hits", "descending")],
        "daily_severity_report": [("dt", "descending"), ("total_alerts", "descending")],
        "geo_threat_matrix": [("unique_attackers", "descending")],
    }
    for name, sort_keys in sort_keys_by_report.items():
        report = pa.concat_tables(
            pq.read_table(path) for path in list_data_files(tmp_path / "reports" / name)
        )
        assert report.equals(report.sort_by(sort_keys)), name
