"""Scalability tests for large archives: scan pruning, broadcast size checks and skew handling."""

import re
import subprocess
import sys
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import DAY
from reqwatch.jobs.maintenance import in_compact_files
from reqwatch.jobs.models import BaselineStore
from reqwatch.operators import (
    clipping,
    components,
    evidence,
    forensics,
    forest,
    hunting,
    lookups,
)
from reqwatch.operators.baselines import score_samples
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.operators.running import in_even_blocks
from reqwatch.operators.windows import (
    compute_minute_samples,
    window_metrics,
    window_metrics_between,
)
from reqwatch.plans import forensics_sql, hunting_sql
from reqwatch.plans.catalog import PLANS
from reqwatch.session import session_settings
from reqwatch.settings import Windowing
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import materialize
from reqwatch.sources.warehouse import Warehouse
from reqwatch.streaming.detector import WindowTracker
from reqwatch.streaming.job import _WRITE_BUFFER_CONF, _get_state_settings
from tests.odd_data import write_tables
from tests.rows import at, make_df, message, request, collect_sorted_tuples
from tests.support import (
    assert_aggregates_slices_only,
    assert_matches_sql,
    measure_peak_memory_bytes,
    physical_plan,
    run_with_small_state_stores,
)

SINGLE_PARTITION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}

WINDOWED_JOBS = [
    "subnet_attacks",
    "alert_windows",
    "backfill_alerts",
    "classify_windows",
    "forest_rule_agreement",
    "forest_scores",
    "forest_train",
    "hybrid_classification",
    "merge_recomputed_alerts",
    "normalized_features",
    "reconcile_alerts",
    "window_metrics",
    "feature_drift_report",
    "rule_overlap",
    "threshold_calibration",
    "threshold_profile_alerts",
    "combined_verdict_stream",
    "hybrid_alert_stream",
]


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory):
    data = DataFolder(spark, odd_dir)
    tables = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    tables.load(data.logs(), data.alerts())
    return tables


def get_scan_detail(df, field_name):
    return re.search(rf"^{field_name}: (.*)$", physical_plan(df), re.MULTILINE)[1]


def test_window_metrics_prunes_scan_to_five_columns(warehouse):
    columns = re.findall(
        r"(\w+):", get_scan_detail(window_metrics(warehouse.logs.read()), "ReadSchema")
    )
    assert columns == [
        "client_ip",
        "status_code",
        "response_time_ms",
        "bytes_sent",
        "event_timestamp",
    ]


def test_peak_memory_does_not_grow_with_windows_per_request(spark):
    fields = {name: F.lit(value) for name, value in request().items()} | {
        "client_ip": F.col("id").cast("string")
    }
    events_df = spark.range(30_000, numPartitions=1).withColumns(fields)
    with session_settings(spark, SINGLE_PARTITION_CONF):
        tumbling_peak, sliding_peak = (
            measure_peak_memory_bytes(window_metrics(events_df, Windowing(60, slide)))
            for slide in (60, 1)
        )
    assert sliding_peak < 1.25 * tumbling_peak


@pytest.mark.parametrize("name", WINDOWED_JOBS)
def test_jobs_avoid_hash_aggregation_by_client_window(spark, empty_dir, name):
    assert_aggregates_slices_only(lambda: PLANS[name](spark, empty_dir))


@pytest.mark.parametrize("name", ["combined_verdict_stream", "hybrid_alert_stream"])
def test_state_store_count_scales_with_backlog(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, log_messages=[message(request(0, f"client-{n}")) for n in range(50)]
    )
    verdicts_df, store_counts = run_with_small_state_stores(
        30, lambda: PLANS[name](spark, data_dir)
    )
    assert store_counts == {10}
    assert collect_sorted_tuples(verdicts_df, "total_requests") == 300 * [(1,)]


def test_restart_preserves_initial_state_store_count(spark, inbox):
    for backlog in (50, 0):
        run = inbox.runs_of(WindowTracker, backlog=backlog)
        inbox.send(request(0, f"client-{n}") for n in range(50))
        windows_df, store_counts = run_with_small_state_stores(30, run)
        assert store_counts == {10}
    assert collect_sorted_tuples(windows_df, "total_requests") == 300 * [(2,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_write_buffer_shrinks_with_more_state_stores_unless_configured(spark):
    assert [
        _get_state_settings(spark, num_stores).get(_WRITE_BUFFER_CONF)
        for num_stores in (8, 16, 1000)
    ] == [None, "32", "8"]
    with session_settings(spark, {_WRITE_BUFFER_CONF: "100"}):
        assert _WRITE_BUFFER_CONF not in _get_state_settings(spark, 16)


def test_window_range_prunes_date_partitions_and_pushes_down_filters(warehouse):
    one_day_df = window_metrics_between(warehouse.logs.read(), at(0), at(DAY))
    assert re.findall(
        r"[<>]= [\d-]+", get_scan_detail(one_day_df, "PartitionFilters")
    ) == [">= 2025-01-10", "<= 2025-01-11"]
    assert "LessThan(event_timestamp" in get_scan_detail(one_day_df, "PushedFilters")


def test_critical_alerts_query_pushes_down_date_and_severity_filters(warehouse):
    critical_df = forensics.get_critical_alerts(
        warehouse.alerts.read(), date(2025, 1, 10)
    )
    assert "= 2025-01-10" in get_scan_detail(critical_df, "PartitionFilters")
    assert "EqualTo(severity,CRITICAL)" in get_scan_detail(critical_df, "PushedFilters")


@pytest.mark.parametrize(
    "name", ["request_rate_series", "recent_logs", "recent_alerts"]
)
def test_feeds_push_down_time_filter(spark, sample_dir, tmp_path, name):
    data = DataFolder(spark, sample_dir)
    tables = Warehouse(spark, str(tmp_path))
    tables.load(data.logs(), data.alerts())
    feed_df = PLANS[name](spark, tables.root)
    assert "GreaterThanOrEqual(" in get_scan_detail(feed_df, "PushedFilters")
    assert_matches_sql(feed_df, getattr(forensics_sql, name.upper()), sample_dir)


def test_archived_timestamps_have_min_max_statistics_for_data_skipping(warehouse):
    row_group = pq.read_metadata(warehouse.logs.read().inputFiles()[0]).row_group(0)
    assert row_group.column(
        schemas.EVENT.names.index("event_timestamp")
    ).statistics.has_min_max


def test_compaction_shuffles_once(warehouse):
    plan = physical_plan(in_compact_files(warehouse.logs.read(), {"2025-01-10": 3}))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_compaction_uses_one_task_per_file_and_deduplicates_with_one_sort(spark):
    requests = [
        request(day * DAY + 7 * step % 200) for day in range(3) for step in range(200)
    ]
    files_per_day = {"2025-01-10": 4, "2025-01-11": 1, "2025-01-12": 5}
    compacted_df = in_compact_files(
        make_df(spark, 2 * requests, schemas.ARCHIVED_EVENT), files_per_day
    )
    assert re.findall(
        r"^\(\d+\) (Sort|\w*Aggregate)\b", physical_plan(compacted_df), re.MULTILINE
    ) == ["Sort"]
    rows = compacted_df.select(
        F.spark_partition_id().alias("task"), "dt", "event_timestamp"
    ).collect()
    assert rows == sorted(rows) and len(rows) == len(requests)
    assert {(row.task, row.dt) for row in rows} == set(
        enumerate(day for day in files_per_day for _ in range(files_per_day[day]))
    )


def test_baselines_are_filtered_to_batch_clients_before_shuffle(
    spark, warehouse, tmp_path
):
    baselines = BaselineStore(spark, str(tmp_path)).learn(warehouse.logs.read())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            score_samples(
                compute_minute_samples(make_df(spark, [request()], schemas.EVENT)),
                baselines,
            )
        )
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Filter|Project).*\n)*.*Scan parquet", plan
    )


@pytest.mark.parametrize(
    "hunt, found",
    [(hunting.login_breakthroughs, 100_001), (hunting.slow_brute_force, 1)],
)
def test_skewed_client_with_distinct_timestamps_is_sorted_in_parallel(
    spark, monkeypatch, hunt, found
):
    def partition_spy(df, order):
        partitioned_dfs.append(in_even_blocks(df, order))
        return partitioned_dfs[-1]

    partitioned_dfs = []
    fields = request(status_code=401)
    flood_df = spark.range(100_000).select(
        *(F.lit(fields[name]).alias(name) for name in schemas.REQUEST.names), "id"
    )
    flood_df = flood_df.withColumn(
        "id", F.timestamp_micros(F.unix_micros(F.lit(at(-300))) + 1000 * F.col("id"))
    )
    logs_df = make_df(
        spark, [request(5, status_code=401), request(6)], schemas.EVENT
    ).union(flood_df)
    monkeypatch.setattr(hunting, "in_even_blocks", partition_spy)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_tuples(hunt(logs_df), "failed_logins") == [(found,)]
    range_sizes = [
        row_count
        for (row_count,) in collect_sorted_tuples(
            partitioned_dfs[0].groupBy("sort_range").count(), "count"
        )
    ]
    assert max(range_sizes) < sum(range_sizes) / 4


@pytest.mark.parametrize("hub, leaf", ["ab", "ba"])
def test_edge_contraction_uses_skew_join_for_hub_vertex(spark, hub, leaf):
    star_edges_df = materialize(
        spark.range(1, 100_000, numPartitions=8).selectExpr(
            f"0L AS {hub}", f"id AS {leaf}"
        ),
        "star",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        contracted_df = components._contract_edges(
            star_edges_df, components._select_merge_targets(star_edges_df, step=0)
        )
        contracted_df.collect()
        assert "skew=true" in physical_plan(contracted_df)


def test_filters_on_parsed_fields_do_not_reparse_json(spark, odd_dir):
    events_df = parse_valid_events(DataFolder(spark, odd_dir).messages())
    filtered_df = events_df.filter("status_code = 401 AND country = 'XA'")
    assert (
        physical_plan(filtered_df).count("from_json")
        == physical_plan(events_df).count("from_json")
        == 2
    )


def test_executor_code_unpickles_without_importing_package(tmp_path):
    pickled = cloudpickle.dumps(
        [forest._build_tree, forest._LeafIndex, clipping._clip_histograms]
    )
    executor_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'reqwatch' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", executor_script], input=pickled, cwd=tmp_path, check=True
    )


def test_broadcast_check_accounts_for_string_length(spark):
    assert lookups.is_broadcastable(spark.range(1000).select(F.repeat(F.lit("x"), 100)))
    assert not lookups.is_broadcastable(
        spark.range(1000).select(F.repeat(F.lit("x"), 100_000).alias("path"))
    )


@pytest.mark.parametrize(
    "nested",
    ["struct(text)", "array(text)", "map(id, text)", "array_repeat(id, length(text))"],
)
def test_broadcast_check_accounts_for_nested_value_size(spark, nested):
    def make_nested_df(length):
        return (
            spark.range(1000)
            .withColumn("text", F.repeat(F.lit("x"), length))
            .selectExpr(f"{nested} AS value")
        )

    assert lookups.is_broadcastable(make_nested_df(100))
    assert not lookups.is_broadcastable(make_nested_df(40_000))


@pytest.mark.parametrize(
    "name, sql",
    [
        ("targeted_endpoints", forensics_sql.TARGETED_ENDPOINTS),
        ("geo_threat_matrix", forensics_sql.GEO_THREAT_MATRIX),
        ("endpoint_scanners", hunting_sql.ENDPOINT_SCANNERS),
    ],
    ids=["targeted_endpoints", "geo_threat_matrix", "endpoint_scanners"],
)
def test_shuffle_join_fallback_matches_reference_sql(
    spark, odd_dir, monkeypatch, name, sql
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = PLANS[name](spark, odd_dir)
        assert_matches_sql(result_df, sql, odd_dir)
        assert "BroadcastExchange" not in physical_plan(result_df)


def test_counts_trillion_pairs_for_one_ip_without_join_explosion(spark):
    skewed_df = spark.range(1_000_000).select(
        F.when(F.col("id") >= 0, "proxy").alias("client_ip"),
        F.lit("/list").alias("endpoint"),
        F.lit("DDoS_ATTACK").alias("attack_type"),
        F.lit(2).alias("total_requests"),
        F.timestamp_seconds(F.col("id") % 3).alias("window_start"),
        F.timestamp_seconds(F.col("id") % 3 + 60).alias("window_end"),
        F.timestamp_seconds(F.col("id") % 50 + 5).alias("event_timestamp"),
    )
    alerts_df = skewed_df.drop("endpoint", "event_timestamp")
    logs_df = skewed_df.select("client_ip", "endpoint", "event_timestamp")
    assert collect_sorted_tuples(forensics.targeted_endpoints(alerts_df, logs_df)) == [
        ("/list", 10**12, 2 * 10**12)
    ]
    assert collect_sorted_tuples(
        evidence.endpoints_under_attack(alerts_df, logs_df)
    ) == [("/list", 10**12, 2 * 10**12, 10**6, 1)]
