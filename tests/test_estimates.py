"""Check that approximate results are within their error bounds, using exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import DAY
from reqwatch.jobs.models import store_client_summaries
from reqwatch.operators import sketches
from reqwatch.plans import detection, forensics, hunting, streams
from reqwatch.plans.detection_sql import WINDOW_METRICS
from reqwatch.plans.forensics_sql import GEO_THREAT_MATRIX
from reqwatch.plans.messages_sql import VALID_EVENTS
from tests.rows import at, make_df, records, collect_sorted_tuples
from tests.support import run_sql

ROUTED_LOGS_SQL = """(
    SELECT l.*, coalesce(e.endpoint, 'OTHER') AS route, event_timestamp::DATE AS request_day
    FROM raw_api_logs l LEFT JOIN api_endpoints e ON e.endpoint = split_part(l.endpoint, '?', 1)
)"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, *key_cols):
    indexed = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(indexed) == len(rows) > 0
    return indexed


def pair_with_exact_rows(result, sql, data_dir, *key_cols):
    actual = index_by_key(records(result), *key_cols)
    exact = index_by_key(run_sql(sql, data_dir).to_pylist(), *key_cols)
    assert actual.keys() == exact.keys()
    return [(actual[key], exact[key]) for key in exact]


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def is_quantile(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_estimates_attackers_per_country(spark, data_dir):
    result = forensics.approx_geo_attackers(spark, data_dir)
    for actual, exact in pair_with_exact_rows(
        result, GEO_THREAT_MATRIX, data_dir, "country", "attack_type"
    ):
        assert actual["approx_attackers"] == approx_count(exact["unique_attackers"])
        assert actual["approx_attackers"] >= 1


def test_estimates_distinct_clients_per_route(spark, data_dir):
    sql = f"""
        SELECT route, request_day, count(*) AS requests, count(DISTINCT client_ip) AS day,
            (SELECT count(DISTINCT client_ip) FROM {ROUTED_LOGS_SQL} w
             WHERE w.route = d.route AND w.request_day BETWEEN d.request_day - 6 AND d.request_day) AS week
        FROM {ROUTED_LOGS_SQL} d GROUP BY route, request_day
    """
    for actual, exact in pair_with_exact_rows(
        hunting.approx_distinct_clients(spark, data_dir),
        sql,
        data_dir,
        "route",
        "request_day",
    ):
        assert actual["request_count"] == exact["requests"]
        assert (actual["day_clients"], actual["week_clients"]) == (
            approx_count(exact["day"]),
            approx_count(exact["week"]),
        )
        assert actual["day_clients"] >= 1


def test_estimates_latency_percentiles(spark, data_dir):
    sql = f"""
        SELECT route, request_day, list(response_time_ms ORDER BY response_time_ms) AS ordered
        FROM {ROUTED_LOGS_SQL} WHERE response_time_ms IS NOT NULL GROUP BY ALL
    """
    result = hunting.approx_latency_percentiles(spark, data_dir)
    for actual, exact in pair_with_exact_rows(
        result, sql, data_dir, "route", "request_day"
    ):
        assert actual["request_count"] == len(exact["ordered"])
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert is_quantile(actual[name], exact["ordered"], quantile, 0.002)


def test_estimates_metric_quantiles(spark, data_dir):
    sql = f"""
        SELECT feature, list(value ORDER BY value) AS ordered
        FROM (UNPIVOT ({WINDOW_METRICS}) ON {", ".join(schemas.FEATURES)} INTO NAME feature VALUE value) GROUP BY ALL
    """
    for actual, exact in pair_with_exact_rows(
        detection.threshold_calibration(spark, data_dir), sql, data_dir, "feature"
    ):
        assert (actual["window_count"], actual["max_value"]) == (
            len(exact["ordered"]),
            exact["ordered"][-1],
        )
        for name, quantile in {"p95": 0.95, "p99": 0.99, "p999": 0.999}.items():
            assert is_quantile(actual[name], exact["ordered"], quantile, 0.0002)


def test_finds_heavy_hitters(spark, data_dir):
    sql = f"""
        SELECT date_trunc('hour', event_timestamp) AS hour_start, client_ip, count(*) AS own,
            (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS everyone
        FROM ({VALID_EVENTS}) GROUP BY hour_start, client_ip
    """
    exact = index_by_key(run_sql(sql, data_dir).to_pylist(), "hour_start", "client_ip")
    actual = index_by_key(
        records(streams.heavy_hitter_stream(spark, data_dir)), "hour_start", "client_ip"
    )
    assert {
        key for key, row in exact.items() if row["own"] > 0.01 * row["everyone"]
    } <= actual.keys()
    for key, row in actual.items():
        client_requests = exact[key]["own"]
        total_requests = exact[key]["everyone"]
        assert row["hour_requests"] == total_requests
        assert (
            client_requests
            >= 0.005 * total_requests
            >= abs(row["approx_requests"] - client_requests)
        )


def make_distinct_client_logs(spark, start_id, end_id, day):
    return spark.range(start_id, end_id).select(
        F.col("id").cast("string").alias("client_ip"),
        F.lit("/list").alias("endpoint"),
        F.lit(at(day * DAY)).alias("event_timestamp"),
        F.lit("XA").alias("country"),
        F.lit("BRUTE_FORCE").alias("attack_type"),
    )


def test_high_cardinality_sketches_stay_small_and_merge_across_runs(spark, tmp_path):
    routes_df = make_df(spark, [{"endpoint": "/list"}], schemas.ROUTE)
    for start_id, end_id, day in [
        (0, 200_000, 0),
        (100_000, 300_000, 6),
        (300_000, 300_010, 7),
    ]:
        summaries_df = store_client_summaries(
            make_distinct_client_logs(spark, start_id, end_id, day),
            routes_df,
            str(tmp_path),
        )
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_tuples(summaries_df, "clients"))
        < 17_000
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_distinct_clients(summaries_df),
        "request_day",
        "day_clients",
        "week_clients",
    )
    exact = [(200_000, 200_000), (200_000, 300_000), (10, 200_010)]
    assert [row[1:] for row in estimates] == [
        (approx_count(day), approx_count(week)) for day, week in exact
    ]


def test_high_cardinality_estimate_ignores_duplicates(spark):
    logs_df = make_distinct_client_logs(spark, 0, 100_000, 0)
    duplicated_df = logs_df.union(logs_df).repartition(3)
    estimate = collect_sorted_tuples(sketches.estimate_geo_attackers(logs_df, logs_df))
    assert estimate == [("XA", "BRUTE_FORCE", approx_count(100_000))]
    assert (
        collect_sorted_tuples(
            sketches.estimate_geo_attackers(duplicated_df, duplicated_df)
        )
        == estimate
    )
