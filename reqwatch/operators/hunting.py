"""Threat-hunting queries for attacks that the per-client, per-minute rules cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.functions import rules
from reqwatch.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    shift_time,
    time_bucket,
    utc_date,
)
from reqwatch.functions.numbers import saturate_split_sum, saturating_sum, split_sum
from reqwatch.functions.requests import (
    is_failed_login,
    is_ipv4,
    is_server_error,
    is_success,
    extract_subnet,
)
from reqwatch.operators.detection import filter_normal_windows
from reqwatch.operators.lookups import filter_sensitive_routes, with_routes
from reqwatch.operators.running import (
    RANGE_BLOCK_COLUMNS,
    in_even_blocks,
    with_preceding_aggregates,
)
from reqwatch.operators.windows import (
    merge_partial_sums,
    slice_number,
    sliding_sums,
    window_metrics,
    explode_slice_windows,
)
from reqwatch.settings import DEFAULTS, RuleLimits, Settings
from reqwatch.sources.scratch import materialize


def detect_sensitive_route_abuse(
    logs: DataFrame, routes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the endpoint abuse rule per client and sensitive route, so findings identify the affected route."""
    windows = window_metrics(
        filter_sensitive_routes(logs, routes),
        settings.windowing,
        ["client_ip", "route"],
    )
    return windows.filter(rules.strains_endpoints(settings.rules)).select(
        "window_start", "client_ip", "route", "total_requests", "avg_response_time"
    )


def subnet_attacks(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find /16 subnets whose IPs match no rule individually but together trigger the flood or brute-force rule."""
    limits = settings.rules
    client_ip = F.col("client_ip")
    attack_type = F.when(rules.floods(limits), rules.FLOOD).when(
        rules.guesses_passwords(limits), rules.BRUTE_FORCE
    )
    return (
        filter_normal_windows(
            window_metrics(logs.filter(is_ipv4(client_ip)), settings.windowing), limits
        )
        .groupBy("window_start", extract_subnet(client_ip).alias("subnet"))
        .agg(
            F.count("*").alias("client_count"),
            *merge_partial_sums(["total_requests", "failed_logins"]),
        )
        .withColumn("attack_type", attack_type)
        .filter(F.col("attack_type").isNotNull())
    )


def detect_endpoint_error_spikes(
    logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the server-error rule per endpoint. Many failing clients indicate an outage; one indicates a bad client."""
    tagged = logs.withColumn(
        "failing_client", F.when(is_server_error(), F.col("client_ip"))
    )
    counts = sliding_sums(
        tagged,
        ["endpoint", "failing_client"],
        [F.count("*").alias("requests")],
        settings.windowing,
    )
    errors = F.when(F.col("failing_client").isNotNull(), F.col("requests")).otherwise(0)
    return (
        counts.groupBy("window_start", "endpoint")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.sum(errors).alias("error_5xx_count"),
            (F.sum(errors) / F.sum("requests")).alias("error_rate"),
            F.count("failing_client").alias("failing_clients"),
            F.max(errors).alias("top_client_errors"),
        )
        .filter(rules.causes_errors(settings.rules))
    )


def detect_path_scanners(
    logs: DataFrame, routes: DataFrame, path_threshold: int = 20
) -> DataFrame:
    """Find client-hours where most requests go to unserved paths, covering over ``path_threshold`` distinct ones."""
    unknown_path = F.when(~F.col("is_served"), F.col("path")).alias("unknown_path")
    return (
        with_routes(logs, routes)
        .groupBy(
            "client_ip",
            floor_time("event_timestamp", HOUR).alias("hour_start"),
            unknown_path,
        )
        .count()
        .groupBy("client_ip", "hour_start")
        .agg(
            F.sum("count").alias("request_count"),
            F.sum(F.when(F.col("unknown_path").isNotNull(), F.col("count"))).alias(
                "unknown_requests"
            ),
            F.count("unknown_path").alias("unknown_paths"),
        )
        .filter(
            (F.col("unknown_paths") > path_threshold)
            & (2 * F.col("unknown_requests") > F.col("request_count"))
        )
    )


def detect_slow_exfiltration(
    logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find client-days whose total bytes exceed the payload limit although no single window does.

    A client-day has at most 8,640 slices, and only days above the limit are exploded into windows.
    """
    limit = settings.rules.payload_bytes
    day_keys = ["client_ip", "attack_day"]
    day_window = Window.partitionBy(*day_keys)
    daily_bytes = saturate_split_sum(
        *(part.over(day_window) for part in split_sum("bytes"))
    )
    days_over_limit = (
        logs.filter(F.col("bytes_sent").isNotNull())
        .groupBy(
            "client_ip",
            utc_date("event_timestamp").alias("attack_day"),
            slice_number(settings.windowing),
        )
        .agg(
            F.count("*").alias("requests"), saturating_sum("bytes_sent").alias("bytes")
        )
        .withColumns(
            {
                "request_count": F.sum("requests").over(day_window),
                "total_bytes": daily_bytes,
            }
        )
        .filter(F.col("total_bytes") > limit)
    )
    daily_cols = [*day_keys, "request_count", "total_bytes"]
    return (
        days_over_limit.select(
            *daily_cols, "bytes", explode_slice_windows(settings.windowing)
        )
        .groupBy(*daily_cols, "window")
        .agg(saturating_sum("bytes").alias("bytes"))
        .groupBy(*daily_cols)
        .agg(F.max("bytes").alias("peak_window_bytes"))
        .filter(F.col("peak_window_bytes") <= limit)
    )


def slow_brute_force(logs: DataFrame, limits: RuleLimits = DEFAULTS.rules) -> DataFrame:
    """Find client-days whose failed logins exceed the limit in a rolling hour but never in a rolling minute.

    Each failure increments both rolling counts, then decrements them an hour and a minute later respectively. The
    counts are running sums of these deltas, computed in blocks. Days that exceed the limit in any one-minute bucket
    are filtered out before sorting.
    """
    ts = F.col("event_timestamp")
    day_keys = ["client_ip", "attack_day"]
    affected_days = F.array_distinct(
        F.array(utc_date(ts), utc_date(shift_time(ts, HOUR)))
    )
    failures = logs.filter(is_failed_login()).select(
        "client_ip", ts, F.explode(affected_days).alias("attack_day")
    )
    is_same_day = (utc_date(ts) == F.col("attack_day")).cast("int")
    candidates = (
        failures.groupBy(*day_keys, time_bucket(ts, MINUTE))
        .agg(F.count("*").alias("affecting"), F.sum(is_same_day).alias("own"))
        .groupBy(*day_keys)
        .agg(
            F.sum("affecting").alias("affecting"), F.max("own").alias("loudest_minute")
        )
        .filter(
            (F.col("affecting") > limits.failed_logins)
            & F.col("loudest_minute").between(1, limits.failed_logins)
        )
    )

    def build_delta(
        offset_seconds: int, day_delta: Column | int, hour_delta: int, minute_delta: int
    ) -> Column:
        fields = {
            "instant": shift_time(ts, offset_seconds),
            "own": day_delta,
            "hour": hour_delta,
            "minute": minute_delta,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    delta_array = F.array(
        build_delta(0, is_same_day, 1, 1),
        build_delta(HOUR, 0, -1, 0),
        build_delta(MINUTE, 0, 0, -1),
    )
    deltas = (
        failures.join(materialize(candidates, "quiet-days"), day_keys, "semi")
        .select(*day_keys, F.inline(delta_array))
        .groupBy(*day_keys, "instant")
        .agg(*merge_partial_sums(["own", "hour", "minute"]))
    )
    blocks = in_even_blocks(deltas, [*day_keys, "instant"])
    preceding_sums = {"earlier_hour": "hour", "earlier_minute": "minute"}
    return (
        with_preceding_aggregates(
            blocks, day_keys, ["instant"], RANGE_BLOCK_COLUMNS, sums=preceding_sums
        )
        .filter(F.col("own") > 0)
        .groupBy(*day_keys)
        .agg(
            F.sum("own").alias("failed_logins"),
            *(
                F.max(F.col(total) + F.col(period)).alias(f"peak_{period}")
                for total, period in preceding_sums.items()
            ),
        )
        .filter(
            (F.col("peak_hour") > limits.failed_logins)
            & (F.col("peak_minute") <= limits.failed_logins)
        )
    )


def login_breakthroughs(
    logs: DataFrame,
    limits: RuleLimits = DEFAULTS.rules,
    lookback_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Find successful requests that end a run of failed logins by the same client on the same endpoint.

    Nearly all requests succeed, so failure counts are used first to narrow down the time buckets to sort. Those
    buckets are processed in blocks, in reverse time order, to match each failure to the next success.
    """
    key_cols = ["client_ip", "endpoint"]
    event_bucket = time_bucket("event_timestamp", lookback_seconds)
    bucket = F.col("stretch")
    candidate_buckets = (
        logs.filter(is_failed_login())
        .select(
            *key_cols,
            F.explode(F.array(event_bucket, event_bucket + 1)).alias("stretch"),
        )
        .groupBy(*key_cols, bucket)
        .count()
        .filter(F.col("count") > limits.failed_logins)
        .select(*key_cols, F.explode(F.array(bucket - 1, bucket)).alias("stretch"))
    )
    # Negate timestamps to reverse the sort order, so the running maximum over successes gives the next success.
    negated_ts = -F.unix_micros("event_timestamp")
    per_timestamp = (
        logs.filter(is_failed_login() | is_success())
        .withColumn("stretch", event_bucket)
        .join(
            materialize(candidate_buckets, "login-runs"), [*key_cols, "stretch"], "semi"
        )
        .groupBy(*key_cols, negated_ts.alias("age"))
        .agg(
            F.count_if(is_failed_login()).alias("failures"),
            F.max(F.when(is_success(), negated_ts)).alias("success"),
        )
    )
    blocks = in_even_blocks(per_timestamp, [*key_cols, "age"])
    micros_to_success = F.col("age") - F.col("next_success")
    return (
        with_preceding_aggregates(
            blocks,
            key_cols,
            ["age"],
            RANGE_BLOCK_COLUMNS,
            maxima={"next_success": "success"},
        )
        .filter(
            F.col("success").isNull()
            & (micros_to_success <= lookback_seconds * MICROS_PER_SECOND)
        )
        .groupBy(
            *key_cols, F.timestamp_micros(-F.col("next_success")).alias("success_time")
        )
        .agg(
            F.sum("failures").alias("failed_logins"),
            F.timestamp_micros(-F.max("age")).alias("first_failure"),
        )
        .filter(rules.guesses_passwords(limits))
    )


def detect_distributed_logins(
    failures: DataFrame, limits: RuleLimits = DEFAULTS.rules
) -> DataFrame:
    """Find endpoint windows where the number of clients failing within the failed-login limit exceeds that limit.

    ``failures`` holds ``failed_logins`` per ``window_start``, ``endpoint``, ``client_ip`` and ``country``.
    """
    group_cols = ["window_start", "endpoint"]
    by_client = Window.partitionBy(*group_cols, "client_ip").orderBy("country")
    full_frame = by_client.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        failures.withColumns(
            {
                "own": F.sum("failed_logins").over(full_frame),
                "row": F.row_number().over(by_client),
            }
        )
        .filter(F.col("own") <= limits.failed_logins)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.col("row") == 1).alias("quiet_clients"),
            F.sum("failed_logins").alias("failed_logins"),
            F.count_distinct("country").alias("country_count"),
        )
        .filter(F.col("quiet_clients") > limits.failed_logins)
    )
