"""Audits of the retained topic: message quality, lateness, partitioning and point-in-time alert replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions import rules
from reqwatch.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from reqwatch.functions.numbers import or_zero
from reqwatch.operators.detection import classify
from reqwatch.operators.parsing import is_valid, parse_messages, parse_valid_events
from reqwatch.operators.running import (
    RANGE_BLOCK_COLUMNS,
    in_even_blocks,
    with_preceding_aggregates,
)
from reqwatch.operators.windows import (
    SUMS,
    merge_partial_sums,
    metrics_from_sums,
    request_sums,
    slice_number,
    explode_slice_windows,
)
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.scratch import materialize

ARRIVAL_ORDER = ["arrived_at", "message_id"]
CANDIDATE_ALLOWANCES = (0, 10, 60, 600, 3600)


def ingest_quality(messages: DataFrame) -> DataFrame:
    """Count messages per arrival hour and parse outcome, including valid ones missing a field the rules need."""
    is_incomplete = (
        F.col("status_code").isNull()
        | F.col("response_time_ms").isNull()
        | F.col("bytes_sent").isNull()
    )
    outcome = F.coalesce("error_reason", F.lit("VALID")).alias("outcome")
    counts = (
        parse_messages(messages)
        .groupBy(floor_time("arrived_at", HOUR).alias("arrival_hour"), outcome)
        .agg(
            F.count("*").alias("message_count"),
            or_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
            F.count_if(is_valid() & is_incomplete).alias("incomplete_count"),
        )
    )
    share = F.col("message_count") / F.sum("message_count").over(
        Window.partitionBy("arrival_hour")
    )
    return counts.select(
        "arrival_hour",
        "outcome",
        "message_count",
        share.alias("hour_share"),
        "payload_bytes",
        "incomplete_count",
    )


def lateness(
    messages: DataFrame, thresholds: Sequence[int] = CANDIDATE_ALLOWANCES
) -> DataFrame:
    """Count events and clients that lag the maximum event time seen so far by more than each threshold (seconds)."""
    events = materialize(
        parse_valid_events(messages).select(
            *ARRIVAL_ORDER, "client_ip", "event_timestamp"
        ),
        "arrivals",
    )
    blocks = in_even_blocks(events, ARRIVAL_ORDER)
    with_max_time = with_preceding_aggregates(
        blocks,
        [],
        ARRIVAL_ORDER,
        RANGE_BLOCK_COLUMNS,
        maxima={"newest": "event_timestamp"},
    )
    delay_micros = F.unix_micros("newest") - F.unix_micros("event_timestamp")
    client_counts = with_max_time.groupBy("client_ip").agg(
        F.count("*").alias("events"),
        *(
            F.count_if(delay_micros > seconds * MICROS_PER_SECOND).alias(
                f"late_{seconds}"
            )
            for seconds in thresholds
        ),
    )
    threshold_stats = (
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            or_zero(F.sum("events")).alias("valid_events"),
            or_zero(F.sum(f"late_{seconds}")).alias("late_events"),
            F.count_if(F.col(f"late_{seconds}") > 0).alias("late_clients"),
        )
        for seconds in thresholds
    )
    return client_counts.agg(F.array(*threshold_stats).alias("findings")).select(
        F.inline("findings")
    )


def partition_audit(messages: DataFrame) -> DataFrame:
    """Report load, hottest-key volume, keys spanning partitions and out-of-order events per topic partition."""
    has_key = F.col("message_key").isNotNull()
    group_keys = ["topic_partition", "message_key"]
    prev_block_time = F.lag("last_time", 1).over(
        Window.partitionBy(*group_keys, F.col("last_time").isNull()).orderBy("block")
    )
    key_stats = (
        _summarize_arrival_blocks(messages)
        .withColumn(
            "steps_back",
            F.col("steps_back")
            + or_zero((F.col("first_time") < prev_block_time).cast("int")),
        )
        .groupBy(*group_keys)
        .agg(*merge_partial_sums(["messages", "steps_back"]))
        .withColumn("partitions", F.count("*").over(Window.partitionBy("message_key")))
    )
    return key_stats.groupBy("topic_partition").agg(
        F.sum("messages").alias("message_count"),
        or_zero(F.sum(F.when(~has_key, F.col("messages")))).alias("keyless_count"),
        F.count("message_key").alias("key_count"),
        F.count_if(has_key & (F.col("partitions") > 1)).alias("split_keys"),
        or_zero(F.max(F.when(has_key, F.col("messages")))).alias("top_key_messages"),
        F.sum("steps_back").alias("out_of_order"),
    )


def _summarize_arrival_blocks(messages: DataFrame) -> DataFrame:
    """Aggregate by topic partition, key and arrival-order ``block``, so no single task sorts all rows of a hot key.

    Blocks are Spark range partitions, which stay balanced even when many messages share an arrival time.
    Messages without a key or a valid event time are aggregated separately, with null timestamps.
    """
    event_time = F.when(
        is_valid() & F.col("message_key").isNotNull(), F.col("event_timestamp")
    ).alias("time")
    arrivals = parse_messages(messages).select(
        "topic_partition", "message_key", *ARRIVAL_ORDER, event_time
    )
    block_keys = ["block", "topic_partition", "message_key", "is_timed"]
    arrival_window = Window.partitionBy(*block_keys).orderBy(*ARRIVAL_ORDER)
    return (
        materialize(arrivals, "arrivals")
        .repartitionByRange(*ARRIVAL_ORDER)
        .withColumns(
            {"block": F.spark_partition_id(), "is_timed": F.col("time").isNotNull()}
        )
        .withColumns(
            {
                "before": F.lag("time").over(arrival_window),
                "after": F.lead("time").over(arrival_window),
            }
        )
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("time") < F.col("before")).alias("steps_back"),
            F.max(F.when(F.col("before").isNull(), F.col("time"))).alias("first_time"),
            F.max(F.when(F.col("after").isNull(), F.col("time"))).alias("last_time"),
        )
    )


def replay_alert_updates(
    messages: DataFrame, settings: Settings = DEFAULTS, trigger_seconds: int = 10
) -> DataFrame:
    """Return every alert update the streaming detector would have emitted, with its trigger's ``batch_start``.

    All triggers are computed at once: each watermark is derived from a running maximum over earlier triggers,
    and each window's state is a running sum over the triggers that updated it.
    """
    windowing = settings.windowing
    batch_start = floor_time("arrived_at", trigger_seconds).alias("batch_start")
    slices = materialize(
        parse_valid_events(messages)
        .groupBy(batch_start, "client_ip", slice_number(windowing))
        .agg(*request_sums(), F.max("event_timestamp").alias("newest")),
        "batch-slices",
    )
    batches = slices.groupBy(
        "batch_start", time_bucket("batch_start", DAY).alias("day")
    ).agg(F.max("newest").alias("newest"))
    watermarks = with_preceding_aggregates(
        batches, [], ["batch_start"], ["day"], maxima={"seen": "newest"}
    ).select("batch_start", shift_time("seen", -windowing.lateness).alias("watermark"))
    window_end = time_bucket_start(F.col("window") + windowing.overlap, windowing.slide)
    cumulative_window = Window.partitionBy("window", "client_ip").orderBy("batch_start")
    totals = (
        slices.join(watermarks, "batch_start")
        .select("*", explode_slice_windows(windowing))
        .filter(F.col("watermark").isNull() | (window_end > F.col("watermark")))
        .repartition("window", "client_ip")
        .groupBy("window", "client_ip", "batch_start")
        .agg(*merge_partial_sums(SUMS))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in SUMS})
        .withColumn("window_start", time_bucket_start(F.col("window"), windowing.slide))
        .select("batch_start", *schemas.WINDOW_KEY, *metrics_from_sums())
    )
    return classify(
        totals.filter(rules.matches_any_rule(settings.rules)), settings.rules
    ).drop("anomaly_score")
