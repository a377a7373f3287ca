"""Topic publishing: lossless round trips, message keys, partitioning and ordering. No broker is required."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.payloads import request_envelope
from reqwatch.operators.parsing import parse_alerts, parse_valid_events
from reqwatch.plans import messages, streams
from reqwatch.plans.streams_sql import CAPTURED_DEAD_LETTERS, STREAMED_ALERTS
from reqwatch.session import session_settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.rows import make_df, records, request, collect_sorted_tuples
from tests.support import assert_matches_sql, assert_same_rows, list_data_files, run_sql


def test_published_requests_round_trip(spark, odd_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        published_df = messages.publish_log_events(spark, odd_dir)
    parsed_df = parse_valid_events(published_df)
    assert_same_rows(
        parsed_df.select(*schemas.EVENT.names),
        DataFolder(spark, odd_dir).logs().drop("dt"),
    )
    assert all(
        key == (client_ip or None)
        for key, client_ip in collect_sorted_tuples(
            parsed_df, "message_key", "client_ip"
        )
    )
    for (payload,) in collect_sorted_tuples(published_df, "payload"):
        document = json.loads(payload)
        assert document.keys() <= set(schemas.LOG_PAYLOAD.names)
        assert document["timestamp"].endswith("+00:00")


def test_key_partitioning_is_stable_across_runs_and_balanced(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            make_df(
                spark, (request(0, f"client-{n}") for n in range(900)), schemas.EVENT
            ),
            request_envelope(),
        )
    assignments = set(
        collect_sorted_tuples(topic.read(), "message_key", "topic_partition")
    )
    assert len(assignments) == 900
    assert Counter(partition for _, partition in assignments) == pytest.approx(
        {0: 300, 1: 300, 2: 300}, abs=50
    )


def test_messages_are_written_in_id_and_timestamp_order_per_key(
    spark, odd_dir, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        FolderTopic(spark, str(tmp_path)).publish(
            DataFolder(spark, odd_dir).logs(), request_envelope()
        )
    messages_by_key = defaultdict(list)
    for path in list_data_files(tmp_path):
        for row in pq.ParquetFile(path).read().to_pylist():
            messages_by_key[path.parent, row["message_key"]].append(
                (row["message_id"], json.loads(row["payload"])["timestamp"])
            )
    assert len(list_data_files(tmp_path)) > 3
    assert all(
        list(column) == sorted(column)
        for rows in messages_by_key.values()
        for column in zip(*rows)
    )


def test_duplicate_requests_are_distributed_across_write_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        *(F.lit(v).alias(name) for name, v in request().items())
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        FolderTopic(spark, str(tmp_path)).publish(duplicates_df, request_envelope())
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(tmp_path))
        <= 2000
    )


def test_published_alerts_round_trip(spark, odd_dir):
    published_df = streams.publish_alerts(spark, odd_dir)
    alerts_df = DataFolder(spark, odd_dir).alerts()
    assert_same_rows(parse_alerts(published_df), alerts_df.drop("dt"))
    metadata_df = published_df.drop("payload").withColumnRenamed(
        "message_key", "client_ip"
    )
    assert_same_rows(metadata_df, alerts_df.select(*metadata_df.columns))


def test_topic_detector_publishes_all_alerts_and_dead_letters(spark, odd_dir):
    published_df = streams.live_topic_alerts(spark, odd_dir)
    assert_matches_sql(
        parse_alerts(published_df.filter("topic = 'threat-alerts'")),
        STREAMED_ALERTS,
        odd_dir,
    )
    dead_letters = [
        json.loads(payload)
        for (payload,) in collect_sorted_tuples(
            published_df.filter("topic = 'dead-letter-events'"), "payload"
        )
    ]
    decoded = [
        {"raw_payload": None}
        | record
        | {"ingestion_time": datetime.fromisoformat(record["ingestion_time"])}
        for record in sorted(dead_letters, key=lambda record: record["message_id"])
    ]
    assert (
        decoded
        == run_sql(f"{CAPTURED_DEAD_LETTERS} ORDER BY message_id", odd_dir).to_pylist()
    )


def test_kafka_url_defaults_to_latest_offsets(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/api-raw-logs")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "api-raw-logs")
    assert (
        topic.reader_options().items()
        >= {"subscribe": "api-raw-logs", "startingOffsets": "latest"}.items()
    )
    assert (
        topic.writer_options().items()
        >= {"topic": "api-raw-logs", "kafka.acks": "1", "kafka.retries": "3"}.items()
    )


def test_kafka_url_query_params_become_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://one:9093/api-raw-logs?startingOffsets=earliest&kafka.security.protocol=SSL",
    )
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.writer_options()["kafka.security.protocol"] == "SSL"


@pytest.mark.parametrize(
    "address", ["kafka://", "kafka://one:9092", "kafka:///api-raw-logs"]
)
def test_incomplete_kafka_url_is_rejected(spark, address):
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, address)


def test_requests_round_trip_through_kafka_record_format(spark):
    events_df = make_df(
        spark, [request(2), request(1), request(0, ""), request(0, None)], schemas.EVENT
    )
    produced_df = to_kafka_records(events_df, request_envelope())
    assert collect_sorted_tuples(produced_df, "key") == [
        (None,),
        ("a",),
        ("a",),
        ("default_key",),
    ]
    timestamps = [
        json.loads(row["value"])["timestamp"]
        for row in records(produced_df)
        if row["key"] == "a"
    ]
    assert timestamps == sorted(timestamps)
    kafka_df = produced_df.select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    consumed_df = from_kafka_records(kafka_df)
    assert consumed_df.dtypes == make_df(spark, [], schemas.MESSAGE).dtypes
    assert_same_rows(
        parse_valid_events(consumed_df).select(*events_df.columns),
        events_df.dropna(subset="client_ip"),
    )


def test_same_offset_in_different_partitions_yields_distinct_message_ids(spark):
    kafka_df = spark.range(6).selectExpr(
        "id div 3 AS offset", "id % 3 AS partition", "0 timestamp", "0 key", "0 value"
    )
    assert (
        len(set(collect_sorted_tuples(from_kafka_records(kafka_df), "message_id"))) == 6
    )
