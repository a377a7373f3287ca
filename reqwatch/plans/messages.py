"""Parsing, publishing and auditing the raw-log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqwatch import schemas
from reqwatch.functions.payloads import request_envelope
from reqwatch.operators import audits, parsing
from reqwatch.settings import DEFAULTS, Settings
from reqwatch.sources.inputs import DataFolder
from reqwatch.sources.scratch import create_scratch_dir
from reqwatch.sources.topics import RAW_LOG_TOPIC, FolderTopic, decode_messages


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message against the log schema and flag whether it is valid."""
    parsed_df = parsing.parse_messages(DataFolder(spark, data_dir).messages())
    return parsed_df.select(
        "message_id", *schemas.EVENT.names, parsing.is_valid().alias("is_valid")
    )


def publish_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived logs to a file-backed topic as JSON messages keyed by client, then read them back."""
    topic = FolderTopic(spark, create_scratch_dir(spark, RAW_LOG_TOPIC))
    topic.publish(DataFolder(spark, data_dir).logs(), request_envelope())
    return decode_messages(topic.read()).select(
        "message_key", "topic_partition", "payload"
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages and validation failures by reason for each arrival hour."""
    return audits.ingest_quality(DataFolder(spark, data_dir).messages())


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each candidate watermark delay would drop."""
    return audits.lateness(DataFolder(spark, data_dir).messages())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and whether each client's events stay in one partition and in order."""
    return audits.partition_audit(DataFolder(spark, data_dir).messages())


def alert_update_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the alert updates emitted with a 10-second trigger interval, giving a point-in-time alert history."""
    return audits.replay_alert_updates(DataFolder(spark, data_dir).messages(), settings)
