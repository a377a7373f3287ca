"""Message topics backed by Kafka or by a directory that emulates it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.payloads import Envelope
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.tables import TableLayout, Table

# Topic names and partitions per topic for a standard deployment.
RAW_LOG_TOPIC = "api-raw-logs"
ALERT_TOPIC = "threat-alerts"
DEAD_LETTER_TOPIC = "dead-letter-events"
TOPIC_PARTITIONS = 3

# Partition columns come last in the schema, in directory nesting order.
_STORED_MESSAGE = schemas.struct_of(
    schemas.MESSAGE[:-1], first_id=schemas.LONG, topic_partition=schemas.INT
)
_MESSAGE_LAYOUT = TableLayout(
    _STORED_MESSAGE, partition="first_id", subfolder="topic_partition", keeps_order=True
)

# Reserves the low-order digits of a message ID for the Kafka partition number.
_MAX_BROKER_PARTITIONS = 100_000


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all retained messages with the ``schemas.MESSAGE`` schema."""

    def stream(self) -> DataFrame:
        """Stream incoming messages with the ``schemas.MESSAGE`` schema."""

    def publish(
        self, df: DataFrame, envelope: Envelope, write_id: str | None = None
    ) -> None:
        """Publish one message per row. Messages with the same key go to the same partition in time order."""


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value&...]``, else a ``FolderTopic``."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(spark, uri)
    topic_name = parsed_uri.path.removeprefix("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaTopic(
        spark, parsed_uri.netloc, topic_name, dict(parse_qsl(parsed_uri.query))
    )


class FolderTopic:
    """A Parquet-backed topic, with messages ordered by their unique ``message_id`` within each partition.

    Each published batch is a directory, named after its first message ID, that contains its topic partitions.
    It is committed with one atomic rename, so a streaming reader never sees one partition ahead of the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = TOPIC_PARTITIONS
    ):
        self._table = Table(spark, path, _MESSAGE_LAYOUT)
        self._files = HadoopFileSystem(spark, path)
        self._partitions = partitions
        self._first_id: int | None = None

    def read(self) -> DataFrame:
        return self._table.read().drop("first_id")

    def stream(self) -> DataFrame:
        return self._table.stream().drop("first_id")

    def publish(
        self, df: DataFrame, envelope: Envelope, write_id: str | None = None
    ) -> None:
        """Publish one message per row, range-partitioning each topic partition by time to avoid hot-key skew.

        The input partition ID breaks ties, so even large numbers of duplicate rows are spread across tasks.
        """
        first_id = F.lit(self._next_id()).cast("long")
        partition_hash = F.when(envelope.key.isNull(), F.hash(*df.columns)).otherwise(
            F.hash(envelope.key)
        )
        sort_columns = [F.col("topic_partition"), envelope.time, F.col("split")]
        messages = (
            df.withColumn(
                "topic_partition", F.pmod(partition_hash, F.lit(self._partitions))
            )
            .withColumn("split", F.spark_partition_id())
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .select(
                (first_id + F.monotonically_increasing_id()).alias("message_id"),
                first_id.alias("first_id"),
                F.current_timestamp().alias("arrived_at"),
                envelope.key.cast("binary").alias("message_key"),
                envelope.payload.cast("binary").alias("payload"),
                "topic_partition",
            )
        )
        self._table.append(messages, write_id)

    def _next_id(self) -> int:
        """Return the next unused message ID.

        Batch directories are listed only once. Later batches are found from the previous batch's maximum ID.
        """
        self._table.recover()
        if self._first_id is None:
            self._first_id = max(map(int, self._table.partitions()), default=0)
        while self._files.exists(self._table.folder(str(self._first_id))):
            (self._first_id,) = (
                self._table.read([str(self._first_id)])
                .select(F.max("message_id") + 1)
                .first()
            )
        return self._first_id


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the Spark Kafka connector; ``options`` overrides the connector settings."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            # Without this, three Kafka partitions would limit parsing to three tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "1",
            "kafka.retries": "3",
            # Prevent retries from reordering messages.
            "kafka.max.in.flight.requests.per.connection": "1",
            **self.options,
        }

    def read(self) -> DataFrame:
        options = self.reader_options() | {
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(
        self, df: DataFrame, envelope: Envelope, write_id: str | None = None
    ) -> None:
        """Publish with at-least-once delivery, since Kafka cannot deduplicate by ``write_id``."""
        to_kafka_records(df, envelope).write.save(
            format="kafka", mode="append", **self.writer_options()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``schemas.MESSAGE``. The message ID encodes the offset followed by the partition."""
    return records.select(
        (F.col("offset") * _MAX_BROKER_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
        F.col("partition").alias("topic_partition"),
    )


def to_kafka_records(df: DataFrame, envelope: Envelope) -> DataFrame:
    """Convert rows to Kafka records, repartitioned by key because Kafka only guarantees order per producer."""
    return (
        df.repartition(F.coalesce(envelope.key, envelope.payload))
        .sortWithinPartitions(envelope.time)
        .select(envelope.key.alias("key"), envelope.payload.alias("value"))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the message key and payload as UTF-8."""
    return messages.withColumns(
        {name: F.col(name).cast("string") for name in ("message_key", "payload")}
    )
