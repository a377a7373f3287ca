"""A file-based streaming source that tests write input to."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reqwatch import schemas
from reqwatch.sources.inputs import stream_parquet
from reqwatch.streaming.job import StreamJob
from tests.rows import message, write_parquet


class Inbox:
    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = schemas.MESSAGE
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._deliveries = 0
        folder.mkdir()

    def put(self, rows: Iterable[dict]) -> None:
        """Write rows to one Parquet file atomically, so a running stream never reads a partial file."""
        self._deliveries += 1
        write_parquet(self.folder / ".partial", rows, self.schema)
        (self.folder / ".partial").rename(self.folder / f"{self._deliveries}.parquet")

    def send(self, payloads: Iterable[dict | str | None]) -> None:
        """Write requests or other payloads as topic messages."""
        self.put(map(message, payloads))

    def stream(self, **options: str) -> DataFrame:
        return stream_parquet(self.spark, str(self.folder), self.schema, **options)

    def everything(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self.folder))

    def runs_of(
        self, job_class: type[StreamJob], **job_kwargs: object
    ) -> Callable[..., DataFrame]:
        """Return a function that sends payloads and runs a new job instance to completion, simulating a restart."""

        def run(payloads: Iterable[dict | str | None] = ()) -> DataFrame:
            if payloads:
                self.send(payloads)
            return job_class(
                self.spark, str(self.folder.parent / "job"), **job_kwargs
            ).drain(self.stream())

        return run


def await_batches(
    query: StreamingQuery, num_batches: int, timeout: float = 180
) -> None:
    """Wait until a running query has completed ``num_batches`` non-empty micro-batches."""
    deadline = time.monotonic() + timeout
    while (
        sum(progress.numInputRows > 0 for progress in query.recentProgress)
        < num_batches
    ):
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline
