"""Request-level streaming jobs: deduplication and enrichment with each client's alert history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch import schemas
from reqwatch.functions.clock import MINUTE, period_label
from reqwatch.functions.payloads import encode_json
from reqwatch.operators.evidence import summarize_alert_ends, with_last_alert
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.operators.parsing import parse_valid_events
from reqwatch.session import cached
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.scratch import materialize
from reqwatch.sources.tables import TableLayout, Table
from reqwatch.streaming.job import Flow, StreamJob

_DEDUPLICATED_LAYOUT = TableLayout(
    schemas.struct_of(schemas.EVENT, digest=schemas.BINARY, period=schemas.STRING),
    partition="period",
)
_REQUEST = schemas.struct_of(
    message_id=schemas.LONG,
    client_ip=schemas.STRING,
    endpoint=schemas.STRING,
    event_timestamp=schemas.TIMESTAMP,
)
_TAGGED_LAYOUT = TableLayout(
    schemas.struct_of(
        _REQUEST, last_alert_end=schemas.TIMESTAMP, last_attack_type=schemas.STRING
    )
)


@dataclass
class RequestDeduplicator(StreamJob):
    """Writes each request on first arrival and drops duplicates caused by producer retries.

    Requests are duplicates if they have a request ID and match on every field, including the timestamp. Each
    micro-batch can therefore be checked against the digests already written to the matching output partitions. No
    streaming state accumulates, and arbitrarily late requests are neither dropped nor duplicated.
    """

    period: int = MINUTE

    def __post_init__(self) -> None:
        self._events = Table(self.spark, f"{self.folder}/events", _DEDUPLICATED_LAYOUT)

    def flows(self, messages: DataFrame) -> list[Flow]:
        requests = parse_valid_events(messages).select(
            "message_id", *schemas.EVENT.names
        )
        return [Flow("requests", requests, self._store, single_pass=True)]

    def _store(self, requests: DataFrame, write_id: str) -> None:
        if self._events.has_stored(write_id):
            return
        if HadoopFileSystem(self.spark, self.folder).exists(self._events.path):
            with cached(self._labelled(requests)) as hashed_requests:
                self._events.append(self._unwritten(hashed_requests), write_id)
        else:
            # The initial load has no existing output to check against, so it is read once and needs no cache.
            self._events.append(
                self._labelled(_deduplicate_requests(requests)), write_id
            )

    def _labelled(self, requests: DataFrame) -> DataFrame:
        digest = F.when(
            F.col("request_id").isNotNull(),
            F.unhex(F.sha2(encode_json(*schemas.EVENT.names), 256)),
        )
        period = period_label("event_timestamp", self.period)
        return requests.select(
            *schemas.EVENT.names, digest.alias("digest"), period.alias("period")
        )

    def _unwritten(self, requests: DataFrame) -> DataFrame:
        with_id = requests.filter(F.col("digest").isNotNull())
        without_id = requests.filter(F.col("digest").isNull())
        existing = self._events.read(
            period for (period,) in with_id.select("period").distinct().collect()
        )
        seen_digests = existing.select("digest").join(
            broadcast_if_small(with_id.select("digest")), "digest", "semi"
        )
        return (
            with_id.distinct()
            .join(seen_digests, "digest", "anti")
            .unionByName(without_id)
        )

    def result(self) -> DataFrame:
        return self._events.read().select(*schemas.EVENT.names)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate ``requests`` in a single pass, keeping every row that has no request ID."""
    is_missing_id = F.col("request_id").isNull()
    # Also group by message_id to avoid skew when many identical requests have no request ID.
    salt = F.when(is_missing_id, F.col("message_id")).alias("message_id")
    counts = requests.groupBy(*schemas.EVENT.names, salt).count()
    num_copies = F.when(is_missing_id, F.col("count")).otherwise(1)
    return counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), num_copies))
    ).select(*schemas.EVENT.names)


@dataclass(kw_only=True)
class KnownAttackerTagger(StreamJob):
    """Writes requests from client IPs with a prior alert, each tagged with the most recent such alert.

    ``alerts`` is read when the job starts.
    """

    alerts: DataFrame

    def __post_init__(self) -> None:
        self._tagged = Table(self.spark, f"{self.folder}/tagged", _TAGGED_LAYOUT)

    def flows(self, messages: DataFrame) -> list[Flow]:
        alert_ends = materialize(
            summarize_alert_ends(self.alerts).orderBy("until", "client_ip"),
            "alert-endings",
        )

        def write_batch(requests: DataFrame, write_id: str) -> None:
            self._tagged.append(
                with_last_alert(requests, alert_ends), write_id, rebalance=False
            )

        return [
            Flow(
                "requests",
                parse_valid_events(messages).select(*_REQUEST.names),
                write_batch,
            )
        ]

    def result(self) -> DataFrame:
        return self._tagged.read()
