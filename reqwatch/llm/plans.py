"""Predefined reports over the corpus tables in a data directory.

Each report runs one operator over a full table. Large outputs are reduced to counts and digests, which can be used to
compare two runs or two copies of a corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reqwatch.llm import chat, quality, warc
from reqwatch.llm.exact_dedup import group_exact_duplicates
from reqwatch.llm.mixing import allocate_copies
from reqwatch.llm.packing import pack_documents
from reqwatch.llm.secret_scan import BASE_KINDS, scan_secrets
from reqwatch.llm.simhash import group_near_duplicates
from reqwatch.llm.substring_dedup import remove_repeats
from reqwatch.llm.text import or_empty
from reqwatch.llm.url_filter import Rule, classify_urls, count_page_words
from reqwatch.sources.scratch import materialize, create_scratch_dir

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_CHAT_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failure bitmask and results under the base and current policies."""
    metrics = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents")),
        "quality-ledger",
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is retained."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    allocated = allocate_copies(read_table(spark, data_dir, "documents"))
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so a data loader can verify each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of detected secrets per document, with counts and a digest of the base-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, count_page_words(pages), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in a scratch directory, then read them back and list the records."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), create_scratch_dir(spark, "warc")
    )
    is_response = warc.header("WARC-Type") == "response"
    declared_length = warc.header("Payload-Length").cast("long")
    return warc.read_archives(archives).select(
        warc.header("Page-ID").cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_length)
        .alias("payload_bytes"),
        F.substring_index(warc.header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        warc.header("WARC-Type").alias("record_type"),
        warc.header("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def audit_chat_examples(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the examples back, and report counts and digests of the turns and loss text.

    Single-part conversations are parsed in the partition where they were formatted. Digests are order-dependent, so
    multipart conversations are aggregated to one row per part, and each one's rows are streamed through a single task.
    """
    single_part, multipart = (
        _parse_chat_examples(examples, template)
        for examples in chat.expand_by_length(turns, template)
    )
    sorted_parts = multipart.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.select(
        F.col("conv_id").cast("long"),
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    ).unionByName(
        sorted_parts.mapInArrow(
            _digest_conversations, from_arrow_schema(_CHAT_AUDIT_SCHEMA)
        )
    )


def _parse_chat_examples(examples: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    """For each conversation part, return the turns of its last example and all text selected by its loss masks."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.sort_array(
        F.collect_list(
            F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))
        )
    )
    return (
        examples.withColumn(
            "turns",
            template.parse(F.when(F.col("is_last"), F.col("text")).otherwise("")),
        )
        .select(
            "conv_id",
            "part",
            "example",
            F.size("turns").alias("n_turns"),
            F.length("text").alias("formatted_chars"),
            F.array_join(lines, "").cast("binary").alias("transcript"),
            chat.extract_loss_text(template).alias("trained"),
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.max("transcript").alias("transcript"),
            F.array_join(replies["trained"], "").alias("trained"),
        )
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["transcript"])
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            formatted_chars += part["formatted_chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_CHAT_AUDIT_SCHEMA.names, values))

    rows = (row for batch in batches for row in batch.to_pylist())
    audit_rows = (
        audit_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while output_rows := list(islice(audit_rows, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows, _CHAT_AUDIT_SCHEMA)
