"""Skew-aware exact deduplication that keeps the largest duplicate groups out of the shuffle.

Texts are compared with whitespace removed, and null is treated as empty. Each group keeps the text with the most
code points, breaking ties by smallest ``doc_id`` (nulls last).

A Misra-Gries summary finds every digest whose fraction of the rows exceeds ``support``. These candidates are counted
exactly, and the top-ranked row of each true heavy hitter is broadcast: at most ``1 / support`` rows, regardless of
corpus size. Their duplicates are resolved map-side, so only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.llm.text import WHITESPACE_CHARS, or_empty
from reqwatch.sources.scratch import materialize

HEAVY_HITTER_SUPPORT = 0.001


def group_exact_duplicates(
    docs: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Exactly one row per duplicate group is marked ``kept``, even if that row is repeated. Extra columns are ignored,
    and empty input returns no rows.
    """
    digests = materialize(
        docs.select(
            "doc_id", _text_digest(), _dedup_rank(F.monotonically_increasing_id())
        ),
        "digests",
    )
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, support))
    long_tail = digests.join(heavy_hitters, "text_sha256", "anti")
    grouped = digests.join(heavy_hitters, "text_sha256").unionByName(
        long_tail.join(_aggregate_by_digest(long_tail), "text_sha256")
    )
    return grouped.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return one row per duplicate group, preserving all input columns regardless of their names."""
    hashed_docs = docs.select(
        F.struct("*").alias("document"), _text_digest(), _dedup_rank(F.xxhash64("text"))
    )
    heavy_hitters = find_heavy_hitters(
        materialize(hashed_docs.drop("document"), "digests"), support
    )
    return (
        hashed_docs.join(F.broadcast(heavy_hitters), "text_sha256", "left")
        .filter(F.col("winner").isNull() | (F.col("rank") == F.col("winner")))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("text_sha256").orderBy("rank")),
        )
        .filter(F.col("place") == 1)
        .select("document.*")
    )


def find_heavy_hitters(digests: DataFrame, support: float) -> DataFrame:
    """Return ``group_size`` and minimum ``rank`` (``winner``) per ``text_sha256`` with frequency above ``support``."""
    # ``freqItems`` is Spark's Misra-Gries summary. One partition per core limits how much its final task must merge.
    coalesced = digests.coalesce(digests.sparkSession.sparkContext.defaultParallelism)
    summary = coalesced.freqItems(["text_sha256"], support)
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    candidate_counts = _aggregate_by_digest(
        digests.join(F.broadcast(candidates), "text_sha256", "semi")
    )
    return materialize(
        candidate_counts.filter(
            F.col("group_size") > max(1.0, support * digests.count())
        ),
        "heavy-hitters",
    )


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.min("rank").alias("winner")
    )


def _text_digest() -> Column:
    return F.sha2(
        F.regexp_replace(or_empty("text"), f"[{WHITESPACE_CHARS}]+", ""), 256
    ).alias("text_sha256")


def _dedup_rank(tiebreaker: Column) -> Column:
    return F.struct(
        (-F.length(or_empty("text"))).alias("shortness"),
        F.col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        tiebreaker.alias("last_resort"),
    ).alias("rank")
