"""Exact substring deduplication using suffix sorting (Lee et al., "Deduplicating Training Data", 2022).

A corpus-wide suffix array does not fit on one machine, and building it column by column takes one step per symbol of
the longest text. Instead, texts are split into short overlapping segments so that identical windows fall in segments
with the same anchor (see ``repeats``). A segment whose anchor occurs only once cannot contain a repeat. The rest are
deduplicated, keeping their copy counts, and partitioned by anchor. Each task treats its segments as a string collection
and finds repeated windows from its Burrows-Wheeler transform and longest common prefixes (see ``collection_bwt``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.repeats import RECURRING, split_segments, find_repeated_spans
from reqwatch.llm.tasks import flatten_bytes, rebatch_by_key
from reqwatch.llm.text import document_key, or_empty
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.scratch import materialize, create_scratch_dir

_SEGMENT_SCHEMA = (
    "text_id binary, copies long, start long, size long, anchor long, anchor_place long"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    anchor_bytes: int
    anchor_segments: int
    work_folder: str


def remove_repeats(
    docs: DataFrame, length: int = 200, anchor_segments: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A byte of the UTF-8 text is removed if it falls in a ``length``-byte window that also occurs elsewhere, in the same
    text or another. All occurrences are removed. Spans are maximal and ``end`` is exclusive. They may split a multibyte
    character, so ``kept`` is binary. Null text is treated as empty. Every row counts as a document, even with a null or
    duplicate id, so duplicate rows are repeats of each other. Extra columns are ignored, and empty input returns no rows.

    No task receives more than ``anchor_segments`` segments per anchor: hot anchors are re-segmented with longer anchors.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    scratch_dir = create_scratch_dir(docs.sparkSession, "suffix-sorting")
    search = _SearchConfig(
        length,
        length // 3,
        anchor_segments,
        HadoopFileSystem(docs.sparkSession, scratch_dir).qualified(scratch_dir),
    )
    text_id = _digest(document_key()).alias("text_id")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_id,
        or_empty("text").cast("binary").alias("content"),
    )
    repeats = _find_repeats(
        texts.select("text_id", "content", F.lit(1).cast("long").alias("copies")),
        search,
    )
    spans = repeats.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(_stored(spans, "spans"), "text_id", "left").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _find_repeats(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return distinct, possibly overlapping spans ``(text_id, start, end)`` covering exactly the repeated windows."""
    segment_bounds = _stored(
        texts.mapInArrow(partial(_segment_batches, search), _SEGMENT_SCHEMA), "cuts"
    )
    occurrence_count = F.sum(
        F.col("copies") + (F.col("anchor_place") == RECURRING).cast("long")
    )
    anchor_counts = segment_bounds.groupBy("anchor").agg(
        occurrence_count.alias("sightings")
    )
    # Materialize this side: Spark only splits a skewed join when both inputs come directly from a shuffle.
    shared_anchors = _stored(
        anchor_counts.filter(F.col("sightings") > 1).select("anchor"), "shared-anchors"
    )
    bounds_per_text = F.collect_set(
        F.struct("start", "size", "anchor", "anchor_place")
    ).alias("cuts")
    candidates = _stored(
        segment_bounds.join(shared_anchors, "anchor", "semi")
        .groupBy("text_id")
        .agg(bounds_per_text),
        "candidates",
    )

    occurrences = _stored(
        texts.join(candidates, "text_id")
        .select("text_id", "copies", "content", F.inline("cuts"))
        .withColumn(
            "content",
            F.substring(
                "content", (F.col("start") + 1).cast("int"), F.col("size").cast("int")
            ),
        )
        .withColumn("segment_id", _digest(F.col("content"))),
        "occurrences",
    )
    distinct_segments = occurrences.groupBy("anchor", "anchor_place", "content").agg(
        F.sum("copies").alias("copies")
    )
    segments = _stored(
        distinct_segments.withColumn("text_id", _digest(F.col("content"))), "segments"
    )
    segment_repeats = _stored(_find_segment_repeats(segments, search), "repeats").toDF(
        "segment_id", "from", "to"
    )
    span_cols = (F.col("start") + F.col("from")).alias("start"), (
        F.col("start") + F.col("to")
    ).alias("end")
    return (
        occurrences.join(segment_repeats, "segment_id")
        .select("text_id", *span_cols)
        .distinct()
    )


def _find_segment_repeats(segments: DataFrame, search: _SearchConfig) -> DataFrame:
    """Find the repeated spans within ``segments``.

    All occurrences of a window share an anchor, so segments with hot anchors can be processed recursively as a separate
    corpus. Anchors grow until they cover a whole window, at which point each has only one distinct segment.
    """
    hot_repeats = None
    if search.anchor_bytes < search.length:
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.filter(F.col("count") > search.anchor_segments),
            "crowded-anchors",
        )
        if not hot_anchors.isEmpty():
            refined_search = replace(
                search,
                anchor_bytes=search.length - (search.length - search.anchor_bytes) // 8,
            )
            hot_segments = segments.join(hot_anchors, "anchor", "semi").select(
                "text_id", "content", "copies"
            )
            hot_repeats = _find_repeats(
                _stored(hot_segments, "crowded-segments"), refined_search
            )
            segments = segments.join(hot_anchors, "anchor", "anti")
    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    repeats = sorted_segments.mapInArrow(
        partial(_find_repeats_by_anchor, search), "text_id binary, start long, end long"
    )
    return repeats if hot_repeats is None else repeats.unionByName(hot_repeats)


def _digest(content: Column) -> Column:
    return F.unhex(F.left(F.sha2(content, 256), F.lit(32)))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and trigger a JVM GC, since Spark only deletes upstream shuffle files on garbage collection."""
    materialized_df = materialize(df, label, compression="zstd")
    df.sparkSession._jvm.System.gc()
    return materialized_df


def _segment_batches(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        row_segments = [
            (row, segments)
            for row, content in enumerate(np.split(data, offsets[1:-1]))
            for segments in split_segments(content, search.length, search.anchor_bytes)
        ]
        if row_segments:
            row_indices, chunks = zip(*row_segments)
            source_rows = batch.select(["text_id", "copies"]).take(
                np.repeat(row_indices, [chunk.shape[1] for chunk in chunks])
            )
            column_names = [
                *source_rows.column_names,
                "start",
                "size",
                "anchor",
                "anchor_place",
            ]
            yield pa.record_batch(
                [*source_rows.columns, *np.hstack(chunks)], column_names
            )


def _find_repeats_by_anchor(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        contents = batch["content"].to_pylist()
        anchor_offsets = batch["anchor_place"].to_pylist()
        copies = batch["copies"].to_numpy()
        row_indices, starts, ends = find_repeated_spans(
            contents, anchor_offsets, copies, search.length, search.work_folder
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(row_indices),
                "start": starts,
                "end": ends,
            }
        )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        starts, ends = (
            field.to_numpy().tolist() for field in batch["spans"].values.flatten()
        )
        span_offsets = batch["spans"].offsets.to_numpy().tolist()
        merged_spans = [
            _merge_spans(zip(starts[lo:hi], ends[lo:hi]))
            for lo, hi in zip(span_offsets, span_offsets[1:])
        ]
        kept_bytes = [
            _remove_spans(content, spans)
            for content, spans in zip(np.split(data, offsets[1:-1]), merged_spans)
        ]
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            pa.array(merged_spans, pa.list_(_SPAN_TYPE)),
            pa.array(kept_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _merge_spans(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(content: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
