"""Best-fit packing of tokenized documents into training sequences (Ding et al., "Fewer Truncations", 2024).

Each task tokenizes and packs its partition locally. Nearly full bins are final, so most tokens are never shuffled.
Underfull bins become the items of further best-fit rounds, whose groups are merged as in a tree reduction; these
rounds shuffle only bin ids and sizes.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.text import or_empty
from reqwatch.llm.tokenizing import ID_BYTES, Encoder, id_bytes, read_tokenizer
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PACKED_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of up to ``capacity`` tokens, with ``end_id`` as the end-of-document token.

    A bin is final once its fill ratio reaches ``nearly_full``. To bound memory, a task packs ``task_tokens`` tokens
    or ``group_items`` items at a time. Every ``fan_in`` groups in one merge round form one group in the next.
    """

    capacity: int = 2048
    end_id: int = 0
    nearly_full: float = 0.99
    task_tokens: int = 2**23
    group_items: int = 2**17
    fan_in: int = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset`` per packed piece.

    Only documents that exceed the capacity are split; the first piece may be shorter and the rest are full.
    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in the sequence.
    ``ids`` holds little-endian uint32 token ids. Null or empty text yields only the end-of-document token. Each row
    is a separate document, even with a null or duplicate id. Extra columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pieces in _batch_pieces(
            _tokenize_and_split(batches, Encoder(tokenizer_broadcast.value), packing),
            packing,
        ):
            bins, offsets, bin_sizes = best_fit_decreasing(
                pieces["length"].to_pylist(), packing.capacity
            )
            assignments = {
                "sequence_id": base_sequence_id + bins,
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
            yield pa.record_batch(
                dict(zip(pieces.column_names, pieces.columns)) | assignments
            )
            base_sequence_id += len(bin_sizes)

    texts = docs.select(F.col("doc_id").cast("long"), or_empty("text").alias("text"))
    packed = materialize(
        texts.mapInArrow(pack_partition, _PACKED_PIECE_SCHEMA),
        "pieces",
        compression="zstd",
    )
    is_underfull = F.col("fill") < packing.nearly_full * packing.capacity
    underfull = packed.filter(is_underfull)
    bin_mapping = merge_bins(
        underfull.filter(F.col("offset") == 0).select("sequence_id", "fill"), packing
    )
    repacked = underfull.join(
        broadcast_if_small(bin_mapping), "sequence_id"
    ).withColumns(
        {"sequence_id": F.col("merged_id"), "offset": F.col("offset") + F.col("shift")}
    )
    columns = [*_PIECE_SCHEMA.names, "sequence_id", "offset"]
    return (
        packed.filter(~is_underfull)
        .select(columns)
        .unionByName(repacked.select(columns))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``: concatenated ``ids``, and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def merge_bins(bins: DataFrame, packing: PackingConfig) -> DataFrame:
    """Map each ``(sequence_id, fill)`` bin to its final bin (``merged_id``) and its offset in that bin (``shift``)."""
    n_groups = max(1, math.ceil(bins.count() / packing.group_items))
    items = bins.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups)))
    rounds = [_merge_round(items, packing)]
    while n_groups > 1:
        n_groups = math.ceil(n_groups / packing.fan_in)
        parent_group = F.floor(F.col("group") / packing.fan_in).alias("group")
        rounds.append(
            _merge_round(
                rounds[-1]
                .filter("goes_on")
                .select("sequence_id", "fill", parent_group),
                packing,
            )
        )

    bin_mapping = rounds.pop()
    while rounds:
        next_mapping = bin_mapping.select("sequence_id", "merged_id", "shift").toDF(
            "merged_id", "final_id", "later_shift"
        )
        resolved_columns = {
            "merged_id": F.coalesce("final_id", "merged_id"),
            "shift": F.col("shift") + F.coalesce("later_shift", F.lit(0)),
        }
        bin_mapping = (
            rounds.pop()
            .join(next_mapping, "merged_id", "left")
            .withColumns(resolved_columns)
        )
    return bin_mapping.select("sequence_id", "merged_id", "shift")


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, largest first, into the fullest bin with space. Return item bins, item offsets and bin sizes."""
    bins = [0] * len(sizes)
    offsets = [0] * len(sizes)
    bin_sizes = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for item_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_fit_idx = bisect_left(free_spaces, sizes[item_idx])
        if best_fit_idx == len(free_spaces):
            bin_idx = len(bin_sizes)
            bin_sizes.append(0)
        else:
            bin_idx = bins_by_free_space[free_spaces[best_fit_idx]].pop()
            if not bins_by_free_space[free_spaces[best_fit_idx]]:
                del free_spaces[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, bin_sizes[bin_idx]
        bin_sizes[bin_idx] += sizes[item_idx]
        free_space = capacity - bin_sizes[bin_idx]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(bin_idx)
    return (
        np.array(bins, np.int64),
        np.array(offsets, np.int64),
        np.array(bin_sizes, np.int64),
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, packing: PackingConfig
) -> Iterator[dict]:
    end_token = id_bytes([packing.end_id])
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = text_ids + end_token
            stops = range(len(ids) // ID_BYTES, 0, -packing.capacity)
            for piece_idx, stop in enumerate(reversed(stops)):
                start = max(0, stop - packing.capacity)
                piece_bytes = ids[start * ID_BYTES : stop * ID_BYTES]
                yield {
                    "doc_id": doc_id,
                    "piece": piece_idx,
                    "start": start,
                    "length": stop - start,
                    "ids": piece_bytes,
                }


def _batch_pieces(
    pieces: Iterator[dict], packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Batch pieces for packing, flushing when the token or item limit is reached."""
    buffer, n_tokens = [], 0
    for piece in pieces:
        buffer.append(piece)
        n_tokens += piece["length"]
        if n_tokens >= packing.task_tokens or len(buffer) >= packing.group_items:
            yield pa.RecordBatch.from_pylist(buffer, _PIECE_SCHEMA)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _PIECE_SCHEMA)


def _merge_round(items: DataFrame, packing: PackingConfig) -> DataFrame:
    """Run one round of best-fit packing within each ``group``.

    A merged bin takes the id of its first item, whose ``goes_on`` flag marks whether the bin enters the next round.
    Best fit leaves at most one half-empty bin per group, and two fuller bins can never merge. Each group therefore
    forwards only its least-filled bins, capped to keep the next group within its size limit; the rest are final.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        bins, offsets, bin_sizes = best_fit_decreasing(
            group["fill"].to_pylist(), packing.capacity
        )
        is_first_in_bin = offsets == 0
        merged_ids = np.empty(len(bin_sizes), np.int64)
        merged_ids[bins[is_first_in_bin]] = group["sequence_id"].to_numpy()[
            is_first_in_bin
        ]
        smallest_bins = np.argsort(bin_sizes, kind="stable")[
            : max(1, packing.group_items // packing.fan_in)
        ]
        underfull_bins = smallest_bins[
            bin_sizes[smallest_bins] < packing.nearly_full * packing.capacity
        ]
        return pa.table(
            {
                "group": group["group"],
                "sequence_id": group["sequence_id"],
                "merged_id": merged_ids[bins],
                "shift": offsets,
                "fill": bin_sizes[bins],
                "goes_on": is_first_in_bin & np.isin(bins, underfull_bins),
            }
        )

    schema = "group long, sequence_id long, merged_id long, shift long, fill long, goes_on boolean"
    return materialize(
        items.groupBy("group").applyInArrow(merge_group, schema), "merged-bins"
    )
