"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and pivot-based pruning.

For each distinct fingerprint, we compute its Hamming distances to a set of reference fingerprints (pivots). By the
triangle inequality, the largest per-pivot difference between two fingerprints is a lower bound on their distance.
Pairs whose bound exceeds the threshold are pruned, and the remaining candidates are checked by exact Hamming distance.

To distribute the search, fingerprints are partitioned into small buckets (the ``cell`` column). Fingerprints at most
d bits apart agree on at least one of any d + 1 disjoint bit masks, so they always share a bucket and no edge is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqwatch.llm.tasks import rebatch_by_key
from reqwatch.llm.text import document_key, let, lower_ascii, map_shingles, split_words
from reqwatch.operators.components import connected_components
from reqwatch.sources.literals import single_row_df
from reqwatch.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Majority voting unpacks each bit into a byte, so count a long text's hashes in chunks to limit memory use.
_HASH_BATCH_SIZE = 2**14


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable through edges of at most ``max_distance`` bits; it is null only if
    every id in the component is null. Texts with no words have fingerprint zero and are matched normally. Duplicate
    rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, "doc_id", shingle_words), "fingerprints"
    )
    return fingerprints.join(
        _min_by_component(fingerprints, F.col("doc_id"), max_distance), "fingerprint"
    ).select("doc_id", "fingerprint", F.col("lowest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns regardless of name."""
    key = document_key().alias("key")
    rank = F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", key).alias(
        "rank"
    )
    fingerprints = materialize(
        compute_fingerprints(docs, rank, shingle_words), "fingerprints"
    )
    representatives = _min_by_component(
        fingerprints, F.col("rank"), max_distance
    ).filter(F.col("own") == F.col("lowest"))
    return (
        docs.select(F.struct("*").alias("document"), key)
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter(F.col("repeat") == 1)
        .join(representatives.select("lowest.key"), "key")
        .select("document.*")
    )


def compute_fingerprints(
    docs: DataFrame, key: Column | str = "doc_id", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        full_text_hash = F.array(F.xxhash64(F.array_join(words, " ")))
        shingle_hashes = map_shingles(
            words, shingle_words, lambda shingle, _: F.xxhash64(shingle)
        )
        return F.when(
            F.size(words).between(1, shingle_words), full_text_hash
        ).otherwise(shingle_hashes)

    hashed_docs = docs.select(
        key, let(split_words(lower_ascii("text")), hash_shingles).alias("fingerprint")
    )
    return hashed_docs.mapInArrow(
        _majority_vote_bits,
        hashed_docs.withColumn("fingerprint", F.lit(0).cast("long")).schema,
    )


def compute_pivot_distances(
    df: DataFrame, num_pivots: int = 24, seed: int = 0
) -> DataFrame:
    """Return each ``fingerprint`` with its Hamming ``distances`` to ``num_pivots`` random pivots."""
    rng = random.Random(seed)
    pivots = [F.lit(rng.randrange(-(2**63), 2**63)) for _ in range(num_pivots)]
    distances = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)).cast("byte")
        for pivot in pivots
    )
    return df.select("fingerprint", F.array(*distances).alias("distances"))


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket_rows: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all near-duplicates in deduplicated ``compute_pivot_distances`` output.

    Each bucket emits a spanning forest rather than every matching pair. Buckets with more than ``max_bucket_rows``
    rows are repeatedly split on the bits that vary within them until they fit.
    """
    if not 0 <= max_distance < max_bucket_rows.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a cell must hold 2 ** max_distance rows"
        )
    (initial_masks,) = (
        single_row_df(df.sparkSession)
        .select(_split_bit_masks(F.lit(-1).cast("long"), max_distance + 1))
        .first()
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))

    bucketed_df = _explode_to_buckets(
        df.withColumns({"cell": F.lit(0), "bit_sets": F.lit(initial_masks)})
    )
    finalized_dfs = []
    while True:
        bucket_stats = bucketed_df.groupBy("cell").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        bit_masks = _split_bit_masks(F.col("varying"), max_distance + 1).alias(
            "bit_sets"
        )
        oversized_buckets = materialize(
            bucket_stats.filter(F.col("rows") > max_bucket_rows).select(
                "cell", bit_masks
            ),
            "crowded-cells",
        )
        if oversized_buckets.isEmpty():
            break
        finalized_dfs.append(bucketed_df.join(oversized_buckets, "cell", "anti"))
        bucketed_df = materialize(
            _explode_to_buckets(bucketed_df.join(oversized_buckets, "cell")), "cells"
        )

    all_buckets = reduce(DataFrame.unionByName, finalized_dfs, bucketed_df)
    sorted_buckets = all_buckets.repartition("cell").sortWithinPartitions(
        "cell", F.col("distances")[0]
    )
    return sorted_buckets.mapInArrow(
        partial(_search_buckets, max_distance), "a long, b long"
    ).distinct()


def _min_by_component(df: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``value`` of its rows (``own``) and component (``lowest``)."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min(value).alias("own")),
        "distinct-fingerprints",
    )
    edges = find_near_duplicate_edges(
        materialize(compute_pivot_distances(distinct_df), "pivot-table"), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct_df.join(components, "fingerprint"), "linked-fingerprints"
    )
    # Materialize both sides: Spark only splits a skewed join when both inputs come directly from a shuffle.
    component_mins = materialize(
        members.groupBy("component").agg(F.min("own").alias("lowest")), "group-minima"
    )
    joined_df = distinct_df.join(
        members.join(component_mins, "component").select("fingerprint", "lowest"),
        "fingerprint",
        "left",
    )
    return materialize(
        joined_df.withColumn("lowest", F.coalesce("lowest", "own")), "groups"
    )


def _majority_vote_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each list of hashes to a fingerprint by bitwise majority vote."""
    for batch in batches:
        majority_bits = np.zeros((len(batch), 64), bool)
        hashes, offsets = (
            batch["fingerprint"].values.to_numpy(),
            batch["fingerprint"].offsets.to_pylist(),
        )
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            chunks = (
                hashes[i : min(i + _HASH_BATCH_SIZE, end)]
                for i in range(start, end, _HASH_BATCH_SIZE)
            )
            majority_bits[row] = sum(map(_count_bits, chunks)) > (end - start) // 2
        yield batch.set_column(
            1, "fingerprint", pa.array(np.packbits(majority_bits).view(np.int64))
        )


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def _split_bit_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` disjoint masks."""
    single_bit_masks = F.lit([1 << position for position in range(63)] + [-(2**63)])

    def build_masks(set_bits: Column) -> Column:
        def build_mask(mask_index: Column) -> Column:
            assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
            return F.aggregate(
                assigned_bits,
                F.lit(0).cast("long"),
                lambda acc, bit: acc.bitwiseOR(bit),
            )

        return F.transform(F.lit(list(range(num_masks))), build_mask)

    return let(
        F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0), build_masks
    )


def _explode_to_buckets(df: DataFrame) -> DataFrame:
    """Emit one row per mask in ``bit_sets``, bucketed with the rows that agree on the masked bits."""
    bucket_id = F.xxhash64(
        "cell", "bit_set", F.col("fingerprint").bitwiseAND(F.col("bit_set"))
    )
    return df.withColumn("bit_set", F.explode("bit_sets")).select(
        bucket_id.alias("cell"), "fingerprint", "distances"
    )


def _search_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find edges in each sorted bucket, comparing rows at increasing offsets until the first pivot rules them out."""
    for batch in rebatch_by_key(batches, "cell"):
        bucket_ids = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
        roots = np.arange(len(batch))
        left = np.arange(len(batch))
        for offset in range(1, len(batch)):
            left = left[left + offset < len(batch)]
            within_bound = (
                distances[left + offset, 0] - distances[left, 0] <= max_distance
            )
            left = left[within_bound & (bucket_ids[left] == bucket_ids[left + offset])]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left] - distances[left + offset]).max(axis=1)
                <= max_distance
            ]
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_roots(roots, matches, matches + offset)
        has_parent = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of ``left`` and ``right`` pairwise and return each row's root."""
    while (unmerged := roots[left] != roots[right]).any():
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        roots[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
