"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reqwatch.llm import plans, simhash
from reqwatch.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
    split_words,
)
from tests.rows import collect_sorted_tuples
from tests.support import physical_plan


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_simhash_groups(rows):
    doc_fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    groups = connected_components(
        distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 3)
    )

    def min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in group and doc_id is not None
            ),
            default=None,
        )

    return sort_nulls_first(
        (doc_id, f"{fp:016x}", min_doc_id(groups[fp]))
        for doc_id, fp in doc_fingerprints
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    assert collect_sorted_tuples(
        plans.near_copies(spark, data_dir)
    ) == expected_simhash_groups(rows)


def test_dedup_keeps_one_row_per_group_and_shuffles_text_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            make_documents_df(spark, make_edge_case_documents()).checkpoint()
        )
        shuffle_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput .*", physical_plan(deduped_df), re.MULTILINE
        )
    assert (
        sum("document#" in columns or "text#" in columns for columns in shuffle_inputs)
        == 1
    )
    min_doc_ids = {
        row[2:] for row in expected_simhash_groups(make_edge_case_documents())
    }
    shared_doc_id = (90,)
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_nulls_first(
        [*min_doc_ids, shared_doc_id]
    )


@pytest.mark.parametrize("distance, cell_rows", [(3, 1024), (3, 40), (5, 100)])
def test_skewed_buckets_preserve_connected_components(spark, distance, cell_rows):
    rng = Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 7)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in noise_masks}
    pivot_distances_df = simhash.compute_pivot_distances(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        edges = collect_sorted_tuples(
            simhash.find_near_duplicate_edges(pivot_distances_df, distance, cell_rows)
        )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )
