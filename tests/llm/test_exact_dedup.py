"""Test exact deduplication against a Python reference, with and without heavy hitters."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reqwatch.llm import plans
from reqwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
    split_words,
)
from tests.rows import collect_sorted_tuples


def expected_duplicate_groups(rows):
    ids_by_digest = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (-len(row["text"] or ""), row["doc_id"] is None, row["doc_id"]),
    ):
        ids_by_digest[
            sha256("".join(split_words(row["text"])).encode()).hexdigest()
        ].append(row["doc_id"])
    return sort_nulls_first(
        (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
        for digest, doc_ids in ids_by_digest.items()
        for rank, doc_id in enumerate(doc_ids)
    )


def test_duplicate_groups_match_python_reference(spark, corpus):
    data_dir, rows = corpus
    assert collect_sorted_tuples(
        plans.exact_copies(spark, data_dir)
    ) == expected_duplicate_groups(rows)


@pytest.mark.parametrize(
    "support", [0.001, 0.13, 1.0], ids=["all heavy", "some heavy", "none heavy"]
)
def test_heavy_hitter_threshold_does_not_affect_results(spark, support):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    expected = expected_duplicate_groups(make_edge_case_documents())
    assert collect_sorted_tuples(group_exact_duplicates(docs_df, support)) == expected
    assert collect_sorted_tuples(drop_exact_duplicates(docs_df, support), "doc_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_heavy_hitters_include_only_digests_above_support_threshold(spark):
    row_id = F.col("id")
    digest = (
        F.when(row_id % 3 == 0, "third")
        .when(row_id % 60 == 1, "above")
        .when(row_id % 120 == 2, "below")
    )
    digests_df = (
        spark.range(60_000)
        .select(digest.otherwise(row_id.cast("string")), row_id)
        .toDF("text_sha256", "rank")
    )
    assert collect_sorted_tuples(find_heavy_hitters(digests_df, 0.01)) == [
        ("above", 1000, 1),
        ("third", 20_000, 0),
    ]
