"""Test source mixing targets against an exact-arithmetic reference, and check the sampled output."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from reqwatch.llm import plans
from reqwatch.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_document_rows,
    read_sample_rows,
    split_words,
)
from tests.rows import records, collect_sorted_tuples


def expected_targets(sizes):
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = {}
    while uncapped_weights:
        per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if weight * per_weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]
    return targets


def test_each_source_is_within_one_document_of_target(spark, corpus):
    data_dir, rows = corpus
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    doc_keys = [(row["doc_id"], len(split_words(row["text"]))) for row in rows]
    source_by_key = {key: row["source"] for key, row in zip(doc_keys, rows)}
    for key in doc_keys:
        source_sizes[source_by_key[key]] += key[1]
        max_doc_sizes[source_by_key[key]] = max(
            key[1], max_doc_sizes[source_by_key[key]]
        )
    targets = expected_targets(source_sizes)
    mix_rows = records(plans.source_mix(spark, data_dir))
    assert sort_nulls_first(
        (row["doc_id"], row["size"]) for row in mix_rows
    ) == sort_nulls_first(doc_keys)
    for row in mix_rows:
        source = source_by_key[row["doc_id"], row["size"]]
        sampled_sizes[source] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_mix_matches_allocated_copies_regardless_of_row_order(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    allocations = collect_sorted_tuples(
        allocate_copies(make_documents_df(spark, rows)).filter("copies > 0"),
        "doc_id",
        "copies",
    )
    mixed_df = mix_sources(make_documents_df(spark, reversed(rows)).repartition(5))
    assert collect_sorted_tuples(mixed_df.groupBy("doc_id").count()) == allocations


def test_samples_have_fixed_size_and_unequal_inclusion_probabilities(spark):
    num_words = F.when(F.col("id") % 2 == 0, 10).otherwise(500)
    docs_df = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), num_words).alias("text")
    )
    allocated_df = allocate_copies(
        docs_df.withColumn("source", F.lit("web")), MixConfig(total_share=1.25)
    )
    strata_df = allocated_df.groupBy("size", "chance").agg(F.sum(F.col("copies") - 1))
    (_, short_probability, short_sampled), (_, long_probability, long_sampled) = (
        collect_sorted_tuples(strata_df)
    )
    assert 0.1 < short_probability < 0.15 < 0.25 < long_probability
    assert long_sampled == round(2000 * long_probability)
    assert 10 * short_sampled + 500 * long_sampled == 0.25 * 2000 * 510


def test_source_targets_are_met_with_duplicate_rows(spark):
    duplicate_rows = [
        {"doc_id": 1, "text": "w w", "source": "a", "lang": lang}
        for lang in ("de", "en", None)
    ] * 2000
    rows = duplicate_rows + make_document_rows(["w w"] * 400, 10, source=None)
    config = MixConfig({"a": 15, None: 1}, total_share=1.25)
    allocation_counts_df = (
        allocate_copies(make_documents_df(spark, rows), config)
        .groupBy("source_size", "copies")
        .count()
    )
    assert collect_sorted_tuples(allocation_counts_df) == [
        (800, 1, 300),
        (800, 2, 100),
        (12_000, 1, 4500),
        (12_000, 2, 1500),
    ]
    mixed_df, repartitioned_mix_df = (
        mix_sources(make_documents_df(spark, rows).repartition(num_partitions), config)
        for num_partitions in (2, 5)
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        (None, 500),
        ("a", 7500),
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id", "lang") == collect_sorted_tuples(
        repartitioned_mix_df, "doc_id", "lang"
    )


def test_accepts_weights_keyed_by_source_name(spark):
    rows = [
        row
        for i, source in enumerate(["a", None, "c"])
        for row in make_document_rows(["w w"] * 40, 100 * i, source=source)
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows),
        MixConfig({"a": 0.1, None: 0.5}, total_share=1.0, max_copies=3),
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        (None, 100),
        ("a", 20),
    ]
