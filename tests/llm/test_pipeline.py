"""Test that each corpus pipeline stage produces the expected output for its input."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from reqwatch.llm import (
    packing,
    plans,
    secret_scan,
    segmentation,
    simhash,
    substring_dedup,
    warc,
)
from tests.llm import test_exact_dedup, test_packing, test_simhash
from tests.llm.corpus import (
    DOCUMENT,
    make_documents_df,
    sort_nulls_first,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.rows import records, collect_sorted_tuples, write_parquet


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_each_stage_writes_expected_output(spark, sample_dir, tmp_path):
    near_duplicates = make_document_rows(
        [generate_text("essay", 2000), generate_text("essay", 2000) + " Indeed."],
        first=-2,
    )
    write_parquet(
        tmp_path / "documents.parquet",
        read_sample_rows(sample_dir) + near_duplicates,
        DOCUMENT,
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/output"])
    *intermediate_dfs, packed_df = (
        spark.read.parquet(f"{tmp_path}/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    accepted, exact_deduped, near_deduped, mixed = map(records, intermediate_dfs)

    assert ids(accepted) == ids(
        records(plans.quality_verdicts(spark, tmp_path).filter("kept"))
    )
    assert ids(exact_deduped) == sorted(
        {row[1] for row in test_exact_dedup.expected_duplicate_groups(accepted)}
    )
    assert ids(near_deduped) == sorted(
        {row[2] for row in test_simhash.expected_simhash_groups(exact_deduped)}
    )
    assert len(accepted) > len(exact_deduped) > len(near_deduped) > len(set(ids(mixed)))
    assert set(Counter(ids(mixed)).values()) == {1, 2}
    assert collect_sorted_tuples(packed_df, *packed_df.columns[:5]) == sort_nulls_first(
        piece for row in mixed for piece in test_packing.expected_pieces(row)
    )
    assert test_packing.assert_contiguous_fills(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )


@pytest.mark.parametrize("name", list(dict(corpus_pipeline.STAGES))[:-1])
def test_stages_leave_retained_edge_case_rows_unchanged(spark, name):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert output_df.dtypes == docs_df.dtypes
    assert (
        set()
        < set(collect_sorted_tuples(output_df))
        < set(collect_sorted_tuples(docs_df))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_executor_code_unpickles_without_importing_package(tmp_path):
    executor_callables = [
        *(
            packing._tokenize_and_split,
            packing.Encoder,
            secret_scan._find_private_keys,
            secret_scan._find_signed_tokens,
        ),
        *(
            segmentation.best_split,
            simhash._search_buckets,
            simhash._majority_vote_bits,
        ),
        *(
            substring_dedup._find_repeats_by_anchor,
            warc._read_partition,
            warc._write_partition,
            plans._digest_conversations,
        ),
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'reqwatch' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_callables),
        cwd=tmp_path,
        check=True,
    )
