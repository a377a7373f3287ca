"""Test packed pieces against the reference tokenizer, and check packing efficiency."""

import math
import os
import zlib
from collections import defaultdict
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reqwatch.llm import plans
from reqwatch.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    merge_bins,
    pack_documents,
)
from reqwatch.llm.tokenizing import Encoder, id_bytes, read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_document_rows,
    generate_text,
)
from tests.rows import records, collect_sorted_tuples

TEXT_FRAGMENTS = [*" \n\t.,!'sA1é٣  \x1c\x85日😀", "  ", "'ll", " the", "<|endoftext|>"]


@cache
def encoders(name):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_token_ids(text, name="byte_bpe_50k.json"):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def expected_pieces(row):
    token_ids = [*encode_token_ids(row["text"]), 0]
    boundaries = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048)]
    for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
        yield row["doc_id"], piece_index, start, stop - start, zlib.crc32(
            id_bytes(token_ids[start:stop])
        )


def assert_contiguous_fills(placements, capacity):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id] <= capacity - length
        fills[sequence_id] += length
    return list(fills.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoded = encoders(name)[1].encode(pa.array(texts, pa.string()))
    assert list(encoded) == [id_bytes(encode_token_ids(text, name)) for text in texts]


def test_packs_every_token_once_with_high_utilization(spark, corpus):
    data_dir, rows = corpus
    packed_df = plans.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(packed_df, *packed_df.columns[:5]) == sort_nulls_first(
        piece for row in rows for piece in expected_pieces(row)
    )
    fills = assert_contiguous_fills(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert len(fills) <= 1.01 * math.ceil(sum(fills) / 2048) + 1


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    bins, offsets, fills = best_fit_decreasing([1, 7, 4, 5, 10], 10)
    assert (bins.tolist(), offsets.tolist(), fills.tolist()) == (
        [2, 1, 2, 2, 0],
        [9, 0, 5, 0, 0],
        [10, 7, 10],
    )


def test_merges_underfull_bins_across_multiple_levels(spark):
    rng = Random(5)
    sizes = [rng.randrange(1, 12) for _ in range(300)]
    bins_df = spark.createDataFrame(
        list(enumerate(sizes)), "sequence_id long, fill long"
    )
    assignments = collect_sorted_tuples(
        merge_bins(bins_df, PackingConfig(group_items=16, fan_in=4))
    )
    assert assert_contiguous_fills(
        [
            (merged_id, offset, sizes[bin_id])
            for bin_id, merged_id, offset in assignments
        ],
        2048,
    ) == [sum(sizes)]


def test_assembled_sequences_preserve_document_tokens(spark):
    rows = make_document_rows(generate_text(seed, 1 + seed % 9) for seed in range(60))
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        packing=PackingConfig(capacity=128, task_tokens=90),
    )
    sequences = records(assemble_sequences(pieces_df))
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    ) == list(range(60))
    for sequence in sequences:
        expected = [
            [*encode_token_ids(rows[doc_id]["text"]), 0]
            for doc_id in sequence["doc_ids"]
        ]
        assert (sequence["ids"], sequence["lengths"]) == (
            b"".join(map(id_bytes, expected)),
            list(map(len, expected)),
        )
