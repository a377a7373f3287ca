"""Check the BWT against a naive suffix sort, and substring deduplication against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from reqwatch.llm import plans
from reqwatch.llm.collection_bwt import build_bwt
from reqwatch.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    make_documents_df,
    sort_nulls_first,
    make_document_rows,
    generate_text,
)
from tests.rows import records, collect_sorted_tuples


def expected_removals(rows, length):
    """Yield each document's ID, its bytes, and a mask of the bytes covered by a duplicated window."""
    contents = [(row["text"] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]
        for text in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for row, text, doc_hashes in zip(rows, contents, window_hashes):
        removed = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removed[pos : pos + length] = True
        yield row["doc_id"], np.frombuffer(text, np.uint8), removed


def runs(mask):
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return [{"start": start, "end": end} for start, end in bounds.tolist()]


def assert_removes_duplicate_substrings(spark, texts, length, **options):
    rows = make_document_rows(texts)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": runs(removed),
            "kept": text[~removed].tobytes(),
        }
        for doc_id, text, removed in expected_removals(rows, length)
    ]
    actual = records(remove_repeats(make_documents_df(spark, rows), length, **options))
    assert sorted(actual, key=lambda row: row["doc_id"]) == expected
    return expected


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_bwt_matches_naive_suffix_sort(tmp_path, block_rows):
    rng = Random(block_rows)
    for _ in range(30):
        strings = [
            rng.choices(range(3), k=rng.randrange(12)) for _ in range(rng.randrange(7))
        ]
        text, bounds = np.array(sum(strings, []), np.int64), np.cumsum(
            [0, *map(len, strings)]
        )
        ordered = sorted(
            (string[pos:], i, pos)
            for i, string in enumerate(strings)
            for pos in range(len(string) + 1)
        )
        suffixes = [suffix for suffix, _, _ in ordered]
        expected_symbols = [
            strings[i][pos - 1] if pos else text.max(initial=0) + 1
            for _, i, pos in ordered
        ]
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
        ]
        bwt = build_bwt(text, bounds, str(tmp_path), block_rows)
        assert bwt.symbols.tolist() == expected_symbols
        assert bwt.common_prefixes.tolist() == expected_lcp
        assert bwt.suffix_array(bounds).tolist() == [
            bounds[i] + pos for _, i, pos in ordered
        ]
    assert not list(tmp_path.iterdir())


def test_dedup_matches_brute_force_window_counts(spark, corpus):
    data_dir, rows = corpus
    assert collect_sorted_tuples(
        plans.repeated_passages(spark, data_dir)
    ) == sort_nulls_first(
        (
            doc_id,
            len(text),
            removed.sum(),
            len(runs(removed)),
            sha256(text[~removed]).hexdigest(),
        )
        for doc_id, text, removed in expected_removals(rows, 200)
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    short, full, split = (
        "".join(Random(seed).choices("abcdefgh", k=200)) for seed in range(3)
    )
    texts = [
        f"1{short[1:]}2",
        f"3{short[1:]}4",
        f"é{full}5",
        f"©{full}",
        split,
        split[:100],
        split[100:],
        "z" * 201,
    ]
    expected = assert_removes_duplicate_substrings(spark, texts, 200)
    assert [row["n_bytes"] - len(row["kept"]) for row in expected] == [
        0,
        0,
        201,
        201,
        0,
        0,
        0,
        201,
    ]


@pytest.mark.parametrize("length", [8, 21])
def test_removes_periodic_and_overlapping_duplicates(spark, length):
    rng = Random(length)
    parts = ["a", "b", "é", "\0", "\0" * 6, "ab" * 4, "abc" * 5, *"defghijklmnop"]
    assert_removes_duplicate_substrings(
        spark, ["".join(rng.choices(parts, k=size % 40)) for size in range(200)], length
    )


def test_removes_passages_duplicated_across_many_contexts(spark):
    passages = [generate_text("notice", 40), generate_text("slogan", 18)]
    texts = [
        f"{generate_text(seed, 30)} {passages[seed % 2]} {generate_text(-seed, 30)}"
        for seed in range(1, 80)
    ]
    assert_removes_duplicate_substrings(spark, texts, 200, anchor_segments=3)
