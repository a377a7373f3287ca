"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqwatch.schemas import LONG, STRING, struct_of
from tests.rows import make_df

DOCUMENT = struct_of(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
PAGE = struct_of(page_id=LONG, url=STRING, html=STRING)
TURN = struct_of(conv_id=LONG, turn=LONG, role=STRING, text=STRING)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "document rank winner place repeat text_sha256 kept fingerprint cell size copies chance draw count n_words "
    "failure_bits spans content start length ids offset digest payload host path word part example turns"
).split()

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tas",
    "vu",
    "é",
    "shi",
    "on",
    "dra",
    "pel",
    "ño",
]


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None], first: int = 0, **fields
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": "web", **fields}
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return documents with null, empty, very long and duplicate texts, unusual characters, and duplicate or null IDs."""
    essay = generate_text("essay", 900)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One  TWO",
            "one two three",
            "😀   İ K \x00 \x85",
        ),
        *(
            essay,
            essay,
            essay.replace(" ", "  "),
            essay.upper(),
            essay + " more",
            "Now " + essay,
        ),
        *(
            "spam " * 400,
            "a b c d\n" * 60,
            "x" * 5000,
            " | ".join(split_words(generate_text(1, 80))),
            generate_text("long", 30_000),
        ),
    ]
    duplicate_row = {
        "doc_id": 90,
        "text": generate_text("repeated", 70),
        "source": None,
    }
    return [
        *make_document_rows(texts, first=-3),
        *[duplicate_row] * 3,
        duplicate_row | {"text": generate_text("same id", 70)},
        *(
            {"doc_id": None, "text": text, "source": ""}
            for text in (essay, generate_text("no id", 60), None)
        ),
    ]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
