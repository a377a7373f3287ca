"""Column expressions for text processing. Null text is treated as an empty string throughout."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(or_empty(text), F.lit(pattern)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element processed by a higher-order function in ``body``.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_shingles(
    words: Column, shingle_size: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(shingle, start)`` to each space-joined shingle of ``shingle_size`` words. Bind ``words`` with ``let``."""

    def map_shingle(_: Column, start: Column) -> Column:
        return func(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(shingle_size))
            ),
            start,
        )

    return F.transform(F.slice(words, shingle_size, F.size(words)), map_shingle)


def find_match_spans(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as structs of ``start``, ``end`` and ``text``.

    The pattern must never produce an empty match. Offsets are in code points and are derived from the lengths of the
    matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            )

        gaps = F.slice(
            F.split(F.when(F.size(matches) > 0, or_empty(text)).otherwise(""), pattern),
            1,
            F.size(matches),
        )
        end_deltas = F.zip_with(
            gaps,
            matches,
            lambda gap, match: F.length(gap).cast("long") + F.length(match),
        )
        return F.zip_with(matches, _prefix_sums(end_deltas), to_span)

    return let(F.regexp_extract_all(or_empty(text), F.lit(pattern), 0), add_offsets)


def document_key() -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or not unique. Duplicate rows share a key."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling scan in O(n log n). Appending one sum at a time would take O(n^2)."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([2**power for power in range(31)]), values, scan_step)
