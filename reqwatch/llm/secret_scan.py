"""Detect credentials in text using regex patterns and by decoding and validating candidate keys.

The base kinds are plain regex matches. In addition, base64 and hex sequences are decoded, across line breaks, and
reported only if they parse as a private key or a signed token. Hashes, images and certificates look similar but fail
to parse.

Matching uses Spark's built-in regex functions. Only the matched candidates are sent to Python for parsing.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqwatch.llm.key_formats import (
    decode_base64,
    is_signed_token,
    max_key_length,
    detect_private_key,
)
from reqwatch.llm.text import find_match_spans

BASE_KINDS = ("assign", "access", "hex")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_LOWER_HEX_PATTERN = "[0-9a-f]{16,}"

# Keys wrap across lines, and in JSON or source code those line breaks are escaped.
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ENCODED_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
_ENCODED_LINES_PATTERN = re.compile(
    rf"{_ENCODED_CHAR_PATTERN}{{40,}}+(?:{_LINE_BREAK_PATTERN}{_ENCODED_CHAR_PATTERN}{{40,}}+)*+(?:{_LINE_BREAK_PATTERN}{_ENCODED_CHAR_PATTERN}++)?=*"
)
_LINE_PATTERN = re.compile(rf"(?:{_LINE_BREAK_PATTERN})?({_ENCODED_CHAR_PATTERN}+)")
_TOKEN_PATTERN = re.compile(
    r"(e(?<![\w-]e)[wy][\w-]{8,}+)\.[\w-]*+\.([\w-]++)", re.ASCII
)
_HEX_PATTERN = re.compile(r"(?:[0-9A-Fa-f]{2})*+")
_PADDING_PATTERN = re.compile("={0,2}")
_HEAD_CHARACTERS = 32

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (kind, start, end) for each row of ``docs``, in code point offsets.

    Spans are sorted by start, with base kinds first on ties, and spans of different kinds may overlap. Null or empty
    text has no spans. Duplicate rows and null ids are scanned normally, extra columns are ignored, and empty input
    returns no rows. Does not trigger a shuffle.
    """
    return _with_spans(docs, F.col("doc_id"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with ``mask``. Null text stays null."""

    def mask_spans(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            parts += (
                [text[cursor : span["start"]], mask] if span["start"] >= cursor else []
            )
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    text = F.col("document.text")
    redacted = F.arrow_udf(redact_batch, "string")(
        F.when(F.size("spans") > 0, text), "spans"
    )
    return (
        _with_spans(docs, F.struct("*").alias("document"))
        .withColumn(
            "document", F.col("document").withField("text", F.coalesce(redacted, text))
        )
        .select("document.*")
    )


def _with_spans(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    base_spans = F.concat(
        _as_spans(
            "assign",
            F.filter(find_match_spans("text", _ASSIGNMENT_PATTERN), is_long_enough),
        ),
        _as_spans("access", find_match_spans("text", _ACCESS_KEY_PATTERN)),
        _as_spans("hex", find_match_spans("text", _LOWER_HEX_PATTERN)),
    )
    match_cols = {
        "base": base_spans,
        "tokens": find_match_spans("text", _TOKEN_PATTERN.pattern),
        # Include any leading backslash: it signals that the block's first letter is part of an escaped line break.
        "blocks": find_match_spans("text", rf"\\?{_ENCODED_LINES_PATTERN.pattern}"),
    }
    # The generator lets Spark prune the text column, so it is not buffered while waiting on the Python UDFs.
    matches_df = docs.select(
        passthrough_col,
        F.inline(F.array(F.struct(*match_cols.values()))).alias(*match_cols),
    )
    spans = F.concat(
        "base",
        _validate_candidates("tokens", _find_signed_tokens),
        _validate_candidates("blocks", _find_private_keys),
    )
    sorted_spans = F.array_sort(
        spans, lambda left, right: F.signum(left["start"] - right["start"]).cast("int")
    )
    return matches_df.withColumn("spans", sorted_spans).drop(*match_cols)


def _as_spans(kind: str, matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )

    return F.transform(matches, to_span)


def _validate_candidates(
    candidates_col: str, parse: Callable[[str], Iterator[Span]]
) -> Column:
    """Run ``parse`` on a column of ``find_match_spans`` results and return its spans with document-level offsets."""

    def validate_batch(rows: pa.Array) -> pa.Array:
        def parse_match(match: dict) -> Iterator[Span]:
            return (
                (kind, match["start"] + start, match["start"] + end)
                for kind, start, end in parse(match["text"])
            )

        return pa.array(
            [
                [span for match in row for span in parse_match(match)]
                for row in rows.to_pylist()
            ],
            _SPANS_TYPE,
        )

    return F.arrow_udf(
        validate_batch, "array<struct<kind: string, start: long, end: long>>"
    )(candidates_col)


def _find_signed_tokens(text: str) -> Iterator[Span]:
    return (
        ("signed_token", *token.span())
        for token in _TOKEN_PATTERN.finditer(text)
        if is_signed_token(*token.groups())
    )


def _find_private_keys(text: str) -> Iterator[Span]:
    for match in _ENCODED_LINES_PATTERN.finditer(text):
        block = _EncodedBlock(match)
        if key_spans := [
            *block.keys(_from_base64, bits=6),
            *block.keys(_from_hex, bits=4),
        ]:
            yield from key_spans
            continue
        # Config files often wrap an entire key file in a second layer of base64.
        decoded_text = _from_base64(block.characters).decode("latin-1")
        if nested_span := next(
            chain(_find_signed_tokens(decoded_text), _find_private_keys(decoded_text)),
            None,
        ):
            yield f"wrapped_{nested_span[0]}", *block.span(
                0, block.line_end(nested_span[2] * 8 // 6)
            )


class _EncodedBlock:
    """A block of consecutive encoded lines. ``characters`` holds their content with line breaks removed."""

    def __init__(self, match: re.Match):
        self._text = match.string
        # Exclude the "n" of an escaped line break, or a "0x" hex prefix, from the first line.
        prefix_length = (
            1
            if self._text.endswith("\\n", 0, match.start() + 1)
            else 2 if match[0].startswith("0x") else 0
        )
        self._lines = list(
            _LINE_PATTERN.finditer(
                self._text, match.start() + prefix_length, match.end()
            )
        )
        self._line_starts = [0, *accumulate(len(line[1]) for line in self._lines)]
        self.characters = "".join(line[1] for line in self._lines)

    def keys(self, decode: Callable[[str], bytes], bits: int) -> Iterator[Span]:
        """Yield spans of keys that start a line, given ``bits`` per character. Each key encodes its own length."""
        for start in self._line_starts[:-1]:
            max_length = max_key_length(
                decode(self.characters[start : start + _HEAD_CHARACTERS])
            )
            if max_length and (
                key := detect_private_key(
                    decode(
                        self.characters[
                            start : start + math.ceil(max_length * 8 / bits)
                        ]
                    )
                )
            ):
                kind, length = key
                yield kind, *self.span(start, start + math.ceil(length * 8 / bits))

    def line_end(self, offset: int) -> int:
        return self._line_starts[self._line_before(offset) + 1]

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Map a range of ``characters`` to source text offsets, including padding. ``start`` must begin a line."""
        last_line = self._line_before(stop)
        end = min(
            self._lines[last_line].start(1) + stop - self._line_starts[last_line],
            self._lines[last_line].end(),
        )
        return (
            self._lines[self._line_before(start + 1)].start(1),
            _PADDING_PATTERN.match(self._text, end).end(),
        )

    def _line_before(self, offset: int) -> int:
        return bisect_left(self._line_starts, offset, hi=len(self._lines)) - 1


def _from_base64(characters: str) -> bytes:
    """Decode base64, dropping a single leftover character because it cannot encode a full byte."""
    return decode_base64(characters[:-1] if len(characters) % 4 == 1 else characters)


def _from_hex(characters: str) -> bytes:
    return bytes.fromhex(_HEX_PATTERN.match(characters)[0])
