"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reqwatch.llm.tasks import flatten_bytes

# Token ids are serialized as packed little-endian unsigned 32-bit integers.
ID_BYTES = 4

# A byte-level tokenizer always splits between a letter and any of these characters that follows it.
_WORD_DELIMITERS = " \n.,!?;:"
_TEXTS_PER_SLICE = 256
_WORDS_PER_SLICE = 2**14


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a plain byte-level tokenizer, texts are split into words at guaranteed token boundaries and each distinct
    word in a batch is encoded once, which is several times faster. Other tokenizers receive the unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._alphabet = _byte_alphabet()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. ``texts`` must not contain nulls."""
        words, text_offsets = self._numbered_words(texts)
        unique_words = words.chunk(0).dictionary
        slices = (
            unique_words[i : i + _WORDS_PER_SLICE].to_pylist()
            for i in range(0, len(unique_words), _WORDS_PER_SLICE)
        )
        ids_by_word = pa.concat_arrays(
            [
                pa.array(map(self._ids, word_slice), pa.large_binary())
                for word_slice in slices
            ]
        )
        for chunk, offsets in zip(words.chunks, text_offsets):
            ids, word_offsets = flatten_bytes(ids_by_word.take(chunk.indices))
            byte_offsets = word_offsets[offsets].tolist()
            yield from (
                ids[start:end].tobytes()
                for start, end in zip(byte_offsets, byte_offsets[1:])
            )

    def _numbered_words(
        self, texts: pa.Array
    ) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
        """Return each slice's words, encoded with a shared dictionary, and the word offsets that delimit its texts."""
        chunks, text_offsets = [], []
        for i in range(0, max(1, len(texts)), _TEXTS_PER_SLICE):
            data, offsets = flatten_bytes(texts[i : i + _TEXTS_PER_SLICE])
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[offsets] = True
            if self._by_word:
                is_boundary[_find_word_ends(data)] = True
            # Append an empty word to every chunk, because Arrow would drop a chunk with no words.
            word_offsets = np.append(np.flatnonzero(is_boundary), len(data))
            chunks.append(
                pa.LargeStringArray.from_buffers(
                    len(word_offsets) - 1,
                    pa.py_buffer(word_offsets),
                    pa.py_buffer(data),
                )
            )
            text_offsets.append(word_offsets.searchsorted(offsets))
        return pa.chunked_array(chunks).dictionary_encode(), text_offsets

    def _ids(self, word: str) -> bytes:
        if self._by_word and word.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split an alphabetic word further, so apply the BPE merges directly.
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", self._alphabet
            )
            return id_bytes([token.id for token in self._merge(byte_level_word)])
        return id_bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or set(token["content"]) & set(_WORD_DELIMITERS)
            for token in added_tokens
        )
        and not any(token["content"].isalpha() for token in added_tokens)
    )


def _byte_alphabet() -> str:
    """Build the byte-level byte-to-character table: visible bytes map to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where a delimiter follows an ASCII letter, or whitespace follows visible ASCII or U+00C0-U+07FF."""
    delimiter_offsets = 2 + np.flatnonzero(
        np.logical_or.reduce([data[2:] == byte for byte in _WORD_DELIMITERS.encode()])
    )
    prev_byte = data[delimiter_offsets - 1]
    lead_byte = data[delimiter_offsets - 2]
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    return delimiter_offsets[
        after_letter | (after_visible & (data[delimiter_offsets] <= ord(" ")))
    ]
