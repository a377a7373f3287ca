"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (WABI 2012). Step t inserts the length-t
suffix of every string. The partial arrays are stored in files. Each step scans them once, writes the next pair with
the new rows merged in, and records what is needed to position the next step's suffixes.

Rows are the suffixes in sorted order, with empty suffixes first and ties broken by string index. Each row stores
the symbol preceding its suffix and the length of its LCP with the previous row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from reqwatch.llm.tasks import file_system


class BWTResult(NamedTuple):
    """BWT and LCP arrays. A row whose suffix is an entire string holds a sentinel greater than any real symbol."""

    symbols: np.ndarray
    common_prefixes: np.ndarray

    def suffix_array(self, bounds: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by following the LF mapping from the end of every string."""
        num_strings = len(bounds) - 1
        lengths = np.diff(bounds)
        lf_mapping, starts = np.empty((2, len(self.symbols)), np.int64)
        lf_mapping[_stable_argsort(self.symbols)] = num_strings + np.arange(
            len(self.symbols)
        )
        string_ids = rows = np.arange(num_strings)
        for length in range(lengths.max(initial=0) + 1):
            starts[rows] = bounds[string_ids + 1] - length
            can_extend = lengths[string_ids] > length
            string_ids = string_ids[can_extend]
            rows = lf_mapping[rows[can_extend]]
        return starts


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one step, sorted by ascending ``rows``.

    ``cursors`` index their preceding symbols; ``above`` and ``below`` are their LCPs with the previous and next rows.
    """

    rows: np.ndarray
    cursors: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _SymbolOccurrences(NamedTuple):
    """Rows whose symbol occurs in the current column, each with the minimum LCP since the previous recorded row."""

    symbols: np.ndarray
    is_new: np.ndarray
    least_prefixes: np.ndarray


class _ArrayFile:
    """A file-backed array that is only read and rewritten sequentially."""

    def __init__(self, filesystem: fs.FileSystem, stem: str, max_value: int):
        self._files = filesystem
        self._stem = stem
        self._generation = 0
        self.dtype = np.min_scalar_type(max_value)
        filesystem.open_output_stream(self._path()).close()

    def _path(self) -> str:
        return f"{self._stem}-{self._generation}"

    @contextmanager
    def rewriting(self) -> Iterator[None]:
        old_path = self._path()
        self._generation += 1
        with self._files.open_input_stream(
            old_path
        ) as reader, self._files.open_output_stream(self._path()) as writer:
            self._streams: tuple[pa.NativeFile, pa.NativeFile] = reader, writer
            yield
        self._files.delete_file(old_path)

    def merge_block(
        self, is_old: np.ndarray, start: int, *updates: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Write the block at row ``start`` from the next old values, applying ``(rows, values)`` updates in order."""
        reader, writer = self._streams
        block = np.empty(len(is_old), self.dtype)
        block[is_old] = np.frombuffer(
            reader.read(np.count_nonzero(is_old) * block.itemsize), self.dtype
        )
        for rows, values in updates:
            in_block = slice(*rows.searchsorted((start, start + len(block))))
            block[rows[in_block] - start] = values[in_block]
        writer.write(block)
        return block

    def read(self) -> np.ndarray:
        with self._files.open_input_stream(self._path()) as stream:
            return np.frombuffer(stream.read(), self.dtype)


def build_bwt(
    text: np.ndarray, bounds: np.ndarray, work_dir: str, block_rows: int = 2**16
) -> BWTResult:
    """Build the BWT and LCP arrays of the strings in ``text`` delimited by ``bounds``. Symbols are numbered from 0.

    Intermediate files are written to a temporary directory under ``work_dir``, which is deleted afterwards.
    """
    sentinel = int(text.max(initial=0)) + 1
    delimited_text = np.insert(text, bounds[:-1], sentinel)
    string_ids = np.arange(len(bounds) - 1)
    column = _SuffixColumn(
        string_ids,
        bounds[1:] + string_ids,
        np.zeros_like(string_ids),
        np.zeros_like(string_ids),
    )
    counts = np.zeros(sentinel + 1, np.int64)

    filesystem, parent_dir = file_system(work_dir)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        bwt_file = _ArrayFile(filesystem, f"{temp_dir}/symbols", sentinel)
        lcp_file = _ArrayFile(
            filesystem, f"{temp_dir}/prefixes", np.diff(bounds).max(initial=0)
        )
        while len(column.rows):
            symbols = delimited_text[column.cursors]
            np.add.at(counts, symbols, 1)
            occurrences = _insert_column(
                column, symbols, counts, bwt_file, lcp_file, block_rows
            )
            column = _extend_suffixes(
                column,
                occurrences,
                first_rows=len(string_ids) + np.cumsum(counts) - counts,
            )
        return BWTResult(bwt_file.read(), lcp_file.read())
    finally:
        filesystem.delete_dir(temp_dir)


def _insert_column(
    column: _SuffixColumn,
    symbols: np.ndarray,
    counts: np.ndarray,
    bwt_file: _ArrayFile,
    lcp_file: _ArrayFile,
    block_rows: int,
) -> _SymbolOccurrences:
    """Merge a column into the BWT and LCP files in one pass. ``counts`` holds the symbol counts after the merge."""
    in_column = np.zeros(len(counts), bool)
    in_column[symbols] = True
    total_rows, occurrences = counts.sum(), []
    with bwt_file.rewriting(), lcp_file.rewriting():
        for start in range(0, total_rows, block_rows):
            is_old = np.ones(min(block_rows, total_rows - start), bool)
            is_old[
                column.rows[
                    slice(*column.rows.searchsorted((start, start + block_rows)))
                ]
                - start
            ] = False
            bwt_block = bwt_file.merge_block(is_old, start, (column.rows, symbols))
            lcp_block = lcp_file.merge_block(
                is_old,
                start,
                (column.rows + 1, column.below),
                (column.rows, column.above),
            )
            # Always record the block's last row so that its trailing LCP values carry over to the next block.
            indices = np.append(
                np.flatnonzero(in_column.take(bwt_block[:-1])), len(bwt_block) - 1
            )
            occurrences.append(
                (
                    bwt_block[indices],
                    ~is_old[indices],
                    np.minimum.reduceat(lcp_block, np.append(0, indices[:-1] + 1)),
                )
            )
    return _SymbolOccurrences(*map(np.concatenate, zip(*occurrences)))


def _extend_suffixes(
    column: _SuffixColumn, occurrences: _SymbolOccurrences, first_rows: np.ndarray
) -> _SuffixColumn:
    """Extend each suffix X with its preceding symbol c. ``first_rows`` holds the start of each symbol's bucket.

    The rank of cX within its bucket equals the rank of X among the rows with BWT symbol c. Its LCP with each
    neighbour is one plus the minimum LCP between X and the nearest such row on that side.
    """
    order = _stable_argsort(occurrences.symbols)
    symbols = occurrences.symbols[order]
    can_extend = occurrences.is_new[order] & (symbols < len(first_rows) - 1)
    indices = np.flatnonzero(can_extend)
    rows = (
        first_rows[symbols[indices]] + indices - symbols.searchsorted(symbols[indices])
    )
    cursors = column.cursors[np.cumsum(occurrences.is_new)[order[indices]] - 1] - 1

    pairs = np.flatnonzero(
        (symbols[:-1] == symbols[1:]) & (can_extend[:-1] | can_extend[1:])
    )
    lcp = np.zeros(len(order) + 1, occurrences.least_prefixes.dtype)
    lcp[pairs + 1] = 1 + _range_minima(
        occurrences.least_prefixes, order[pairs] + 1, order[pairs + 1] + 1
    )
    return _SuffixColumn(rows, cursors, lcp[indices], lcp[indices + 1])


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Packing the symbol and index into one integer makes the sort several times faster."""
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # In descending start order, the gaps between ranges are reversed slices, which reduceat does not scan.
    descending = _stable_argsort(starts)[::-1]
    edges = np.stack([starts[descending], stops[descending]], axis=1).ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[descending] = np.minimum.reduceat(np.pad(values, (0, 1)), edges)[::2]
    return minima
