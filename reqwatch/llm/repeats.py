"""Task-local steps of substring deduplication: splitting text by minimizer and suffix-sorting the segments.

A window is a run of ``window_bytes`` bytes. Its anchor is its substring of ``anchor_bytes`` bytes with the lowest hash
(a minimizer; Roberts et al., 2004), so identical windows have the same anchor at the same offset. A segment is the
text covered by consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from reqwatch.llm.collection_bwt import build_bwt

# Sentinel offset for an anchor that occurs multiple times in its segment, as in periodic text.
RECURRING = -1

_SYMBOL_BYTES = 8
_SLAB_WINDOWS = 2**16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_segments(
    content: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a text's segments as arrays with four rows: start, size, anchor hash and anchor offset in the segment."""
    hashes_per_window = window_bytes - anchor_bytes + 1
    position_mask = np.uint64(2 ** (_SLAB_WINDOWS + window_bytes).bit_length() - 1)
    for chunk_start in range(0, len(content) - window_bytes + 1, _SLAB_WINDOWS):
        hashes = content[
            chunk_start : chunk_start + _SLAB_WINDOWS + window_bytes - 1
        ] * np.uint64(_HASH_MULTIPLIER)
        for step in _doubling_steps(anchor_bytes):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
                + hashes[step:]
            )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(hashes_per_window):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        positions = (minimizers[starts] & position_mask).view(np.int64)
        anchors = hashes[positions].view(np.int64)
        # Periodic text repeats the same anchor once per period. Merge such runs, up to roughly the normal segment size.
        buckets = starts // hashes_per_window
        run_starts = np.flatnonzero(
            np.append(
                True, (anchors[1:] != anchors[:-1]) | (buckets[1:] != buckets[:-1])
            )
        )
        run_ends = np.append(run_starts[1:], len(starts))
        sizes = (
            np.append(starts, len(minimizers))[run_ends]
            - starts[run_starts]
            + window_bytes
            - 1
        )
        anchor_offsets = np.where(
            run_ends - run_starts > 1, RECURRING, (positions - starts)[run_starts]
        )
        yield np.array(
            [
                chunk_start + starts[run_starts],
                sizes,
                anchors[run_starts],
                anchor_offsets,
            ]
        )


def find_repeated_spans(
    segments: Sequence[bytes],
    anchor_offsets: Sequence[int],
    counts: np.ndarray,
    window_bytes: int,
    scratch_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows that occur more than once.

    ``counts`` gives the number of occurrences of each segment. Segments are aligned on their anchors, so identical
    windows split into 8-byte symbols at the same boundaries. Sorting these instead of single bytes takes an eighth of
    the steps over an eighth of the rows. A segment with a recurring anchor is indexed in all eight alignments.
    """
    alignments = [
        (segment_id, left_pad)
        for segment_id, offset in enumerate(anchor_offsets)
        for left_pad in (
            range(_SYMBOL_BYTES) if offset == RECURRING else [-offset % _SYMBOL_BYTES]
        )
    ]
    strings = [
        _pad_segment(segments[segment_id], left_pad)
        for segment_id, left_pad in alignments
    ]
    segment_ids, left_pads = np.array(alignments).T
    bounds = np.cumsum([0, *map(len, strings)]) // _SYMBOL_BYTES
    symbols = np.frombuffer(b"".join(strings), ">u8").astype(np.uint64)
    suffixes, lcp_bytes = _build_suffix_and_lcp_arrays(symbols, bounds, scratch_dir)

    # Byte offsets, after concatenation, of each padded string's first and last window and of each unpadded segment.
    sizes = np.array([len(segment) for segment in segments])
    first_windows = bounds[:-1] * _SYMBOL_BYTES + left_pads
    last_windows = first_windows + sizes[segment_ids] - window_bytes
    segment_starts = np.cumsum(sizes) - sizes

    string_ids = np.repeat(np.arange(len(strings)), np.diff(bounds))[suffixes]
    rows = np.flatnonzero(
        suffixes * _SYMBOL_BYTES < last_windows[string_ids] + _SYMBOL_BYTES
    )
    suffixes = suffixes[rows]
    string_ids = string_ids[rows]
    is_repeated = np.zeros(sizes.sum(), bool)
    for prefix_len in range(_SYMBOL_BYTES):
        # Windows starting ``prefix_len`` bytes before a suffix match if those bytes match and the LCP covers the rest.
        windows = suffixes * _SYMBOL_BYTES - prefix_len
        valid = np.flatnonzero(
            (first_windows[string_ids] <= windows)
            & (windows <= last_windows[string_ids])
        )
        intervals = np.cumsum(lcp_bytes < window_bytes - prefix_len)[rows[valid]]
        prefixes = symbols[suffixes[valid] - 1] & np.uint64(256**prefix_len - 1)
        matches = valid[
            _duplicate_mask(intervals, prefixes, counts[segment_ids[string_ids[valid]]])
        ]
        is_repeated[
            segment_starts[segment_ids[string_ids[matches]]]
            + windows[matches]
            - first_windows[string_ids[matches]]
        ] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_segments = segment_starts.searchsorted(starts, side="right") - 1
    return (
        span_segments,
        starts - segment_starts[span_segments],
        stops - segment_starts[span_segments] + window_bytes - 1,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from one position to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _pad_segment(segment: bytes, left_pad: int) -> bytes:
    return bytes(left_pad) + segment + bytes(-(left_pad + len(segment)) % _SYMBOL_BYTES)


def _build_suffix_and_lcp_arrays(
    symbols: np.ndarray, bounds: np.ndarray, scratch_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-empty suffixes and its longest common prefix (LCP) array, measured in bytes.

    An LCP may run a few bytes past the end of a string into the next one, but no window extends that far.
    """
    bwt = build_bwt(np.unique(symbols, return_inverse=True)[1], bounds, scratch_dir)
    non_empty = slice(len(bounds) - 1, None)
    suffixes = bwt.suffix_array(bounds)[non_empty]
    lcp = bwt.common_prefixes[non_empty].astype(np.int64)
    mismatch_bits = symbols.take(suffixes + lcp, mode="clip") ^ symbols.take(
        np.roll(suffixes, 1) + lcp, mode="clip"
    )
    equal_bytes = sum(
        mismatch_bits < np.uint64(256**trailing_bytes)
        for trailing_bytes in range(1, _SYMBOL_BYTES)
    )
    return suffixes, lcp * _SYMBOL_BYTES + equal_bytes


def _duplicate_mask(
    intervals: np.ndarray, prefixes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag rows with a count above one or a duplicate prefix in their LCP interval. ``intervals`` must be ascending."""
    is_duplicate = counts > 1
    candidates = np.flatnonzero(
        (np.diff(intervals, prepend=-1) == 0) | (np.diff(intervals, append=-1) == 0)
    )
    order = candidates[np.lexsort((prefixes[candidates], intervals[candidates]))]
    matches_next = (intervals[order[1:]] == intervals[order[:-1]]) & (
        prefixes[order[1:]] == prefixes[order[:-1]]
    )
    is_duplicate[order[1:][matches_next]] = is_duplicate[order[:-1][matches_next]] = (
        True
    )
    return is_duplicate
