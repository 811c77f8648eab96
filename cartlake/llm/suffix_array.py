"""NumPy routines for suffix-array deduplication, applied to one block of bytes within a task."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows per block during anchor selection, sized so the arrays fit in the CPU cache.
_BLOCK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1. Values must be non-negative."""
    padded = np.append(-1, values).astype(np.int32)
    # Sparse table: minima[k][i] is the minimum of the 2 ** k values ending at i.
    minima = [padded]
    while (width := 1 << (len(minima) - 1)) < len(values):
        minima.append(
            np.append(
                minima[-1][:width], np.minimum(minima[-1][width:], minima[-1][:-width])
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level][indices] >= padded[1:]) * (1 << level)
    return indices - 1


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of each suffix's longest match with an earlier one in ``starts``.

    ``starts`` must be ascending. Suffixes are sorted and compared on their first ``depth`` bytes. The
    earlier suffix with the longest common prefix (LCP) is the nearest one on either side in suffix
    order, i.e. the previous or next smaller position (Crochemore and Ilie, 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prev_ranks = previous_smaller(suffix_array)
    next_ranks = len(starts) - 1 - previous_smaller(suffix_array[::-1])[::-1]
    lengths = np.zeros(len(starts), np.int64)
    match_starts = np.full(len(starts), -1)
    for neighbour_ranks in (prev_ranks, next_ranks):
        neighbours = np.empty_like(suffix_array)
        neighbours[suffix_array] = np.append(suffix_array, -1)[neighbour_ranks]
        mismatches = np.ones((len(starts), depth + 1), bool)
        np.not_equal(prefixes, prefixes[neighbours], out=mismatches[:, :depth])
        lcp = np.where(neighbours < 0, 0, mismatches.argmax(axis=1))
        match_starts = np.where(lcp > lengths, starts[neighbours], match_starts)
        lengths = np.maximum(lcp, lengths)
    return lengths, match_starts


def anchor_reach(window_size: int) -> int:
    """Return the number of candidate anchor offsets per window. The bytes that always follow an anchor form its key."""
    return min(window_size * 5 // 8, window_size - 7)


def _find_anchors(shingles: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the minimum hash in each run of ``span`` shingles, taking the leftmost on ties."""
    min_hashes = shingles * _MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(shingles), dtype=np.uint64
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return (min_hashes & _POSITION_MASK).view(np.int64)


def _compute_anchor_keys(
    shingles: np.ndarray, anchors: np.ndarray, key_bytes: int
) -> np.ndarray:
    keys = np.zeros(len(anchors), np.uint64)
    for offset in [*range(0, key_bytes - 8, 8), key_bytes - 8]:
        keys = (keys ^ keys >> np.uint64(29) ^ shingles[anchors + offset]) * _MULTIPLIER
    return keys.view(np.int64)


def anchored_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's ``window_size``-byte windows into fragments: runs of windows with the same anchor.

    The anchor and ``key`` depend only on a window's bytes, so identical windows always get the same key.
    A fragment covers ``windows`` windows from offset ``start`` in text ``row``, and ``anchor`` is relative
    to ``start``. Periodic text produces consecutive duplicate fragments: only the first is emitted, with
    the duplicates' total window count in ``echoes``.
    """
    span = anchor_reach(window_size)
    text_boundaries = np.append(offsets, offsets - window_size + 1)
    for block_start in range(0, len(data) - window_size + 1, _BLOCK):
        block = data[block_start : block_start + _BLOCK + window_size - 1]
        windows = sliding_window_view(block, window_size)
        shingles = np.ndarray(len(block) - 7, "<u8", block, strides=1).copy()
        anchors = _find_anchors(shingles, span)[: len(windows)]

        is_boundary = np.r_[True, anchors[1:] != anchors[:-1], True]
        is_boundary[np.clip(text_boundaries - block_start, 0, len(windows))] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, block_start + boundaries[:-1], "right") - 1
        within_text = block_start + boundaries[:-1] + window_size <= offsets[rows + 1]
        rows = rows[within_text]
        starts = boundaries[:-1][within_text]
        sizes = np.diff(boundaries)[within_text]
        keys = _compute_anchor_keys(shingles, anchors[starts], window_size - span + 1)

        repeated = np.flatnonzero(
            (keys[1:] == keys[:-1])
            & (sizes[1:] == sizes[:-1])
            & (rows[1:] == rows[:-1])
        )
        # Comparing a fragment's first and last windows is enough, since they cover all its bytes.
        for positions in (starts, starts + sizes - 1):
            repeated = repeated[
                (windows[positions[repeated]] == windows[positions[repeated + 1]]).all(
                    axis=1
                )
            ]
        deduped = np.delete(np.arange(len(starts)), repeated + 1)
        yield {
            "row": rows[deduped],
            "start": (block_start + starts - offsets[rows])[deduped],
            "windows": sizes[deduped],
            "anchor": (anchors[starts] - starts)[deduped],
            "key": keys[deduped],
            "echoes": np.add.reduceat(sizes, deduped) - sizes[deduped],
        }
