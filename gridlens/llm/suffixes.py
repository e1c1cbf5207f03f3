"""Minimizers for bucketing text, and per-bucket suffix arrays and longest previous factors (LPF)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gridlens.llm.batches import lengths_to_offsets, indices_within_groups, mix64

_WINDOWS_PER_STEP = 1 << 16
_COMPARISONS_PER_STEP = 1 << 10
_BYTE_HASHES = mix64(mix64(np.arange(1, 257, dtype=np.uint64)))
_HASH_MULTIPLIERS = _BYTE_HASHES | np.uint64(1)


def minimizer_runs(
    text: np.ndarray, window_length: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows of `window_length` bytes into runs with the same seed (minimizer).

    A window's seed is the minimum hash over its substrings of `seed_length` bytes. It depends only on the window's
    content, so identical windows have the same seed at any position. A run has at most `window_length` windows
    and is split where its seed recurs, so a seed with a single run has no duplicate windows.
    Returns the run offsets (each run's first window, followed by the total window count) and the run seeds.

    If `text` holds `word_hashes` instead of bytes, all lengths and positions are measured in words.
    """
    starts = [np.empty(0, np.int64)]
    seeds = [np.empty(0, np.uint64)]
    for offset in range(0, len(text) - window_length + 1, _WINDOWS_PER_STEP):
        chunk = text[offset : offset + _WINDOWS_PER_STEP + window_length - 1]
        hashes = _BYTE_HASHES[chunk] if chunk.dtype == np.uint8 else chunk
        for step, multiplier in zip(_doubling_steps(seed_length), _HASH_MULTIPLIERS):
            hashes = hashes[:-step] * multiplier + hashes[step:]
        minimizers = hashes = mix64(hashes)
        for step in _doubling_steps(window_length - seed_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
        boundaries = np.flatnonzero(is_boundary)
        repeats = np.flatnonzero(
            (hashes[-len(minimizers) :] == minimizers) & ~is_boundary
        )
        if len(repeats):
            boundaries = np.union1d(
                boundaries,
                repeats[
                    np.unique(np.searchsorted(boundaries, repeats), return_index=True)[
                        1
                    ]
                ],
            )
        n_splits = -(-np.diff(boundaries, append=len(minimizers)) // window_length)
        if n_splits.max() > 1:
            boundaries = (
                np.repeat(boundaries, n_splits)
                + indices_within_groups(n_splits) * window_length
            )
        starts.append(offset + boundaries)
        seeds.append(minimizers[boundaries])
    return np.concatenate(
        [*starts, [max(len(text) - window_length + 1, 0)]]
    ), np.concatenate(seeds)


def word_hashes(word_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each word, given the concatenated `word_bytes` and the word `lengths`."""
    weighted_hashes = _BYTE_HASHES.take(word_bytes) * _HASH_MULTIPLIERS.take(
        indices_within_groups(lengths).astype(np.uint8)
    )
    return mix64(np.add.reduceat(weighted_hashes, lengths_to_offsets(lengths)[:-1]))


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a window from 1 to `width`, at most doubling it each time."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def suffix_array(
    text: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `prefix_length` bytes. Each must be at least that long.

    Returns the order as indices into `starts`, and the longest common prefix (LCP) array capped at `prefix_length`.
    """
    prefixes = sliding_window_view(text, prefix_length)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(prefix_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    lcp = np.zeros(len(order), np.int64)
    for offset in range(1, len(order), _COMPARISONS_PER_STEP):
        neighbours = prefixes[order[offset - 1 : offset + _COMPARISONS_PER_STEP]]
        differs = neighbours[1:] != neighbours[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[offset : offset + len(first_diff)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, prefix_length
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in sorted order, return the length and rank of its longest match at an earlier position.

    The best match is the nearest preceding or following suffix with a smaller position ("Computing Longest
    Previous Factor in linear time and applications", Crochemore and Ilie, 2008).
    """
    prev_rank, prev_lcp = _previous_smaller(positions, lcp)
    next_rank, next_lcp = _previous_smaller(positions[::-1], np.append(0, lcp[:0:-1]))
    next_rank = len(positions) - 1 - next_rank[::-1]
    next_lcp = next_lcp[::-1]
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_rank, next_rank
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's nearest preceding rank with a smaller position, and their LCP (0 if there is none).

    Uses a sparse table where level k holds the minimum position and LCP over the 2^k ranks ending at each rank.
    A vectorized backward search skips progressively smaller blocks that contain no smaller position.
    """
    levels = [(positions.astype(np.int32), lcp.astype(np.int32))]
    nearest_ranks = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    pending = np.flatnonzero(
        (positions[nearest_ranks] > positions) & (match_lengths > 0)
    )
    query_positions = positions[pending]
    ranks = nearest_ranks[pending]
    lengths = match_lengths[pending]
    while np.any((levels[-1][0][ranks] > query_positions) & (levels[-1][1][ranks] > 0)):
        width = 1 << len(levels) - 1
        levels.append(
            tuple(
                np.append(mins[:width], np.minimum(mins[width:], mins[:-width]))
                for mins in levels[-1]
            )
        )
    for level, (min_position, min_lcp) in reversed(list(enumerate(levels))):
        can_skip = min_position[ranks] > query_positions
        lengths = np.where(can_skip, np.minimum(lengths, min_lcp[ranks]), lengths)
        ranks = np.maximum(ranks - (can_skip.astype(np.int64) << level), 0)
    nearest_ranks[pending], match_lengths[pending] = ranks, lengths
    return nearest_ranks, match_lengths
