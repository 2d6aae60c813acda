"""Split texts into runs of sliding windows so that identical windows get the same key.

A *window* is a fixed-length substring identified by its start offset. Its *anchor* (minimizer) is
the minimum hash of its k-grams. Adjacent windows usually share an anchor; see Schleimer, Wilkerson
and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from fieldmart.llm.arrays import (
    HASH_MULTIPLIER,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
)

_BLOCK_BYTES = 1 << 16
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, as half-open ranges ``[start, stop)``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[AnchoredRuns]:
    """Yield runs that cover each window exactly once, skipping windows that cross text boundaries.

    Run length is capped at the number of k-grams per window. The windows in a run are distinct
    unless the anchor recurs within it. Each text's runs are independent of the other texts.
    """
    kgrams_per_window = window_bytes - anchor_bytes + 1
    block_offsets = np.append(
        _split(offsets[:-1], np.diff(offsets), _BLOCK_BYTES), len(data)
    )
    forced_splits = np.union1d(block_offsets, offsets - window_bytes + 1)
    for chunk in iter_chunk_slices(np.diff(block_offsets), _BLOCK_BYTES):
        low = block_offsets[chunk.start]
        high = min(block_offsets[chunk.stop], len(data) - window_bytes + 1)
        if high <= low:
            return
        hashes = _rolling_reduce(
            data[low : high + window_bytes - 1].astype(np.uint64),
            anchor_bytes,
            _combine_hashes,
        )
        hashes *= HASH_MULTIPLIER
        indexed_hashes = (hashes & _HIGH_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_positions = _rolling_reduce(
            indexed_hashes, kgrams_per_window, _combine_min
        ).astype(np.uint32)

        chunk_splits = (
            forced_splits[slice(*np.searchsorted(forced_splits, [low, high]))] - low
        )
        first = np.union1d(find_runs(hashes[anchor_positions])[0], chunk_splits)
        first = _split(first, np.diff(first, append=high - low), kgrams_per_window)
        last = np.append(first[1:], high - low) - 1
        text_idx = np.searchsorted(offsets, low + first, "right") - 1
        in_bounds = low + first + window_bytes <= offsets[text_idx + 1]
        first = first[in_bounds]
        last = last[in_bounds]
        text_idx = text_idx[in_bounds]
        shift = low - offsets[text_idx]
        anchor = hashes[anchor_positions[first]].view(np.int64)
        anchor_recurs = anchor_positions[first] != anchor_positions[last]
        yield AnchoredRuns(
            text_idx, first + shift, last + 1 + shift, anchor, anchor_recurs
        )


def _split(starts: np.ndarray, sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Split each range into chunks of at most ``max_size`` and return their start offsets."""
    chunk_counts = -(-sizes // max_size)
    return np.repeat(starts, chunk_counts) + max_size * concat_ranges(0, chunk_counts)


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * pow(HASH_MULTIPLIER, covered, 1 << 64) + right


def _combine_min(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return np.minimum(left, right)
