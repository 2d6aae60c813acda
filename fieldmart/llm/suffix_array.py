"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

The input to both functions must not end in a zero byte, because zeros are used as padding.
"""

from __future__ import annotations

import numpy as np

from fieldmart.llm.arrays import sizes_to_offsets, concat_ranges, find_runs


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the end
    of their first byte's bucket. A scan of the buckets then induces the order of the L-type
    suffixes: each is larger than its successor, so it is reached in sorted order as the predecessor
    of a suffix that is already placed.
    """
    run_starts, run_sizes = find_runs(data)
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    is_s_type = np.repeat(is_s_run, run_sizes)

    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _sort_suffixes_directly(data, np.flatnonzero(is_s_type))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    order = np.empty(len(data), np.int64)
    order[concat_ranges(s_starts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()

    def insert_l_suffixes(l_suffixes: np.ndarray) -> None:
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    insert_l_suffixes(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        bucket_end = bucket_offsets[byte + 1]
        while scan_start < bucket_end:
            # Runs of this byte insert suffixes into the bucket currently being scanned.
            scan_end = (
                bucket_heads[byte]
                if bucket_heads[byte] < s_starts[byte]
                else bucket_end
            )
            predecessors = order[scan_start:scan_end] - 1
            insert_l_suffixes(
                predecessors[(predecessors >= 0) & ~is_s_type[predecessors]]
            )
            scan_start = scan_end
    return order


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each suffix in ``order`` and the previous one.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of their
    predecessors. Only the remaining (irreducible) pairs are compared directly.
    """
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix[order[1:]] = order[:-1]
    is_reducible = (np.roll(data, 1) == data[prev_suffix - 1]) & (
        prev_suffix % size > 0
    )
    is_reducible[0] = False

    words = _prefix_view(data, 8).view("<u8").copy()
    match_ends = np.zeros(size, np.int64)
    active, depth = np.flatnonzero(~is_reducible), 0
    while len(active):
        prev_pos = prev_suffix[active] + depth
        diff_bits = words[active + depth] ^ words[prev_pos]
        equal_bytes = np.minimum(
            np.bitwise_count((diff_bits & -diff_bits) - 1) >> 3, size - prev_pos
        )
        match_ends[active] = active + depth + equal_bytes
        active = active[equal_bytes == 8]
        depth = depth + 8
    return (np.maximum.accumulate(match_ends) - np.arange(size))[order]


def _sort_suffixes_directly(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first eight bytes, breaking ties with increasingly long prefixes."""
    keys = _prefix_view(data, 8)[starts].view(">u8").astype(np.uint64)
    order = np.argsort(keys)
    tied = np.arange(len(starts))
    width = 8
    while len(tied):
        starts[tied], keys = starts[tied][order], keys[order]
        equals_next = keys[1:] == keys[:-1]
        tied = tied[np.append(equals_next, False) | np.append(False, equals_next)]
        width = 4 * width
        keys = _prefix_view(data, width)[starts[tied]]
        order = np.argsort(keys, kind="stable")
    return starts


def _prefix_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the first ``width`` bytes of each suffix, including the empty suffix."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"S{width}", padded, strides=(1,))
