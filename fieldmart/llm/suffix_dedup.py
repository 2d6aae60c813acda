"""Exact substring deduplication of a corpus using suffix arrays.

A single suffix array over the corpus would not fit in memory, so the work is partitioned by anchor
(see :mod:`fieldmart.llm.anchors`). Identical windows share an anchor, and thus a small array.

1. Drop windows whose anchor occurs only once, as they cannot repeat. The rest form candidate spans.
2. Split the candidates into pieces with one anchor each. Deduplicate the pieces, keeping a count.
3. Split skewed anchors (too many distinct pieces) using longer anchors, up to the full window.
4. Concatenate the pieces of a few anchors at a time and sort their suffixes. A window is unique if
   its piece has no duplicate and neither adjacent suffix in the suffix array starts with it.

Hashes are only used for partitioning; removal is decided by comparing bytes. Each step reports the
*unique* windows. These have exactly one location, so even a passage found in a third of all
documents never needs its occurrences listed or joined.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    shiftright,
)

from fieldmart.llm.anchors import iter_anchored_runs
from fieldmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    list_sizes,
    list_sums,
    list_parent_indices,
    iter_chunk_slices,
    find_runs,
)
from fieldmart.llm.batches import (
    Batches,
    BatchResults,
    map_batches,
    map_groups,
    numbers,
    with_computed_columns,
)
from fieldmart.llm.corpus import KeyedDocuments, staging, sanitize_text
from fieldmart.llm.suffix_array import lcp_array, suffix_array
from fieldmart.operators.joins import lookup_join
from fieldmart.runtime import materialize_table, ensure_parallelism

# Anchor lengths to try in order, as fractions of the window size.
_ANCHOR_FRACTIONS = (0.32, 0.92, 1.0)
_SUFFIX_ARRAY_BYTES = 1 << 18

# This byte never occurs in valid UTF-8, so a match cannot cross piece boundaries.
_SEPARATOR = 0xFF

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_PIECES_SCHEMA = "anchor long, bytes binary, copies long, key long, start long"


def mark_repeats(
    docs: DataFrame, window: int = 200, pieces_per_anchor: int = 512
) -> DataFrame:
    """Mark every byte covered by a substring of ``window`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    a match never crosses document boundaries. All occurrences are marked, including the first.

    Adds ``removed_spans``, the offsets of the maximal runs of marked bytes. It is empty for null
    texts and texts shorter than the window. Repeated rows are duplicates and are marked in full.

    ``pieces_per_anchor`` bounds the size of a suffix array and does not change the result.
    """
    keyed_docs = KeyedDocuments(docs)
    with staging(docs.sparkSession) as persist:
        candidates = materialize_table(
            _find_candidate_spans(keyed_docs.texts(), window)
        )
        unique_windows = _find_unique_windows(
            _build_bounded_pieces(candidates, window, pieces_per_anchor), window
        )
        spans = persist(_find_duplicate_spans(candidates, unique_windows, window))
    removed_spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    return keyed_docs.with_results(spans).withColumn("removed_spans", removed_spans)


def remove_repeats(
    docs: DataFrame, window: int = 200, pieces_per_anchor: int = 512
) -> DataFrame:
    """Apply :func:`mark_repeats` and add ``kept``, the remaining bytes (possibly empty).

    A span boundary may split a character. To get text, use :func:`with_deduplicated_text` instead.
    """

    def remove_spans(batches: Batches) -> BatchResults:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            counts = list_sizes(batch["spans"])
            start, stop = (
                span_offsets.to_numpy() + np.repeat(offsets[:-1], counts)
                for span_offsets in batch["spans"].flatten().flatten()
            )
            remaining_sizes = np.diff(offsets) - list_sums(stop - start, counts)
            remaining_bytes = data[~_coverage_mask(start, stop, len(data))]
            yield {
                "kept": to_binary_array(
                    remaining_bytes, sizes_to_offsets(remaining_sizes)
                )
            }

    marked_docs = mark_repeats(docs, window, pieces_per_anchor)
    spans = col("removed_spans")
    return with_computed_columns(
        marked_docs, remove_spans, "kept binary", text=sanitize_text(), spans=spans
    )


def with_deduplicated_text(marked_docs: DataFrame) -> DataFrame:
    """Remove ``removed_spans`` from the text, including any partially covered characters."""

    def remove_spans(batches: Batches) -> BatchResults:
        for batch in batches:
            yield {"text": [_decode_outside_spans(**row) for row in batch.to_pylist()]}

    data = make_valid_utf8("text").cast("binary")
    return with_computed_columns(
        marked_docs, remove_spans, "text string", data=data, spans=col("removed_spans")
    )


def _decode_outside_spans(data: bytes | None, spans: list[dict]) -> str | None:
    """Decode each segment outside ``spans`` separately, so partial characters never combine."""
    if data is None:
        return None
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(data),
    ]
    segments = (
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return "".join(segment.decode(errors="ignore") for segment in segments)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of text whose windows have an anchor that occurs more than once."""
    anchor_bytes = _anchor_lengths(window)[0]

    def extract_anchors(batches: Batches) -> BatchResults:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for runs in iter_anchored_runs(
                *flatten_bytes(batch["text"]), window, anchor_bytes
            ):
                yield {
                    "anchor": runs.anchor,
                    "seen": 1 + runs.anchor_recurs,
                    "key": keys[runs.text],
                    "run": _pack_offsets(runs.start, runs.stop),
                }

    def extract_candidates(batches: Batches) -> BatchResults:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
            all_runs = _pack_offsets(0, window_counts), np.ones_like(window_counts)
            text_idx, start, stop = _subtract_runs(
                all_runs, flatten_lists(batch["cleared"])
            )
            yield {
                "key": batch["key"].take(text_idx),
                "run": _pack_offsets(start, stop),
                "bytes": _slice_bytes(
                    data, offsets[text_idx] + start, stop - start + window - 1
                ),
            }

    unique_runs = (
        map_batches(
            ensure_parallelism(texts),
            extract_anchors,
            "anchor long, seen long, key long, run long",
        )
        .groupBy("anchor")
        .agg(
            F.sum("seen").alias("seen"),
            F.min("key").alias("key"),
            F.min("run").alias("run"),
        )
        .filter(col("seen") == 1)
        .repartition("key")
        .groupBy("key")
        .agg(collect_list("run").alias("cleared"))
    )
    joined = texts.join(unique_runs.hint("shuffle_hash"), "key", "left")
    return map_batches(joined, extract_candidates, "key long, run long, bytes binary")


def _build_bounded_pieces(
    candidates: DataFrame, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Cover all candidate windows with at most ``pieces_per_anchor`` distinct pieces per anchor."""
    start = shiftright("run", 32).alias("start")
    pending = candidates.select(
        "bytes", lit(1).cast("long").alias("copies"), "key", start
    )
    bounded_pieces = []
    for anchor_bytes in _anchor_lengths(window):
        pieces = materialize_table(
            _build_distinct_pieces(pending, window, anchor_bytes)
        )
        piece_counts = pieces.groupBy("anchor").count()
        skewed_anchors = materialize_table(
            piece_counts.filter(col("count") > pieces_per_anchor).drop("count")
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            bounded_pieces.append(pieces)
            break
        bounded_pieces.append(
            lookup_join(pieces, skewed_anchors, "anchor", "left_anti", deal_by="bytes")
        )
        pending = lookup_join(
            pieces, skewed_anchors, "anchor", "left_semi", deal_by="bytes"
        )
    return reduce(lambda left, right: left.unionByName(right), bounded_pieces)


def _build_distinct_pieces(
    segments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split segments by anchor and deduplicate. ``key`` and ``start`` only locate unique pieces."""

    def split_by_anchor(batches: Batches) -> BatchResults:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            copies, keys, starts = numbers(batch, "copies", "key", "start")
            for runs in iter_anchored_runs(data, offsets, window, anchor_bytes):
                sizes = runs.stop - runs.start + window - 1
                yield {
                    "anchor": runs.anchor,
                    "bytes": _slice_bytes(data, offsets[runs.text] + runs.start, sizes),
                    "copies": copies[runs.text],
                    "key": keys[runs.text],
                    "start": starts[runs.text] + runs.start,
                }

    location_aggs = [F.min(name).alias(name) for name in ("key", "start")]
    pieces = map_batches(segments, split_by_anchor, _PIECES_SCHEMA)
    return pieces.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_unique_windows(pieces: DataFrame, window: int) -> DataFrame:
    """Use suffix arrays to find the runs of windows that occur exactly once."""

    def scan_anchor_groups(batches: Batches) -> BatchResults:
        for batch in batches:
            _, offsets = flatten_bytes(batch["bytes"])
            group_offsets = sizes_to_offsets(find_runs(batch["anchor"].to_numpy())[1])
            for chunk in iter_chunk_slices(
                np.diff(offsets[group_offsets]), _SUFFIX_ARRAY_BYTES
            ):
                yield _find_unique_runs(
                    batch[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                    window,
                )

    return map_groups(pieces, "anchor", scan_anchor_groups, "key long, run long")


def _find_unique_runs(pieces: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    copies, keys, starts = numbers(pieces, "copies", "key", "start")
    data, offsets = flatten_bytes(pieces["bytes"])
    data = np.insert(data, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))

    order = suffix_array(data)
    matches = np.flatnonzero(lcp_array(data, order) >= window)
    is_unique = _coverage_mask(
        offsets[:-1][copies == 1], offsets[1:][copies == 1] - window, len(data)
    )
    is_unique[order[matches]] = is_unique[order[matches - 1]] = False

    run_starts, run_sizes = find_runs(is_unique)
    run_starts, run_sizes = (
        run_starts[is_unique[run_starts]],
        run_sizes[is_unique[run_starts]],
    )
    piece_idx = np.searchsorted(offsets, run_starts, "right") - 1
    start = starts[piece_idx] + run_starts - offsets[piece_idx]
    return {"key": keys[piece_idx], "run": _pack_offsets(start, start + run_sizes)}


def _find_duplicate_spans(
    candidates: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by non-unique candidate windows in each document."""

    def merge_spans(batches: Batches) -> BatchResults:
        for batch in batches:
            text_idx, start, stop = _subtract_runs(
                flatten_lists(batch["suspect"]), flatten_lists(batch["single"])
            )
            stop = stop + window - 1
            is_boundary = np.ones(len(text_idx) + 1, bool)
            is_boundary[1:-1] = (text_idx[1:] != text_idx[:-1]) | (
                start[1:] > stop[:-1]
            )
            spans = pa.record_batch(
                {"start": start[is_boundary[:-1]], "stop": stop[is_boundary[1:]]}
            )
            counts = np.bincount(text_idx[is_boundary[:-1]], minlength=len(batch))
            span_lists = to_list_array(spans.to_struct_array(), counts)
            yield {"key": batch["key"], "removed_spans": span_lists}

    combined_runs = candidates.select("key", col("run").alias("suspect")).unionByName(
        unique_windows.withColumnRenamed("run", "single"), allowMissingColumns=True
    )
    run_aggs = [collect_list(name).alias(name) for name in ("suspect", "single")]
    runs_by_doc = combined_runs.repartition("key").groupBy("key").agg(*run_aggs)
    return map_batches(
        runs_by_doc, merge_spans, f"key long, removed_spans {_SPANS_TYPE}"
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted({max(round(fraction * window), 1) for fraction in _ANCHOR_FRACTIONS})


def _pack_offsets(high: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    """Pack two offsets, such as the start and stop of a run of windows, into a 64-bit integer."""
    return (high << 32) | low


def _unpack_offsets(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF


def _subtract_runs(
    outer: tuple, inner: tuple
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subtract nested ``inner`` runs from ``outer`` runs, returning text index, start and stop."""
    (outer_start, outer_stop), (inner_start, inner_stop) = (
        [
            _pack_offsets(list_parent_indices(sizes), offsets)
            for offsets in _unpack_offsets(packed)
        ]
        for packed, sizes in (outer, inner)
    )
    start = np.sort(np.concatenate([outer_start, inner_stop]))
    stop = np.sort(np.concatenate([outer_stop, inner_start]))
    is_nonempty = start < stop
    return *_unpack_offsets(start[is_nonempty]), _unpack_offsets(stop[is_nonempty])[1]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` for the given ranges, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    view = memoryview(data)
    return [
        bytes(view[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
