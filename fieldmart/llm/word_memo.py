"""Cache tokenization results per distinct word, since most words in a corpus are repeats."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from fieldmart.llm.arrays import to_binary_array, flatten_bytes
from fieldmart.sources.files import read_bytes

_MAX_CACHE_BYTES = 32 << 20


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a vocabulary file from any file system, by default from the local ``$TOKENIZER_DIR``."""
    if path is None:
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}"
    return read_bytes(spark, path)


class WordCache:
    """Memoizes ``encode_fn`` per word, so that only cache misses are encoded.

    Once full, the cache stops adding entries. The frequent words are already cached by then.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], pa.Array]) -> None:
        self._convert = encode_fn
        self._words = pa.array([], pa.binary())
        self._results = encode_fn([])

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        misses = (
            dict_array.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        new_results = [
            self._convert(misses[i : i + 8192]) for i in range(0, len(misses), 8192)
        ]
        results = pa.concat_arrays([self._results, *new_results])
        if dict_array.dictionary.nbytes + results.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._results = dict_array.dictionary, results
        return results.take(dict_array.indices[num_cached:])


def cut_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before spaces, returning the parts and the part count per text.

    A text is split before each space that follows a character known not to be whitespace: visible
    ASCII, or a character from the alphabets and ideographs in the UTF-8 ranges below. A space at
    the end of a text stays attached to its word.
    """
    data, offsets = flatten_bytes(texts)
    is_inner_space = data == ord(" ")
    is_inner_space[offsets[offsets > 0] - 1] = False
    space_positions = np.flatnonzero(is_inner_space)
    prev1, prev2, prev3 = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_non_whitespace = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | (prev3 == 0xE0)
        | ((prev3 >= 0xE4) & (prev3 <= 0xED))
    )
    return split_lists_at(data, offsets, space_positions[follows_non_whitespace])


def leave_whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return texts unsplit. Replaces :func:`cut_before_spaces` when tokens can span spaces."""
    return texts.cast(pa.binary()), np.ones(len(texts), np.int64)


def split_lists_at(
    values: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split lists at ``split_points``, returning the non-empty parts and their count per list."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(values, part_offsets), np.diff(
        np.searchsorted(part_offsets, offsets)
    )
