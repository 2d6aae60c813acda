"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece is in size class k if k such pieces fit into a sequence and k + 1 do not. Each class fills
its own sequences, with exactly k pieces each. See Lee and Lee, "A Simple On-Line Bin-Packing
Algorithm" (1985). The algorithm needs no sorting by length and no coordination between workers, so
each task packs its own partition without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from fieldmart.llm.arrays import sizes_to_offsets
from fieldmart.llm.batches import Batches, BatchResults, map_batches, cache_per_worker
from fieldmart.llm.corpus import sanitize_text
from fieldmart.llm.token_ids import TextEncoder
from fieldmart.llm.word_memo import read_tokenizer_file

_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


class HarmonicPacker:
    """Online packer that keeps one open sequence per size class and emits it once it is full."""

    def __init__(self, capacity: int, slack: int) -> None:
        self._capacity, self._slack = capacity, slack
        self._open: defaultdict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        start = 0
        while start < len(ids):
            length = self._next_length(len(ids) - start)
            piece = Piece(
                doc_id, start, length, ids[start : start + length].tobytes(), len(ids)
            )
            size_class = self._capacity // length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)
            start += length

    def close(self) -> list[list[Piece]]:
        """Flush the open sequences, repacking their pieces with first-fit decreasing."""
        sequences: list[list[Piece]] = []
        free_space: list[int] = []
        for piece in sorted(
            chain(*self._open.values()), key=lambda piece: -piece.length
        ):
            index = next(
                (i for i, free in enumerate(free_space) if piece.length <= free),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        self._open.clear()
        return sequences

    def _next_length(self, remaining: int) -> int:
        """Return ``remaining`` if within slack of its slot size, else the next smaller slot size."""
        size_class = self._capacity // remaining
        if size_class and self._capacity // size_class - remaining <= self._slack:
            return remaining
        return self._capacity // (size_class + 1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    slack: int = 32,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and pack them into sequences of ``capacity``.

    Returns one row per document piece: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens``; the ``ids`` as little-endian uint32; and its position, ``sequence_id`` and
    ``offset``. Pieces within a sequence are contiguous. Sequence ids are unique but not
    consecutive. Other columns of ``docs`` are dropped.

    A document is split wherever a piece would leave more than ``slack`` tokens of its slot empty.
    With ``slack=capacity``, only documents longer than a sequence are split, at the cost of more
    padding. Null or empty text yields only the EOS token. Duplicate rows and null ids are kept.

    ``tokenizer_path`` points to a ``tokenizers`` file and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. A special token that appears literally in the text gets its special id.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive and slack must not be negative")
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_file(spark, tokenizer_path, "byte_bpe_50k.json")
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json)

    def tokenize_and_pack(batches: Batches) -> BatchResults:
        encode = get_encoder()
        packer = HarmonicPacker(capacity, slack)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, sizes = encode(batch["text"])
            ids_with_eos = np.insert(
                ids.astype("<u4"), sizes_to_offsets(sizes)[1:], eos_id
            )
            documents = zip(
                batch["doc_id"].to_pylist(),
                np.split(ids_with_eos, sizes_to_offsets(sizes + 1)[1:-1]),
            )
            completed = [
                sequence for document in documents for sequence in packer.add(*document)
            ]
            yield _sequences_to_columns(completed, sequence_ids)
        yield _sequences_to_columns(packer.close(), sequence_ids)

    # Sort within partitions so packing is deterministic across task retries.
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), tokenize_and_pack, _SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    width = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(concatenated, 4 * width, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", offsets)


def _sequences_to_columns(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> dict[str, list]:
    columns: dict[str, list] = {
        name: [] for name in (*Piece._fields, "sequence_id", "offset")
    }
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            for column, value in zip(columns.values(), (*piece, sequence_id, offset)):
                column.append(value)
            offset += piece.length
    return columns
