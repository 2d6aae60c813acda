"""SentencePiece encoding and decoding of DataFrames, with the tokenizers library as the backend.

If a model adds a dummy prefix and none of its pieces spans a word boundary, texts are split into
words, and each worker encodes each distinct word once, in multithreaded batches. For other models,
texts are encoded without splitting.

``model_path`` points to a unigram or BPE model file; the default is ``piece_bpe_32k.model`` in
``$TOKENIZER_DIR``. The number of ``threads`` is fixed on first use in each Python worker.
"""

from __future__ import annotations

import operator
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldmart.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    list_sizes,
    list_sums,
)
from fieldmart.llm.batches import (
    Batches,
    BatchResults,
    cache_per_worker,
    with_computed_columns,
)
from fieldmart.llm.corpus import sanitize_text
from fieldmart.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    PieceModel,
    build_tokenizer,
    parse_model,
)
from fieldmart.llm.word_memo import (
    WordCache,
    split_lists_at,
    cut_before_spaces,
    leave_whole,
    read_tokenizer_file,
)
from fieldmart.runtime import ensure_parallelism

_DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    threads: int = 2,
    verify: bool = True,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. Null or empty text yields an empty array.

    Out-of-vocabulary characters fall back to byte pieces if the model has them, otherwise to the
    unknown piece. Control pieces that appear literally in a text are treated as ordinary text.

    ``verify`` adds two more columns: ``parity``, whether the sentencepiece library gives the same
    ids for every word of the text, and ``decoded``, the output of :func:`decode_documents`.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path, threads, verify)

    def encode_batches(batches: Batches) -> BatchResults:
        for batch in batches:
            ids, parity = get_codec().encode(batch["text"])
            verify_cols = (
                {"parity": parity, "decoded": get_codec().decode(ids)} if verify else {}
            )
            yield {"ids": ids, **verify_cols}

    schema = (
        "ids array<int>, parity boolean, decoded string" if verify else "ids array<int>"
    )
    return with_computed_columns(
        ensure_parallelism(docs), encode_batches, schema, text=sanitize_text()
    )


def decode_documents(
    rows: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ``ids`` column.

    Control pieces, null ids and out-of-vocabulary ids are skipped, and a null array yields an empty
    string. A run of byte pieces that is not valid UTF-8 yields one U+FFFD per byte. With byte
    fallback and no normalisation, the round trip is lossless except for the space marker U+2581,
    which becomes a space.
    """
    get_codec = _broadcast_codec(rows.sparkSession, model_path, threads, verify=False)

    def decode_batches(batches: Batches) -> BatchResults:
        for batch in batches:
            yield {"decoded": get_codec().decode(batch["ids"])}

    return with_computed_columns(rows, decode_batches, "decoded string", ids=col("ids"))


def _broadcast_codec(
    spark: SparkSession, model_path: str | None, threads: int, verify: bool
) -> Callable[[], _Codec]:
    model_bytes = read_tokenizer_file(spark, model_path, _DEFAULT_MODEL)
    artifacts = model_bytes, build_tokenizer(parse_model(model_bytes)).to_str()
    return cache_per_worker(
        spark, lambda payload: _Codec(*payload, threads, verify), artifacts
    )


class _Codec:
    """Encodes and decodes Arrow arrays with a tokenizer converted from a SentencePiece model."""

    def __init__(
        self, model_bytes: bytes, tokenizer_json: str, threads: int, verify: bool
    ) -> None:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1), RAYON_NUM_THREADS=str(threads)
        )
        model = parse_model(model_bytes)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._threads = threads
        self._original = (
            SentencePieceProcessor(model_proto=model_bytes) if verify else None
        )
        self._cut = cut_before_spaces if _splits_on_spaces(model) else leave_whole
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        starts_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._has_prefix = starts_word & (
            model.add_dummy_prefix or model.remove_extra_whitespaces
        )
        self._encoded, self._decoded = WordCache(self._encode_words), WordCache(
            self._decode_parts
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match sentencepiece for every word."""
        words, word_counts = self._cut(pc.utf8_replace_slice(texts, 0, 0, " "))
        id_lists, mismatches = self._encoded(words).flatten()
        ids, token_counts = flatten_lists(id_lists)
        parity = list_sums(mismatches.to_numpy(), word_counts) == 0
        return to_list_array(ids, list_sums(token_counts, word_counts)), parity

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        piece_types = self._kinds.take(ids, mode="clip")
        is_valid = (ids >= 0) & (ids < len(self._kinds)) & (piece_types != CONTROL)
        ids = ids[is_valid].astype(np.int32)
        offsets = sizes_to_offsets(list_sums(is_valid, list_sizes(id_lists)))

        # Consecutive byte pieces must be decoded together; other pieces decode independently.
        is_byte = piece_types[is_valid] == BYTE
        segments, counts = split_lists_at(
            ids, offsets, 1 + np.flatnonzero(~(is_byte[1:] & is_byte[:-1]))
        )
        texts = pc.binary_join(to_list_array(self._decoded(segments), counts), "")
        has_prefix = np.append(self._has_prefix[ids], False)[offsets[:-1]]
        return pc.if_else(has_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        # Strip each word's leading space; the tokenizer adds it back as the dummy prefix.
        texts = [word[1:].decode() for word in words]
        ids = expected = [
            encoding.ids for encoding in self._tokenizer.encode_batch_fast(texts)
        ]
        if words and self._original is not None:
            expected = self._original.encode(texts, num_threads=self._threads)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        id_lists = to_list_array(flat_ids, np.fromiter(map(len, ids), np.int64))
        mismatches = np.fromiter(map(operator.ne, ids, expected), np.int8)
        return pa.StructArray.from_arrays([id_lists, mismatches], ["ids", "differs"])

    def _decode_parts(self, segments: list[bytes]) -> pa.Array:
        ids = [memoryview(segment).cast("i").tolist() for segment in segments]
        return pa.array(self._tokenizer.decode_batch(ids), pa.string())


def _splits_on_spaces(model: PieceModel) -> bool:
    """Return whether a word is tokenized the same in isolation as after a space within a text."""
    stripped_pieces = (piece.text.lstrip(SPACE_MARKER) for piece in model.pieces)
    return model.add_dummy_prefix and not any(
        SPACE_MARKER in text for text in stripped_pieces
    )
