import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldmart.llm.packing import HarmonicPacker, assemble_sequences, pack_documents
from fieldmart.llm.token_ids import TextEncoder
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import get_physical_plan

# Fragments for building synthetic text that exercises tokenizer boundary rules.
WHITESPACE_CHARS = " " * 6 + "\n\t\x1f\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"aZ7.'é中▁\N{OIL DRUM}", "'s", "<|endoftext|>"]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def group_pieces_by(group_col, pieces, sort_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_col]):
        groups[piece[group_col]].append(piece)
    return groups


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), max_size=80), st.sampled_from([0, 3, 64]))
def test_full_sequences_have_one_size_class_and_fixed_piece_count(lengths, slack):
    packer = HarmonicPacker(64, slack)
    full_sequences = [
        sequence
        for n, size in enumerate(lengths)
        for sequence in packer.add(n, np.arange(size))
    ]
    flushed_sequences = packer.close()

    for pieces in full_sequences:
        assert {64 // piece.length for piece in pieces} == {len(pieces)}
        assert all(64 // len(pieces) - piece.length <= slack for piece in pieces)
    assert all(
        sum(piece.length for piece in pieces) <= 64 for pieces in flushed_sequences
    )
    assert sum(
        piece.length
        for pieces in full_sequences + flushed_sequences
        for piece in pieces
    ) == sum(lengths)
    if slack == 64:
        assert sum(map(len, full_sequences + flushed_sequences)) == sum(
            -(-size // 64) for size in lengths
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_reconstruct_document_token_ids(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)
    ]
    texts += [text for _, text in make_edge_case_rows()]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_path(name)
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    pieces_by_doc = group_pieces_by("doc_id", pieces, "start")
    for doc_id, text in enumerate(texts):
        doc_pieces, expected = pieces_by_doc[doc_id], tokenizer.encode(
            text or "", add_special_tokens=False
        )
        assert unpack_token_ids(b"".join(piece.ids for piece in doc_pieces)) == [
            *expected.ids,
            1,
        ]
        boundaries = accumulate((piece.length for piece in doc_pieces), initial=0)
        assert [
            *(piece.start for piece in doc_pieces),
            doc_pieces[0].doc_tokens,
        ] == list(boundaries)
    for sequence_pieces in group_pieces_by("sequence_id", pieces, "offset").values():
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets and length <= 2048


def test_encoder_matches_tokenizers_on_long_whitespace_and_common_characters():
    texts = [
        " " * 1_200_000 + "x",
        *(f"a{c}b {c}{c} 1{c}.  {c}'s" for c in map(chr, range(0x600))),
    ]
    ids, _ = TextEncoder(Path(tokenizer_path()).read_bytes())(pa.array(texts))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert ids.tolist() == [
        token_id for text in texts for token_id in tokenizer.encode(text).ids
    ]


def test_packing_has_low_padding_and_no_shuffle(spark):
    docs_df = documents(
        spark, ((n, generate_text(n * 7 % 400, n)) for n in range(1000))
    )
    pieces_df = pack_documents(docs_df, capacity=512, slack=8)
    sequences = assemble_sequences(pieces_df, capacity=512, pad_id=9).collect()

    assert "Exchange" not in get_physical_plan(pieces_df)
    assert sum(row.n_tokens for row in sequences) > 0.98 * 512 * len(sequences)
    for row in sequences:
        padding = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert (
            unpack_token_ids(row.ids)[row.n_tokens :] == [9] * padding
            and row.offsets[0] == 0
        )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    pieces = (
        pack_documents(documents(spark, make_edge_case_rows()))
        .filter("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert pack_documents(documents(spark, [])).collect() == []
