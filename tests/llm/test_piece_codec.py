import os
import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from fieldmart.llm import piece_codec
from fieldmart.llm.piece_codec import decode_documents, encode_documents
from fieldmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    build_tokenizer,
    parse_model,
)
from tests.llm.support import collect_and_verify_rows, documents, make_edge_case_rows

# Fragments for synthetic text: whitespace, literal special tokens and characters that are
# usually out of vocabulary.
TEXT_FRAGMENTS = [
    *" " * 5,
    " " * 17,
    *"ab\n\t\xa0.é中▁ﬁ\N{OIL DRUM}",
    "the",
    "aba",
    "<s>",
    "<unk>",
    "<0x41>",
]
NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * field_number) + encode_varint(value)


def build_unigram_model(byte_fallback, normaliser, extra_pieces=()):
    """Build a serialized unigram model with a few synthetic pieces and scores."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), *extra_pieces]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    rng = random.Random(1)
    subwords = [*"▁abthefis<>.é", "▁a", "ab", "ba", "aba", "▁the", "he", "fi"]
    pieces += [(text, -rng.uniform(2, 9), NORMAL) for text in subwords]
    piece_fields = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    trainer_spec = field(3, 1) + field(35, byte_fallback)
    return b"".join(piece_fields) + field(2, trainer_spec) + field(3, normaliser)


def assert_matches_sentencepiece(spark, path):
    rng = random.Random(0)
    texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(800)
    )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_rows = collect_and_verify_rows(
        decode_documents(encode_documents(documents(spark, rows), path), path), rows
    )
    reference = SentencePieceProcessor(model_file=path)
    for row in result_rows:
        assert row.ids == reference.encode(row.text or ""), repr(row.text)
        assert row.decoded == reference.decode(row.ids) and row.parity, repr(row.text)
    return result_rows


def test_bpe_model_matches_sentencepiece_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for row in assert_matches_sentencepiece(spark, path):
        assert row.decoded == (row.text or "").replace("▁", " ")


@pytest.mark.parametrize(
    ("byte_fallback", "normaliser"),
    [
        (1, field(4, 0)),
        (0, field(3, 0) + field(4, 0)),
        (1, NFKC + field(3, 1) + field(4, 1) + field(5, 1)),
    ],
    ids=["bytes", "unknown_and_no_prefix", "nfkc"],
)
def test_unigram_models_match_sentencepiece(spark, tmp_path, byte_fallback, normaliser):
    (tmp_path / "model").write_bytes(build_unigram_model(byte_fallback, normaliser))
    assert_matches_sentencepiece(spark, str(tmp_path / "model"))


def test_misconfigured_tokenizer_fails_parity_check(spark, monkeypatch):
    def build_without_byte_fallback(model):
        return build_tokenizer(model._replace(byte_fallback=False))

    monkeypatch.setattr(piece_codec, "build_tokenizer", build_without_byte_fallback)
    encoded_df = encode_documents(
        documents(spark, [(1, "plain words"), (2, "a \N{OIL DRUM} b")])
    )
    assert dict(encoded_df.select("doc_id", "parity").collect()) == {1: True, 2: False}


def test_decode_skips_invalid_ids_and_handles_empty_input(spark):
    rows = [(None,), ([],), ([1, None, 272, -1, 32_000, 272, 2],)]
    decoded_df = decode_documents(spark.createDataFrame(rows, "ids array<int>"))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "the the"]
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "content",
    [b"", b"plain text", build_unigram_model(0, b"", [("<mask>", 0.0, USER_DEFINED)])],
)
def test_parse_model_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(ValueError):
        parse_model(content)
