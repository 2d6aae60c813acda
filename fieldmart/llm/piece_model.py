"""Parse a SentencePiece model file and convert it to a ``tokenizers`` pipeline."""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
_BYTE_PIECE_PATTERN = "<(?=0x[0-9A-F]{2}>)"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# Sizes in bytes of the fixed-width protobuf wire types.
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Vocabulary and settings parsed from a model file. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool


def parse_model(model_proto: bytes) -> PieceModel:
    """Parse a model file, raising ``ValueError`` if the tokenizers library cannot reproduce it."""
    # The indices below are field numbers from the SentencePiece protobuf schema.
    model = _fields(model_proto)
    trainer = _fields(b"".join(model[2]))
    normaliser = _fields(b"".join(model[3]))
    pieces = [
        Piece(
            text=_last_or_default(piece[1], b"").decode(),
            score=struct.unpack("<f", _last_or_default(piece[2], bytes(4)))[0],
            kind=_last_or_default(piece[3], NORMAL),
        )
        for piece in map(_fields, model[1])
    ]
    model_type = _last_or_default(trainer[3], _UNIGRAM)
    kinds = {piece.kind for piece in pieces}
    unsupported = {
        "no unknown piece": UNKNOWN not in kinds,
        "user-defined or unused pieces": kinds & {USER_DEFINED, UNUSED},
        "a type other than unigram and BPE": model_type not in (_UNIGRAM, _BPE),
        "spaces as suffixes": _last_or_default(trainer[24], False),
        "unmarked spaces": not _last_or_default(normaliser[5], True),
        "a denormaliser": _last_or_default(_fields(b"".join(model[5]))[2], b""),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"the model has {' and '.join(violations)}")
    return PieceModel(
        pieces,
        is_unigram=model_type == _UNIGRAM,
        byte_fallback=bool(_last_or_default(trainer[35], False)),
        unknown_surface=_last_or_default(trainer[44], " ⁇ ".encode()).decode(),
        character_map=_last_or_default(normaliser[2], b""),
        add_dummy_prefix=bool(_last_or_default(normaliser[3], True)),
        remove_extra_whitespaces=bool(_last_or_default(normaliser[4], True)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's ids. Its decoder does not strip the dummy prefix."""
    tokenizer = Tokenizer(
        _build_unigram(model) if model.is_unigram else _build_bpe(model)
    )
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )

    if model.is_unigram:
        # Split literal text such as "<0x41>" so that it is not matched as a byte piece.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(_BYTE_PIECE_PATTERN), "merged_with_previous"
        )

    unk_token = _vocab_token(model.pieces[_unknown_id(model)])
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(unk_token, model.unknown_surface),
            decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
            decoders.ByteFallback(),
        ]
    )
    return tokenizer


def _build_unigram(model: PieceModel) -> models.Unigram:
    scores = [(_vocab_token(piece), piece.score) for piece in model.pieces]
    return models.Unigram(scores, _unknown_id(model), model.byte_fallback)


def _build_bpe(model: PieceModel) -> models.BPE:
    """Build a BPE model, deriving merges from the vocabulary because the file stores none.

    Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
    Ties go to the leftmost pair, which means the one with the longer left part.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {_vocab_token(piece): piece_id for piece_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=_vocab_token(model.pieces[_unknown_id(model)]),
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _vocab_token(piece: Piece) -> str:
    """Return the piece's vocabulary token, prefixing special pieces with a space.

    Normalised text contains no plain spaces, so the prefix prevents them from matching the input.
    """
    return f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL) else piece.text


def _unknown_id(model: PieceModel) -> int:
    return [piece.kind for piece in model.pieces].index(UNKNOWN)


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = _WIRE_TYPE_WIDTHS.get(wire_type)
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")


def _last_or_default(values: list, default):
    return values[-1] if values else default
