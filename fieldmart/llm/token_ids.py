"""Encode texts to token IDs word by word, using a Hugging Face ``tokenizers`` file.

For a plain byte-level BPE, a text's IDs are the concatenated IDs of its words, so each distinct
word is encoded once. Words in common scripts are encoded by tiktoken with the same vocabulary,
which is four times as fast. All other words, and whole texts for any other kind of tokenizer, fall
back to ``tokenizers``.
"""

from __future__ import annotations

import json
import re
from itertools import chain, count

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from fieldmart.llm.arrays import flatten_lists, to_list_array, list_sums
from fieldmart.llm.word_memo import WordCache, cut_before_spaces, leave_whole

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Beyond Latin, Greek and Cyrillic, the two libraries may follow different versions of Unicode.
_UNCOMMON_CHARACTER_PATTERN = r"[^\x00-\u052f]"

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_WORD_LENGTH = 1000

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class TextEncoder:
    """Encodes a column of texts into a flat array of token IDs and a token count per text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        is_plain_bpe = _is_plain_byte_level(config)
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        fallback_pattern = "|".join(
            [_UNCOMMON_CHARACTER_PATTERN, *added_token_patterns]
        )
        self._needs_library = re.compile(fallback_pattern if is_plain_bpe else "")
        self._merger = _merger(config["model"]) if is_plain_bpe else None
        self._cut = cut_before_spaces if is_plain_bpe else leave_whole
        self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = self._cut(texts)
        ids, token_counts = flatten_lists(self._memo(words))
        return ids, list_sums(token_counts, word_counts)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        ids = [
            (
                self._tokenizer.encode(word, add_special_tokens=False).ids
                if len(word) > _MAX_WORD_LENGTH or self._needs_library.search(word)
                else self._merger.encode_ordinary(word)
            )
            for word in map(bytes.decode, words)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return to_list_array(flat_ids, np.fromiter(map(len, ids), np.int64))


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE that only splits on the default pattern and merges in ID order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    spans_space = (
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    has_all_bytes = _unicode_to_bytes().keys() <= model["vocab"].keys()
    return has_all_bytes and merge_ids == sorted(merge_ids) and not any(spans_space)


def _merger(model: dict) -> tiktoken.Encoding:
    byte_decoder = _unicode_to_bytes()
    tokens = chain(byte_decoder, map("".join, model["merges"]))
    ranks = {
        bytes(map(byte_decoder.get, token)): model["vocab"][token] for token in tokens
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _unicode_to_bytes() -> dict[str, int]:
    code_points = count(0x100)
    return {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }
