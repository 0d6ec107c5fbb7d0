"""Batch tokenisation that produces exactly the token ids defined by a ``tokenizers`` file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds, from_binary, to_binary

# The split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all whitespace characters, plus the ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_PLAIN_WORD_LENGTH = 256


def word_encoder(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """Return a faster tiktoken encoding and its token byte lengths for a plain byte-level BPE, otherwise None."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or any(
            [config["normalizer"], pre_tokenizer["add_prefix_space"], model["dropout"]]
        )
        or any([model["continuing_subword_prefix"], model["end_of_word_suffix"]])
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return (
        tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        lengths,
    )


def encode(
    texts: Ragged,
    tokenizer: Tokenizer,
    fast_encoder: tuple[tiktoken.Encoding, np.ndarray] | None,
) -> Ragged:
    """Encode each text as uint32 token ids.

    A byte-level BPE never merges across the space before a word, so texts are split there and each distinct
    word is encoded once. The tiktoken fast path only handles words of long-established one- and two-byte
    characters, for which both libraries' Unicode tables agree.
    """
    if fast_encoder is None:
        return from_binary(_encode_each(to_binary(texts), tokenizer), np.uint32)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_bounds = _find_word_boundaries(texts, added_tokens)
    words = pc.dictionary_encode(to_binary(Ragged(texts.values, word_bounds)))
    is_plain = _is_plain(words.dictionary, added_tokens)
    encoded = pa.concat_arrays(
        [
            _encode_each(words.dictionary.filter(~is_plain), tokenizer),
            _encode_joined(
                from_binary(words.dictionary.filter(is_plain)), *fast_encoder
            ),
        ]
    )
    encoded_indices = (
        np.where(
            is_plain,
            np.cumsum(is_plain) + np.count_nonzero(~is_plain),
            np.cumsum(~is_plain),
        )
        - 1
    )
    ids = from_binary(encoded.take(encoded_indices).take(words.indices), np.uint32)
    return Ragged(ids.values, ids.bounds[np.searchsorted(word_bounds, texts.bounds)])


def _word_start_mask(added_tokens: list[str]) -> np.ndarray:
    can_start_word = np.ones(256, bool)
    can_start_word[
        _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
    ] = False
    return can_start_word


def _find_word_boundaries(texts: Ragged, added_tokens: list[str]) -> np.ndarray:
    spaces = np.flatnonzero(texts.values[:-1] == 0x20)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[spaces] = _word_start_mask(added_tokens)[texts.values[1:][spaces]]
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _is_plain(words: pa.BinaryArray, added_tokens: list[str]) -> np.ndarray:
    data, bounds = from_binary(words)
    starts, lengths = bounds[:-1], np.diff(bounds)
    is_plain = (data[starts] == 0x20) & _word_start_mask(added_tokens)[
        data.take(starts + 1, mode="clip")
    ]
    is_plain &= (lengths > 1) & (lengths <= _MAX_PLAIN_WORD_LENGTH)
    needs_fallback = (data >= 0xE0) | np.isin(
        data, [token.encode()[0] for token in added_tokens], kind="sort"
    )
    is_plain[np.searchsorted(bounds, np.flatnonzero(needs_fallback), "right") - 1] = (
        False
    )
    return is_plain


def _encode_each(texts: pa.BinaryArray, tokenizer: Tokenizer) -> pa.BinaryArray:
    ids = (
        tokenizer.encode(text.decode(), add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array([np.array(row, np.uint32).tobytes() for row in ids], pa.binary())


def _encode_joined(
    words: Ragged, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> pa.BinaryArray:
    """Encode space-prefixed words in a single call, then recover word boundaries from the token lengths."""
    ids = encoding.encode_to_numpy(
        words.values.tobytes().decode(), disallowed_special=()
    )
    return to_binary(
        Ragged(
            ids, np.searchsorted(lengths_to_bounds(token_lengths[ids]), words.bounds)
        )
    )
