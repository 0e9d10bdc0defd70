"""Token ids from a ``tokenizers`` vocabulary file, for use inside tasks."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedloom.llm.workers import WordEncoder, as_list, split_ids

_WORD_BATCH_SIZE = 256
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]++)([.,]?)")


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their ids without special tokens, for the content of a ``tokenizer.json``.

    A tokenizer that splits at white space and discards it encodes each word alike wherever it stands. It is then asked
    once per distinct word, which gives the same ids several times faster.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _discards_white_space(tokenizer, json.loads(definition)):
        by_word = WordEncoder(_build_word_encoder(tokenizer))
        return lambda texts: by_word(pc.ascii_split_whitespace(texts))
    return partial(_encode_texts, tokenizer)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """What the tokenizer's model gets to see of a text."""
    normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], list[bytes]]:
    """Preparing a word costs twice as much as the model. If it only respells plain words, a table does that."""
    spelling = {
        ord(letter): "".join(_pre_tokenize(tokenizer, letter))
        for letter in _LATIN_LETTERS
    }
    endings = {
        mark: tokenizer.encode(mark, add_special_tokens=False).ids
        for mark in ("", ".", ",")
    }
    probe = _LATIN_LETTERS + _LATIN_LETTERS[::-1]
    tokenize = tokenizer.model.tokenize
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    if any(not content.strip(f"{_LATIN_LETTERS}.,") for content in added) or any(
        _pre_tokenize(tokenizer, probe + mark)
        != [probe.translate(spelling), *_pre_tokenize(tokenizer, mark)]
        for mark in endings
    ):
        return partial(_encode_words, tokenizer)

    def encode_plain(letters: str, mark: str) -> bytes:
        ids = [token.id for token in tokenize(letters.translate(spelling))] + endings[
            mark
        ]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(words: list[bytes]) -> list[bytes]:
        plain = [_PLAIN_WORD.fullmatch(word.decode()) for word in words]
        others = iter(
            _encode_words(
                tokenizer, [word for word, match in zip(words, plain) if not match]
            )
        )
        return [
            encode_plain(*match.groups()) if match else next(others) for match in plain
        ]

    return encode


def _discards_white_space(tokenizer: Tokenizer, definition: dict) -> bool:
    parts = partial(_pre_tokenize, tokenizer)
    if tokenizer.pre_tokenizer is None or definition["model"].get("dropout"):
        return False
    if any(
        token["content"].split() != [token["content"]]
        for token in definition["added_tokens"]
    ):
        return False
    words = ["a", "b", "1", "2", ".", ",", "c", "'s"]
    alone = [part for word in words for part in parts(word)]
    return all(
        parts(gap + gap.join(words) + gap) == alone
        for gap in (*" \t\n\v\f\r", "  ", "\n\n")
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in as_list(texts)
    )
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    encoded = []
    for first in range(0, len(words), _WORD_BATCH_SIZE):
        some = [word.decode() for word in words[first : first + _WORD_BATCH_SIZE]]
        encoding = tokenizer.encode(" ".join(some), add_special_tokens=False)
        next_word_starts = np.cumsum([len(word) + 1 for word in some])
        token_starts = [start for start, _ in encoding.offsets]
        encoded += split_ids(
            np.array(encoding.ids), np.searchsorted(token_starts, next_word_starts)
        )
    return encoded
