"""SentencePiece unigram encoding and decoding (Kudo, 2018), using the segmentation with the highest total log score.

The ``sentencepiece`` library is only used to read the vocabulary file. Pieces are looked up in a double-array trie, and
the Viterbi search is vectorized over all uncached words in a batch. Text is not normalized and out-of-vocabulary
characters fall back to byte pieces, so the round trip is lossless.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from feedloom.llm.double_array import DoubleArrayTrie
from feedloom.llm.expressions import sanitize_text
from feedloom.llm.workers import (
    WordEncoder,
    apply_in_chunks,
    to_bytes_list,
    as_list,
    split_ids,
)

SPACE_MARKER = "▁"

_FALLBACK_PENALTY = 10.0
_WORD_WITH_SPACES = re.compile(rb" +[^ ]*|[^ ]+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and log scores indexed by token id, plus the ids of the 256 byte pieces. Special pieces are empty.

    ``dummy_prefix`` prepends a space to each text so that the first word is segmented like any other.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    dummy_prefix: bool = True

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model that has byte fallback.

        Unigram scores are log probabilities and are used unchanged. BPE models store ranks instead, which are
        converted to log probabilities using Zipf's law, so the segmentation may differ from the original model's.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte pieces to fall back on")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = tuple(
            "" if any(check(i) for check in special_checks) else model.id_to_piece(i)
            for i in ids
        )
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        return cls(
            pieces,
            tuple(scores.tolist()),
            byte_ids,
            model.normalize("a").startswith(SPACE_MARKER),
        )

    def surfaces(self) -> list[bytes]:
        """Return the pieces as UTF-8 with markers replaced by spaces, so literal markers in the input are preserved."""
        return [piece.replace(SPACE_MARKER, " ").encode() for piece in self.pieces]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Null or empty text gives an empty array. Ties favor the longer final piece."""
    return apply_in_chunks(
        lambda texts: _build_encoder(vocabulary)(texts),
        sanitize_text(text),
        "array<int>",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null or empty array gives an empty string.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return apply_in_chunks(
        lambda id_lists: _build_decoder(vocabulary)(id_lists),
        coalesce(ids, array()),
        "string",
    )


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using one Python UDF instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _build_encoder(vocabulary)(texts)
        return pa.StructArray.from_arrays(
            [ids, _build_decoder(vocabulary)(ids)], ["ids", "decoded"]
        )

    return apply_in_chunks(
        round_trip, sanitize_text(text), "struct<ids: array<int>, decoded: string>"
    )


class Segmenter:
    """Segment words by running Viterbi over the lattice of all matching pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie = DoubleArrayTrie.build(
            {text: i for i, text in enumerate(vocabulary.surfaces()) if text}
        )
        self._fallback = len(vocabulary.pieces)
        self._scores = np.array(
            [*vocabulary.scores, min(vocabulary.scores) - _FALLBACK_PENALTY]
        )
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids in the packed format expected by :class:`WordEncoder`."""
        text = np.frombuffer(b"".join(words), np.uint8)
        word_ends = np.cumsum([len(word) for word in words], dtype=np.int32)
        starts, ends, pieces = self._best_path(
            self._lattice(text, word_ends), len(text)
        )

        piece_per_byte = np.repeat(pieces, ends - starts)
        is_fallback = piece_per_byte == self._fallback
        emit_mask = is_fallback.copy()
        emit_mask[starts] = True
        ids = np.where(is_fallback, self._byte_ids[text], piece_per_byte)[emit_mask]
        return split_ids(ids, np.searchsorted(np.flatnonzero(emit_mask), word_ends))

    def _lattice(self, text: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return start, end and piece id rows for all matches, plus a fallback for each out-of-vocabulary character."""
        bounds = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text)).astype(
            np.int32
        )
        fallback_edges = np.stack(
            [
                bounds[:-1],
                bounds[1:],
                np.full(len(bounds) - 1, self._fallback, np.int32),
            ]
        )
        edges = self._trie.prefixes(
            text,
            bounds[:-1],
            word_ends[np.searchsorted(word_ends, bounds[:-1], "right")],
        )
        character_end = np.zeros(len(text), np.int32)
        is_piece = np.zeros(len(text), bool)
        character_end[bounds[:-1]] = bounds[1:]
        is_piece[edges[0, edges[1] == character_end[edges[0]]]] = True
        return np.concatenate(
            [edges, fallback_edges[:, ~is_piece[bounds[:-1]]]], axis=1
        )

    def _best_path(self, lattice: np.ndarray, size: int) -> np.ndarray:
        """Return the edges of the highest-scoring path, in order.

        Every path passes through the positions that no edge spans, so the segments between them are independent.
        Step ``k`` relaxes the edges that start ``k`` bytes into their segment, for all segments at once.
        """
        starts, ends, pieces = lattice
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        positions = np.arange(size + 1)
        depth = positions - np.maximum.accumulate(
            np.where(span_counts == 0, positions, 0)
        )

        best_scores = np.full(size + 1, -np.inf)
        backpointers = np.zeros(size + 1, np.int64)
        edges_by_depth = np.argsort(
            depth[starts].astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        for step, edges in enumerate(
            np.split(edges_by_depth, np.cumsum(np.bincount(depth[starts])))
        ):
            candidate_scores = self._scores[pieces[edges]] + (
                best_scores[starts[edges]] if step else 0.0
            )
            is_better = candidate_scores > best_scores[ends[edges]]
            improved_ends = ends[edges[is_better]]
            best_scores[improved_ends], backpointers[improved_ends] = (
                candidate_scores[is_better],
                edges[is_better],
            )

        on_path = np.zeros(size + 1, bool)
        frontier = np.flatnonzero(depth == 0)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = starts[backpointers[frontier]]
            frontier = frontier[depth[frontier] > 0]
        return lattice[:, backpointers[on_path]]


@lru_cache(maxsize=1)
def _build_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder. Words can be segmented independently unless a piece spans a word boundary."""
    word_encoder = WordEncoder(Segmenter(vocabulary))
    has_multiword_pieces = any(
        b" " in text.lstrip(b" ") for text in vocabulary.surfaces()
    )
    pretokenize = (
        (lambda text: [text]) if has_multiword_pieces else _WORD_WITH_SPACES.findall
    )
    prefix = b" " if vocabulary.dummy_prefix else b""

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        words = [
            pretokenize(prefix + text) if text else [] for text in to_bytes_list(texts)
        ]
        return word_encoder(pa.array(words, pa.list_(pa.large_binary())))

    return encode_texts


@lru_cache(maxsize=1)
def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    surfaces = vocabulary.surfaces()
    for byte, token_id in enumerate(vocabulary.byte_ids):
        surfaces[token_id] = bytes([byte])
    lookup_table = pa.array([*surfaces, b""], pa.binary())
    empty_id = len(surfaces)
    prefix = b" " if vocabulary.dummy_prefix else b""

    def decode_id_lists(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        pieces = lookup_table.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        joined = as_list(pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b""))
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in joined],
            pa.string(),
        )

    return decode_id_lists
