from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedloom.llm import queries, unigram
from feedloom.llm.double_array import DoubleArrayTrie
from feedloom.llm.tables import tokenizer_path
from feedloom.llm.workers import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, evaluate_on_texts
from tests.support import collect_sorted


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.sets(st.text("ab\0é", min_size=1, max_size=4)), st.text("ab\0é", min_size=1))
def test_trie_finds_every_key_at_every_position(keys, text):
    entries = {key.encode(): n for n, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data), dtype=np.int32)
    matches = DoubleArrayTrie.build(entries).prefixes(
        np.frombuffer(data, np.uint8), starts, starts * 0 + len(data)
    )
    expected = [
        [start, start + len(key), n]
        for key, n in entries.items()
        for start in starts
        if data.startswith(key, start)
    ]
    assert sorted(matches.T.tolist()) == sorted(expected)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text("aé", min_size=2, max_size=4), st.floats(-9, -1)),
    st.lists(st.text("aé", min_size=1, max_size=10), min_size=1),
)
def test_viterbi_finds_highest_scoring_segmentation(multi_char_scores, words):
    def best_score(word: str) -> float:
        split_scores = (
            score + best_score(word[len(piece) :])
            for piece, score in scores.items()
            if word.startswith(piece)
        )
        return max(split_scores, default=0.0)

    scores = {"a": -3.0, "é": -4.0, **multi_char_scores}
    vocabulary = unigram.Vocabulary(
        tuple(scores), tuple(scores.values()), tuple(range(100, 356))
    )
    for word, packed_ids in zip(
        words, unigram.Segmenter(vocabulary)([word.encode() for word in words])
    ):
        pieces = [vocabulary.pieces[n] for n in np.frombuffer(packed_ids, "<i4")]
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(best_score(word))


def test_cache_eviction_does_not_change_token_ids():
    encoder = WordEncoder(
        lambda words: [np.array(list(word), "<i4").tobytes() for word in words],
        max_bytes=300,
    )
    for _ in range(2):
        assert encoder(pa.array([["ab", "c"], [], ["d", "ab"]])).to_pylist() == [
            [97, 98, 99],
            [],
            [100, 97, 98],
        ]


def test_round_trip_is_lossless_and_matches_sentencepiece_decoding(spark):
    path = tokenizer_path(queries.PIECE_MODEL)
    vocabulary = unigram.Vocabulary.read(path)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        "Hello world",
        "\U00020b9f",
        "  two  spaces ",
        "a▁b <s> <0x41>",
        prose(0, 5000),
        *EDGE_CASE_TEXTS,
    ]
    encoded = evaluate_on_texts(spark, texts, unigram.encode("text", vocabulary))
    assert processor.id_to_piece(encoded[0]) == ["▁Hello", "▁world"] and all(
        map(processor.is_byte, encoded[1][1:])
    )
    decoded = evaluate_on_texts(
        spark, texts, unigram.decode(unigram.encode("text", vocabulary), vocabulary)
    )
    assert (
        decoded
        == [text or "" for text in texts]
        == [processor.decode(ids) for ids in encoded]
    )
    invalid_ids = lit([None, -1, 1, 10**6, vocabulary.byte_ids[0xFF]])
    assert evaluate_on_texts(spark, [""], unigram.decode(invalid_ids, vocabulary)) == [
        "\N{REPLACEMENT CHARACTER}"
    ]


def test_stored_documents_round_trip_losslessly(spark, data_root):
    round_trip_df = queries.sentencepiece_round_trip(spark, str(data_root / "sf0.001"))
    assert set(collect_sorted(round_trip_df, "round_trip", "n_tokens = size(ids)")) == {
        (True, True)
    }
