from __future__ import annotations

import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm.cutting_stock import pack_best_fit, plan_bins, solve_fractional
from feedloom.llm.packing import assemble_sequences, pack_documents
from feedloom.llm.queries import PACKING_TOKENIZER
from feedloom.llm.tables import tokenizer_path
from feedloom.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**9)))
def test_plan_places_each_item_once_within_bin_capacity(histogram):
    placed = Counter()
    for configuration, count in plan_bins(histogram, 30).items():
        assert (
            count > 0 and sum(length * copies for length, copies in configuration) <= 30
        )
        placed.update({length: copies * count for length, copies in configuration})
    assert placed == histogram


def test_linear_program_outperforms_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(pack_best_fit({}, histogram, 100).values()) == 11_000
    assert solve_fractional(histogram, 100).lower_bound == pytest.approx(9000)
    assert 9000 <= sum(plan_bins(histogram, 100).values()) <= 9045


@pytest.mark.parametrize("vocabulary", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_preserve_document_token_ids_without_gaps(spark, vocabulary):
    rng = random.Random(0)
    path = tokenizer_path(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> ΟΔΟΣ e \u0301",
        *(prose(n, rng.randint(1, 60)) for n in range(80)),
    ]
    texts += [
        prose(1, lang="de").title().replace("g ", "g, "),
        "Éß. ÿÀ,, a.b",
        *["a hot length"] * 1500,
    ]
    packed = materialize(
        pack_documents(make_documents(spark, texts), path, max_tokens=64)
    )
    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    assert max(map(len, sequences.values())) <= 64

    restored = [[] for _ in texts]
    for doc_id, piece, start, length, crc, _, sequence_id, offset in collect_sorted(
        packed
    ):
        ids = sequences[sequence_id][offset : offset + length]
        assert start == 64 * piece == len(restored[doc_id]) and crc == zlib.crc32(
            struct.pack(f"<{length}I", *ids)
        )
        restored[doc_id] += ids
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored == [[*encoding.ids, 0] for encoding in encodings]
    assert len(sequences) <= 1.02 * sum(map(len, restored)) / 64 + 1
