from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from feedloom.llm.anchors import find_hamming_pairs
from feedloom.llm.simhash import find_near_duplicate_groups
from feedloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, limit):
    rng, values = random.Random(limit), [0, 1, -1, -(2**63)]
    for _ in range(400):
        base_value = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        values.append(
            to_signed_int64(
                base_value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
        )
    values = sorted(set(values))
    pairs_df = find_hamming_pairs(
        create_local_df(spark, "v bigint", [(value,) for value in values]), limit
    )
    assert collect_sorted(pairs_df) == [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= limit
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB", *map(prose, range(20)), *[prose(5)] * 40]
    texts += [prose(99, num_words) for num_words in range(300, 380)]
    fingerprints = [reference_fingerprint(text or "") for text in texts]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[group]) > 2
        for n, group in enumerate(groups)
    )
    assert collect_sorted(
        find_near_duplicate_groups(make_documents(spark, texts))
    ) == list(zip(range(len(texts)), fingerprints, groups))
