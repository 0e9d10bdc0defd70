"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from feedloom.llm.anchors import find_hamming_pairs
from feedloom.llm.expressions import sanitize_text, unique_column_name
from feedloom.llm.workers import apply_in_chunks, to_bytes_list
from feedloom.operators.components import connected_components
from feedloom.operators.joins import lookup_join, lookup_join_stored
from feedloom.storage.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words is hashed with
    XXH64; a shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes. Returns 0
    if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text_bytes, shingle_words)
                for text_bytes in to_bytes_list(texts)
            ],
            pa.int64(),
        )

    return apply_in_chunks(compute_fingerprints, sanitize_text(text), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are. Texts without words form one group.

    Fingerprints are deduplicated before pairs are generated, and no text is shuffled.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints.select("fingerprint"), max_distance)
    )

    members = lookup_join_stored(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    If several rows share that id, one is kept per distinct text. Rows with a null id are never dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("doc_id").isNotNull()
    )
    key_col = unique_column_name(docs, "other_id")
    id_summary = groups.groupBy(col("doc_id").alias(key_col)).agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("n_rows"),
    )
    duplicate_ids = materialize(id_summary.filter("NOT stays OR n_rows > 1"))
    join_condition = col("doc_id") == col(key_col)
    unique_docs = docs.join(duplicate_ids.select(key_col), join_condition, "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("stays").select(key_col)
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_canonical_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )
