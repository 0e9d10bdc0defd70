"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Spark tokenizes and splits the documents, then counts the pieces of each length. The planner
(:mod:`feedloom.llm.cutting_stock`) needs only that histogram. Its plan is converted to a small slot table, and each
piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
)

from feedloom.llm.cutting_stock import Configuration, plan_bins
from feedloom.llm.expressions import sanitize_text
from feedloom.llm.tokens import load_encoder
from feedloom.llm.workers import apply_in_chunks
from feedloom.operators.frames import create_local_df
from feedloom.operators.running import running_sum, with_running_aggregates
from feedloom.storage.scratch import materialize

_PIECES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
            ("ids", pa.list_(pa.int32())),
        ]
    )
)
_PIECES_DDL = "array<struct<length: bigint, ids_crc32: bigint, ids: array<int>>>"
_MIN_PIECES_PER_RANK_GROUP = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Split the ``text`` of each ``doc_id`` into pieces and assign each to a sequence of at most ``max_tokens``.

    Returns the columns of :func:`tokenize_and_split`, a zero-based ``sequence_id`` and the piece's ``offset`` within it.
    Sequences have no gaps. Rows with a duplicate or null id are packed normally. Empty input returns no rows.
    """
    pieces = tokenize_and_split(docs, tokenizer_file, max_tokens, eos_id, with_ids)
    pieces = materialize(pieces.withColumn("row_no", monotonically_increasing_id()))
    histogram = dict(sorted(pieces.groupBy("length").count().collect()))
    slots = _build_slot_table(docs.sparkSession, plan_bins(histogram, max_tokens))

    ranked = with_running_aggregates(
        pieces,
        ["length"],
        ["doc_id", "piece", "row_no"],
        {"rank": running_sum(lit(1))},
        size=sum(histogram.values()),
        min_piece_rows=_MIN_PIECES_PER_RANK_GROUP,
    )
    slot_index = coalesce("rank", lit(0)) - col("first_rank")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (slot_index >= 0) & (slot_index < col("places"))
    )
    return assigned.select(
        *pieces.drop("row_no").columns,
        (col("first_sequence") + call_function("div", slot_index, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split the ids into pieces of ``max_tokens`` plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, if ``with_ids``, ``ids``. Null or empty text yields one piece of just ``eos_id``.
    ``tokenizer_file`` is read on the driver.
    """
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def build_piece(ids: np.ndarray) -> tuple:
        return len(ids), zlib.crc32(ids), ids if with_ids else None

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = load_encoder(tokenizer_config)(texts)
        end_offsets = np.cumsum(encoded.value_lengths().to_numpy())
        ids_with_eos = np.insert(
            encoded.flatten().to_numpy(), end_offsets, eos_id
        ).astype("<i4", copy=False)
        documents = np.split(
            ids_with_eos, end_offsets + np.arange(1, len(end_offsets) + 1)
        )[:-1]
        pieces = [
            [
                build_piece(ids[i : i + max_tokens])
                for i in range(0, len(ids), max_tokens)
            ]
            for ids in documents
        ]
        return pa.array(pieces, _PIECES_ARROW_TYPE)

    exploded = posexplode_outer(
        apply_in_chunks(tokenize_batch, sanitize_text("text"), _PIECES_DDL)
    ).alias("piece", "content")
    start = (col("piece").cast("long") * max_tokens).alias("start")
    pieces = docs.select("doc_id", exploded).select(
        "doc_id", "piece", start, "content.*"
    )
    return pieces if with_ids else pieces.drop("ids")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    content = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "content"
    )
    sequences = packed.groupBy("sequence_id").agg(content)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(content.ids) AS ids",
        "content.doc_id AS doc_ids",
        "content.offset AS offsets",
    )


def _build_slot_table(
    spark: SparkSession, bins: Mapping[Configuration, int]
) -> DataFrame:
    """Build a table mapping rank ranges to sequences and offsets, with one row per configuration and piece length.

    The planner considers a fixed number of configurations per length, so this table does not grow with the corpus.
    """
    rows, first_sequence = [], 0
    next_rank: Counter[int] = Counter()
    for configuration, count in bins.items():
        first_offset = 0
        for length, copies in configuration:
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * copies,
                    copies,
                    first_sequence,
                    first_offset,
                )
            )
            next_rank[length] += count * copies
            first_offset += length * copies
        first_sequence += count
    columns = (
        "length",
        "first_rank",
        "places",
        "copies",
        "first_sequence",
        "first_offset",
    )
    return create_local_df(spark, ", ".join(f"{name} bigint" for name in columns), rows)
