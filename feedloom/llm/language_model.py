"""Per-language text likelihoods: naive Bayes over hashed byte trigrams, trained on a labelled corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedloom.llm.expressions import sanitize_text
from feedloom.llm.workers import (
    apply_in_chunks,
    to_bytes_list,
    prepare_workers,
    split_batch,
)

MAX_LANGUAGES = 256

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.01
_TRIGRAM_BATCH_SIZE = 1 << 14
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BLANK_TRIGRAM = 0x202020


@dataclass(frozen=True)
class TextModel:
    """A fitted trigram model. ``log_chances[bucket, n]`` is the log probability of a bucket in ``languages[n]``."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array of the full text's log likelihood in each language, or null if the text has no letters."""

        def score_text(text_bytes: bytes) -> np.ndarray | None:
            buckets = _trigram_buckets(text_bytes)
            blocks = (
                buckets[i : i + _TRIGRAM_BATCH_SIZE]
                for i in range(0, len(buckets), _TRIGRAM_BATCH_SIZE)
            )
            return (
                sum(np.ones(len(block)) @ self.log_chances[block] for block in blocks)
                if len(buckets)
                else None
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(value) for value in to_bytes_list(pc.utf8_lower(texts))],
                pa.list_(pa.float64()),
            )

        return apply_in_chunks(score_batch, sanitize_text(text), "array<double>")


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model by counting ``text`` trigrams per ``lang``. Rows with a null language are skipped.

    Each task emits one count table, whose size is bounded by the number of languages. Raises ``ValueError`` for more
    than ``MAX_LANGUAGES`` languages. A corpus with no labelled rows yields a model with no languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the corpus names more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_BUCKETS, len(languages)), np.int64)
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            for language in chunk["lang"].unique():
                texts = to_bytes_list(
                    pc.utf8_lower(
                        chunk["text"].filter(pc.equal(chunk["lang"], language))
                    )
                )
                bucket_counts = np.bincount(
                    _trigram_buckets(b"  ".join(texts)), minlength=_BUCKETS
                )
                counts[:, languages.index(language.as_py())] += bucket_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    prepare_workers(docs.sparkSession)
    totals = (
        labelled.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((_BUCKETS, len(languages)))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probs = (1 - _SMOOTHING_WEIGHT) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING_WEIGHT / _BUCKETS
    return TextModel(tuple(languages), np.log(probs))


def _trigram_buckets(text: bytes) -> np.ndarray:
    codes = np.frombuffer(
        b" " + text.translate(_NON_LETTERS_TO_SPACES) + b" ", np.uint8
    ).astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return trigrams[trigrams != _BLANK_TRIGRAM] * _GOLDEN_RATIO >> (32 - _BUCKET_BITS)
