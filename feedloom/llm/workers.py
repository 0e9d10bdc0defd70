"""Shared helpers for operators that run Python on executors: code distribution and memory limits."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feedloom.storage.scratch import new_scratch_folder

_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARE_LOCK = Lock()
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on current and future executors without installing it there.

    Also lowers the Arrow batch size limit unless the session already sets one. Spark's default suits short rows; a
    default-sized batch of documents is buffered several times off-heap, where no memory limit applies.
    """
    with _PREPARE_LOCK:
        if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, str(3 * _SLICE_BYTES // 2))
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = new_scratch_folder(spark, "code") / f"{package_dir.name}.zip"
    target.create_file(zip_buffer.getvalue())
    sc.addPyFile(target.path)
    _shipped_app_ids.add(sc.applicationId)


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply an Arrow function to a column in slices of at most 1 MiB. Larger values are processed individually."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in split_batch(batch)])

    prepare_workers(SparkSession.active())
    return arrow_udf(apply, result_type)(values)


def split_batch(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``_SLICE_BYTES`` or has a single row."""
    if len(values) > 1 and values.nbytes > _SLICE_BYTES:
        yield from split_batch(values.slice(0, len(values) // 2))
        yield from split_batch(values.slice(len(values) // 2))
    else:
        yield values


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return as_list(texts.cast(pa.large_binary()))


class WordEncoder:
    """Encode lists of words as lists of token ids, calling ``encode`` only for cache misses.

    ``encode`` returns each word's ids as little-endian 32-bit integers. A few words dominate any corpus, so a worker
    reuses one encoder across tasks. When the cache exceeds ``max_bytes``, the newest entries are evicted until it fits
    in half that size.
    """

    _BYTES_PER_ENTRY = 130

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], max_bytes: int = 48 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, words: pa.ListArray) -> pa.ListArray:
        dict_array = words.flatten().cast(pa.large_binary()).dictionary_encode()
        unique_words = as_list(dict_array.dictionary)
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            (
                self._encode([unique_words[i] for i in cache_misses])
                if cache_misses
                else ()
            ),
        ):
            encoded[i] = self._known[unique_words[i]] = ids
            self._bytes += len(unique_words[i]) + len(ids) + self._BYTES_PER_ENTRY
        if self._bytes > self._max_bytes:
            self._forget()

        ids_by_word = _build_list_array(
            np.fromiter(map(len, encoded), np.int64) // 4,
            np.frombuffer(b"".join(encoded), "<i4"),
        )
        ordered_ids = ids_by_word.take(dict_array.indices)
        row_offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.to_numpy()[row_offsets], ordered_ids.values
        )

    def _forget(self) -> None:
        while self._bytes > self._max_bytes // 2:
            word, ids = self._known.popitem()
            self._bytes -= len(word) + len(ids) + self._BYTES_PER_ENTRY


def split_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Split flat token ids at ``ends`` into the packed per-word format expected by :class:`WordEncoder`."""
    packed = ids.astype("<i4").tobytes()
    offsets = [0, *(4 * ends).tolist()]
    return [packed[start:end] for start, end in zip(offsets, offsets[1:])]


def _build_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], lengths.cumsum()]).astype(np.int32), values
    )
