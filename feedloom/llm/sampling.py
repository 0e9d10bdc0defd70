"""Deterministic, size-bounded sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 53


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: Column | str, total: int | None = None
) -> DataFrame:
    """Sample about ``max_rows`` rows by the hash of ``keys``, or return all rows if there are at most that many.

    Rows with equal keys are included or excluded together; deduplicate afterwards if duplicates must not push the
    sample over the limit. Pass the row count as ``total`` to avoid a ``count()`` action.
    """
    total = df.count() if total is None else total
    if total <= max_rows:
        return df
    return df.filter(
        pmod(xxhash64(lit("sample"), *keys), lit(_HASH_BUCKETS))
        < _HASH_BUCKETS * max_rows // total
    )
