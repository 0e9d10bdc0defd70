"""Deduplicate a changelog to one row per key.

These functions use aggregations rather than ranking windows, so partial aggregation runs before the shuffle and a
hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort first), plus the aggregates in ``extra_aggs``."""
    return _deduplicate_by_key(rows, keys, order, max_by, extra_aggs)


def earliest_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the earliest row per key by ``order`` (nulls sort first), plus the aggregates in ``extra_aggs``."""
    return _deduplicate_by_key(rows, keys, order, min_by, extra_aggs)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *extra_aggs)]
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    deduped_df = rows.groupBy(*keys).agg(
        select_row(struct(*value_cols), struct(*order)).alias("_row"), *aggregates
    )
    return deduped_df.select(*keys, "_row.*", *extra_aggs)
