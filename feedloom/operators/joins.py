"""Many-to-one lookup and as-of joins used for all enrichment. Both handle key skew and never duplicate fact rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from feedloom.operators.running import running_last, with_running_aggregates
from feedloom.storage.scratch import materialize

# Up to this many keys or narrow rows are cheap to broadcast, even in every micro-batch.
SMALL_TABLE_ROWS = 50_000
_MAX_BROADCAST_KEYS = 2_000_000
_MIN_TABLE_ROWS_PER_FACT = 4


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a computed dimension with one row per key, then join facts to it with :func:`lookup_join_stored`."""
    return lookup_join_stored(fact_df, materialize(dim_df), join_keys, how)


def lookup_join_stored(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a materialized dimension with one row per key. Join key types must match on both sides.

    Spark knows the dimension's actual size and broadcasts it only if it is small. Otherwise, adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if no upstream or downstream aggregation relies on the
    join's partitioning. Materializing the dimension prevents the upstream case, and the temporary hash join key
    prevents the downstream case.
    """
    key_hash = {"_key_hash": xxhash64(*join_keys)}
    return (
        fact_df.withColumns(key_hash)
        .join(dim_df.withColumns(key_hash), [*key_hash, *join_keys], how)
        .drop(*key_hash)
    )


def prefilter_by_keys(
    table_df: DataFrame, fact_df: DataFrame, join_key: str, fact_count: int
) -> DataFrame:
    """Prefilter a materialized table to the keys in ``fact_df`` to reduce join shuffle. Unmatched rows may remain.

    Keys are broadcast as 8-byte hashes and applied during the scan. They are collected again each time the result is
    used, so unless there are few facts, this only pays off if the table is several times larger. If it is not, or there
    are too many facts to broadcast, the table is returned unfiltered. Join key types must match on both sides.
    """
    key_hashes_df = fact_df.select(xxhash64(join_key).alias("_wanted"))
    if fact_count > SMALL_TABLE_ROWS:
        if (
            fact_count > _MAX_BROADCAST_KEYS
            or table_df.count() < _MIN_TABLE_ROWS_PER_FACT * fact_count
        ):
            return table_df
        key_hashes_df = key_hashes_df.distinct()
    return table_df.join(
        broadcast(key_hashes_df), xxhash64(join_key) == col("_wanted"), "left_semi"
    )


def asof_join(
    fact_df: DataFrame,
    changelogs: Mapping[str, DataFrame],
    join_key: str,
    fact_time_col: str,
    version_order_cols: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Join each fact to the version of its key that was current at ``fact_time_col`` in each named changelog.

    ``version_order_cols`` lists the changelogs' time column followed by any tie-breakers. A version is effective from
    its own timestamp, inclusive. Each changelog adds a struct column under its name, which is null if no version is
    effective yet or the fact's key or timestamp is null.

    Facts and versions are unioned into one timeline per key and the latest version is forward-filled, so the cost is
    one sort of both inputs regardless of versions per key. Pass their approximate total ``size`` to skip a row count.
    """
    version_time_col, *tie_breakers = version_order_cols
    tie_aliases = [f"_tie_{i}" for i in range(len(tie_breakers))]
    timeline_df = fact_df.selectExpr(
        "*", f"{fact_time_col} AS _time", "true AS _is_fact"
    )
    for name, changelog_df in changelogs.items():
        attributes = ", ".join(
            column for column in changelog_df.columns if column != join_key
        )
        versions_df = changelog_df.filter(
            f"{join_key} IS NOT NULL AND {version_time_col} IS NOT NULL"
        ).selectExpr(
            join_key,
            f"{version_time_col} AS _time",
            "false AS _is_fact",
            *(
                f"{column} AS {alias}"
                for column, alias in zip(tie_breakers, tie_aliases)
            ),
            f"struct({attributes}) AS {name}",
        )
        timeline_df = timeline_df.unionByName(versions_df, allowMissingColumns=True)
    order_cols = ["_time", "_is_fact", *tie_aliases]
    filled_df = with_running_aggregates(
        timeline_df,
        [join_key],
        order_cols,
        {name: running_last(name) for name in changelogs},
        size,
    )
    return filled_df.filter("_is_fact").drop(*order_cols)
