"""A blocked Bloom filter stored as a table, so both building and probing it are fully distributed.

Each key hashes to one 4 KiB block that holds all of its bits (Putze, Sanders and Singler, 2007). Each block is one
row. The filter is built with a grouped aggregation and probed with a regular join.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    expr,
    forall,
    lit,
    shiftright,
    substring,
)

# The size of the bitmaps that Spark's ``bitmap_construct_agg`` builds.
_BLOCK_BITS = 32_768
# 20 bits per key gives a false positive rate of about 1 in 10,000.
_BITS_PER_KEY = 20
_NUM_HASHES = 10


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null ``key`` values, as rows of ``block_no``, ``block_count`` and ``bits``."""
    keys_df = df.select(key).filter(col(key).isNotNull()).distinct()
    block_count = max(1, ceil(keys_df.count() * _BITS_PER_KEY / _BLOCK_BITS))
    # Repartitioning the keys first is cheaper than shuffling a partial bitmap of every block from every task.
    partitioned_df = keys_df.withColumn(
        "block_no", _block_no(key, block_count)
    ).repartition("block_no")
    return (
        partitioned_df.select(
            "block_no", explode(_bit_positions(key)).alias("position")
        )
        .groupBy("block_no")
        .agg(
            lit(block_count).alias("block_count"),
            bitmap_construct_agg("position").alias("bits"),
        )
    )


def filter_definitely_absent(df: DataFrame, key: str, bloom_df: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is definitely not in the Bloom filter. Expects one input row per key."""
    first_block = bloom_df.select("block_count").first()
    if first_block is None:
        return df
    probe_df = df.withColumn("block_no", _block_no(key, first_block.block_count)).join(
        bloom_df, "block_no", "left"
    )

    def is_bit_set(position: Column) -> Column:
        byte = conv(
            F.hex(substring("bits", shiftright(position, 3) + 1, 1)), 16, 10
        ).cast("int")
        return bit_get(byte, position % 8) == 1

    return probe_df.filter(
        col("bits").isNull() | ~forall(_bit_positions(key), is_bit_set)
    ).select(*df.columns)


def _block_no(key: str, block_count: int) -> Column:
    return expr(f"pmod(xxhash64({key}), {block_count})")


def _bit_positions(key: str) -> Column:
    positions = (
        f"CAST(pmod(xxhash64({seed}, {key}), {_BLOCK_BITS}) AS int)"
        for seed in range(_NUM_HASHES)
    )
    return expr(f"array({', '.join(positions)})")
