"""Find all pairs of 64-bit values within a small Hamming distance, using anchor points (Afrati et al., ICDE 2012).

The anchors are the codewords of a covering code: the Hamming code on bits 1 to 63, with bit 0 free. Its covering radius
is 1, so each value has a *home* anchor at most one bit away. Two values within ``d`` bits are both within ``1 + d``
bits of either one's home. Replicating each value to all anchors in that radius gives every such pair a common join key.

An anchor is the home of exactly 64 possible values and, for ``d = 2``, has 43,745 within that radius. This bounds key
skew however the values cluster, and the cost is linear: about 340 narrow rows per distinct value.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
)

from feedloom.operators.frames import create_local_df
from feedloom.session import shuffle_partitions

COVERING_RADIUS = 1
MAX_DISTANCE = 3

_BITS = 64
_CHECKS = 6


def compute_syndrome(value: Column) -> Column:
    """Return the XOR of the positions of all set bits: 0 for an anchor, otherwise the bit to flip to reach one."""
    masks = (
        _to_signed_long(sum(1 << bit for bit in range(_BITS) if bit >> check & 1))
        for check in range(_CHECKS)
    )
    return reduce(
        add,
        (
            bit_count(value.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in enumerate(masks)
        ),
    )


def nearest_anchor(value: Column) -> Column:
    flip_mask = call_function("shiftleft", lit(1).cast("long"), compute_syndrome(value))
    return value.bitwiseXOR(flip_mask.bitwiseAND(~1))


def find_hamming_pairs(values: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of distinct values at most ``max_distance`` bits apart exactly once, with ``src`` < ``dst``.

    ``values`` must have a single column of distinct longs and is scanned twice. A pair could match on either value's
    home anchor; it is compared only on the greater one, which halves the shuffled rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    spark, value = values.sparkSession, col("value")
    values = values.toDF("value")
    build_df = values.select(
        nearest_anchor(value).alias("anchor"), value.alias("resident")
    )

    flip_masks = create_local_df(
        spark,
        "syndrome int, flips array<bigint>",
        _flip_masks_by_syndrome(COVERING_RADIUS + max_distance),
    )
    probe_df = (
        values.repartition(shuffle_partitions(spark), "value")
        .select(
            "value",
            nearest_anchor(value).alias("home"),
            compute_syndrome(value).alias("syndrome"),
        )
        .join(broadcast(flip_masks), "syndrome")
        .select("value", "home", explode("flips").alias("flip"))
        .withColumn("anchor", value.bitwiseXOR(col("flip")))
        .filter(col("anchor") >= col("home"))
        .select("anchor", "flip")
    )

    probe_value = col("anchor").bitwiseXOR(col("flip"))
    build_value = col("resident")
    is_within_distance = bit_count(probe_value.bitwiseXOR(build_value)) <= max_distance
    is_canonical_pair = (nearest_anchor(probe_value) != col("anchor")) | (
        probe_value < build_value
    )
    # Use a shuffle hash join to avoid sorting the much larger probe side.
    pairs = probe_df.join(build_df.hint("shuffle_hash"), "anchor").filter(
        is_within_distance & is_canonical_pair
    )
    return pairs.select(
        least(probe_value, build_value).alias("src"),
        greatest(probe_value, build_value).alias("dst"),
    )


def _flip_masks_by_syndrome(radius: int) -> list[tuple[int, list[int]]]:
    """For each syndrome, list all masks of up to ``radius`` bits that turn a value with that syndrome into an anchor."""
    masks: list[list[int]] = [[] for _ in range(_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_BITS), weight):
            masks[reduce(xor, bits, 0)].append(
                _to_signed_long(sum(1 << bit for bit in bits))
            )
    return list(enumerate(masks))


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)
