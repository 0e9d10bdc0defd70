"""Document fingerprints that can be added and subtracted: a homomorphic hash of the multiset of paragraphs.

Each paragraph hashes to a wide vector, and a fingerprint is the sum of those vectors with every lane taken modulo
2**32 (Bellare and Micciancio, 1997). As a result, paragraph order does not matter, an edit only rehashes the changed
paragraphs, and the fingerprint of a collection is the sum of its document fingerprints.

A paragraph uses only 16 bits of each lane, leaving headroom for sums to grow without wrapping. The vectors of different
paragraphs are nearly orthogonal, so paragraph overlap can be estimated from two fingerprints alone.
Everything here is a column expression or an aggregation that runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    col,
    collect_list,
    conv,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from feedloom.llm.expressions import (
    let,
    sanitize_text,
    unique_column_name,
    with_column_evaluated_once,
)

LANES = 128

_MODULUS = 1 << 32
_PARAGRAPH_BITS = 16
_HEX_DIGITS = 8


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an array of ``LANES`` integers.

    Paragraphs are the non-empty segments between line feeds and are compared exactly; every occurrence of a duplicate
    counts. A text with no paragraphs, such as a null or empty one, yields all zeros.
    """
    return _sum_paragraph_vectors(_split_paragraphs(text))


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Return the fingerprint ``left`` with the paragraphs of ``right`` removed."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def apply_edit(
    old_fingerprint: Column, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint incrementally, given only the full text of the deleted and inserted paragraphs."""
    return add(subtract(old_fingerprint, fingerprint(deleted)), fingerprint(inserted))


def apply_revision(
    old_fingerprint: Column, old_text: Column | str, new_text: Column | str
) -> Column:
    """Update the fingerprint of ``old_text`` to that of ``new_text``. Null text is treated as empty.

    Paragraphs in the common prefix or suffix of the two texts are not rehashed.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        is_equal = zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b))
        first_diff = array_position(array_append(is_equal, False), False).cast("int")
        return let(
            first_diff,
            lambda start: transform(
                pair, lambda arr: reverse(F.slice(arr, start, size(arr)))
            ),
        )

    without_prefix = let(
        array(_split_paragraphs(old_text), _split_paragraphs(new_text)),
        strip_prefix_and_reverse,
    )
    deltas = transform(
        let(without_prefix, strip_prefix_and_reverse), _sum_paragraph_vectors
    )
    return let(
        deltas,
        lambda delta_pair: add(subtract(old_fingerprint, delta_pair[0]), delta_pair[1]),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two fingerprints as a Dice coefficient between 0 and 1.

    Equal fingerprints, including those of empty texts, score exactly 1. The standard error is at most ``LANES ** -0.5``.
    """

    def sum_over_lanes(pairs: Column, term_fn) -> Column:
        return aggregate(
            pairs, lit(0.0), lambda total, pair: total + term_fn(pair[0], pair[1])
        )

    def compute_dice(pairs: Column) -> Column:
        numerator = sum_over_lanes(pairs, lambda a, b: 2 * a * b)
        denominator = sum_over_lanes(pairs, lambda a, b: a * a + b * b)
        return greatest(lit(0.0), least(lit(1.0), try_divide(numerator, denominator)))

    lane_pairs = zip_with(
        left, right, lambda a, b: array(a.cast("double"), b.cast("double"))
    )
    return let(lane_pairs, lambda pairs: when(pairs.isNotNull(), compute_dice(pairs)))


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    hex_lanes = transform(
        lanes,
        lambda lane: F.right(F.hex(lane.cast("long") + 2 * _MODULUS), lit(_HEX_DIGITS)),
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    hex_lanes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(
        hex_lanes, lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("long"))
    )


def compare_versions(
    docs: DataFrame,
    versions: Mapping[str, str],
    unrelated: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fingerprint each row's ``text`` and estimate its similarity to other versions, such as later crawls.

    ``versions`` maps a name to the column holding that version's text, which is fingerprinted incrementally.
    ``unrelated`` names texts with too little overlap to benefit from that, such as controls; they are hashed in full.

    Adds or replaces the columns ``fingerprint`` and, for each name, ``<name>_fingerprint`` and ``near_<name>`` (see
    :func:`estimate_similarity`). Null text is treated as empty. Rows are processed independently without a shuffle, so
    duplicates are preserved and no id is required.
    """
    fingerprints = {
        name: apply_revision(col("fingerprint"), "text", text_col)
        for name, text_col in versions.items()
    }
    fingerprints |= {
        name: fingerprint(text_col) for name, text_col in (unrelated or {}).items()
    }
    df = with_column_evaluated_once(docs, "fingerprint", fingerprint("text"))
    for name, lanes in fingerprints.items():
        df = with_column_evaluated_once(df, f"{name}_fingerprint", lanes)
        df = df.withColumn(
            f"near_{name}",
            estimate_similarity(col("fingerprint"), col(f"{name}_fingerprint")),
        )
    return df


def aggregate_fingerprints(docs: DataFrame, *keys: str) -> DataFrame:
    """Compute one ``fingerprint`` of all ``text`` per group, to compare corpus copies regardless of document boundaries.

    Lanes are summed before the shuffle, so each task emits one vector per group. Empty input returns no rows.
    """
    lane_col, value_col, output_col = (
        unique_column_name(docs.select(*keys), name)
        for name in ("lane", "value", "fingerprint")
    )
    lanes = docs.select(
        *keys, posexplode(fingerprint("text")).alias(lane_col, value_col)
    )
    sums = lanes.groupBy(*keys, lane_col).agg(
        _wrap_to_int32(F.sum(col(value_col).cast("decimal(18)"))).alias(value_col)
    )
    vectors = sums.groupBy(*keys).agg(
        sort_array(collect_list(struct(lane_col, value_col)))[value_col].alias(
            output_col
        )
    )
    return vectors.filter(size(output_col) > 0)


def _split_paragraphs(text: Column | str) -> Column:
    return array_remove(split(sanitize_text(text), "\n"), "")


def _sum_paragraph_vectors(paragraphs: Column) -> Column:
    def compute_lanes(digests: Column) -> Column:
        def sum_lane(lane: Column) -> Column:
            def add_paragraph(total: Column, digest: Column) -> Column:
                return total + shiftright(xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

            return aggregate(
                digests, lit(0).cast("long"), add_paragraph, _wrap_to_int32
            )

        return transform(sequence(lit(1), lit(LANES)), sum_lane)

    return let(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        compute_lanes,
    )


def _wrap_to_int32(total: Column) -> Column:
    return (pmod(total + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")
