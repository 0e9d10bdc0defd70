"""Helpers for building string and array column expressions. All of them run in the JVM and require no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128
_UTF32_BOM = b"\x00\x00\xfe\xff"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so all operators get the same input."""
    return make_valid_utf8(coalesce(text, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it into downstream filters and projections."""
    return df.withColumn(name, explode(array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def prefix_scan(
    values: Column, zero: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function ``combine``.

    Appending to an array copies it, so the scan runs in blocks to avoid quadratic time on long arrays.
    """

    def scan_left(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, zero, lambda acc, item: combine(acc, item)),
        )
        return let(
            scan_left(totals, zero),
            lambda prefixes: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan_left(block, prefixes[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    ``pattern`` must not produce empty matches. Spark does not return match offsets, so they are computed from the
    cumulative lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m)),
            lit(0),
            lambda a, b: a + b,
        )
        spans = zip_with(
            matches,
            ends,
            lambda m, end: struct(
                (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``marker``. Spans may overlap and be unsorted."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 allows constant-time indexing. Prepend a BOM so the decoder does not strip a leading U+FEFF in the slice.
        return decode(
            concat(lit(_UTF32_BOM), substring(utf32, 4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def get_preceding_gap(span: Column, i: Column) -> Column:
            return when(
                (i == 0) | (span.start > max_ends[i]),
                slice_utf32(utf32, max_ends[i], span.start),
            )

        tail = slice_utf32(utf32, element_at(max_ends, -1), F.length(text))
        return array_join(
            array_append(transform(sorted_spans, get_preceding_gap), tail), marker
        )

    def replace(sorted_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(sorted_spans["end"], lit(0), greatest), 0)
        return let(
            max_ends,
            lambda ends: let(
                encode(text, "UTF-32"),
                lambda utf32: rebuild_text(sorted_spans, ends, utf32),
            ),
        )

    ranges = transform(
        spans, lambda span: struct(span.start.alias("start"), span.end.alias("end"))
    )
    return let(
        sort_array(ranges),
        lambda sorted_spans: when(
            size(sorted_spans) > 0, replace(sorted_spans)
        ).otherwise(text),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls. If ``n_chars`` exists, update it where the text changed."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = when(col(temp_col) != col("text"), F.length(temp_col)).otherwise(
            col("n_chars")
        )
        updates["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return (
        with_column_evaluated_once(docs, temp_col, when(col("text").isNotNull(), text))
        .withColumns(updates)
        .drop(temp_col)
    )
