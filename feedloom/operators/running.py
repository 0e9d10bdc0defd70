"""Per-key running aggregates that stay parallel under heavy key skew.

A window sends all rows of a key to one task. This module samples the input to find hot keys and splits each into
similarly sized chunks (``_piece``) along the window's sort order. The window runs per chunk, and each chunk starts
with a carry-in row holding the aggregate of all preceding chunks. Sampling affects only the partitioning, never the
result. Other keys form a single chunk and are shuffled once, as in a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedloom.session import shuffle_partitions

MIN_CHUNK_ROWS_SETTING = "spark.feedloom.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 50_000
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 32
_MAX_SALT = 2**31 - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, as a window function and as a grouped aggregate of an unordered chunk."""

    value: Column | str
    in_window: Callable[[str], Column]
    of_piece: Callable[[str, Column], Column]


def running_last(value: Column | str) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda name: last(name, ignorenulls=True),
        lambda name, sort_key: max_by(name, when(col(name).isNotNull(), sort_key)),
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda name, _: F.max(name))


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda name, _: F.sum(name))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    size: int | None = None,
    min_piece_rows: int | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key, sorted by ``order_cols``.

    The first row of each key gets nulls. Whether tied rows are included is unspecified. ``df`` is sampled, and also
    counted unless its approximate ``size`` is given, so pass a table or cached DataFrame rather than an expensive plan.
    ``min_piece_rows`` is the minimum chunk size and defaults to the session setting.
    """
    if min_piece_rows is None:
        min_piece_rows = int(
            df.sparkSession.conf.get(
                MIN_CHUNK_ROWS_SETTING, str(_DEFAULT_MIN_CHUNK_ROWS)
            )
        )
    split_points = _find_hot_key_split_points(
        df, keys, order_cols, df.count() if size is None else size, min_piece_rows
    )
    df = df.withColumns({name: _as_column(agg.value) for name, agg in aggs.items()})
    if split_points is None:
        return _aggregate_preceding_rows(df, keys, order_cols, aggs)

    # Only non-null values affect later chunks, so an as-of join can compute carry-in rows without scanning its facts.
    non_null_df = df.filter(" OR ".join(f"{name} IS NOT NULL" for name in aggs))
    carry_in_df = _aggregate_preceding_chunks(
        split_points.assign(
            _add_split_columns(non_null_df, keys, order_cols, lit(_MAX_SALT))
        ),
        keys,
        order_cols,
        aggs,
    )
    chunked_df = split_points.assign(
        _add_split_columns(df, keys, order_cols, spark_partition_id())
    ).drop("_last_piece")
    combined_df = chunked_df.withColumn("_is_input", lit(True)).unionByName(
        carry_in_df, allowMissingColumns=True
    )
    aggregated_df = _aggregate_preceding_rows(
        combined_df, [*keys, "_piece"], ["_is_input", *order_cols], aggs
    )
    return aggregated_df.filter("_is_input").drop("_piece", "_is_input")


def _aggregate_preceding_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one carry-in row per chunk of a hot key, holding the aggregates of all preceding chunks."""
    # A filter on _piece would be pushed down through the binary search, doubling the expression size at each step.
    chunk_aggs_df = (
        df.filter("_last_piece IS NOT NULL")
        .groupBy(*keys, "_piece", "_last_piece")
        .agg(
            *(
                agg.of_piece(name, struct(*order_cols)).alias(name)
                for name, agg in aggs.items()
            )
        )
    )
    chunk_window = Window.partitionBy(*keys).orderBy("_piece")
    cumulative_df = chunk_aggs_df.withColumns(
        {
            **{
                name: agg.in_window(name).over(chunk_window)
                for name, agg in aggs.items()
            },
            "_holds_until": coalesce(lead("_piece").over(chunk_window), "_last_piece"),
        }
    )
    following_chunks = expr("explode(sequence(_piece + 1, _holds_until)) AS _piece")
    return cumulative_df.filter("_piece < _holds_until").select(
        *keys, *aggs, following_chunks
    )


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg.in_window(name).over(preceding_window) for name, agg in aggs.items()}
    )


def _add_split_columns(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], salt: Column
) -> DataFrame:
    """Add the ``_key_hash`` and salted ``_position`` columns used to compare rows with split points.

    The salt allows identical rows to be split across chunks. Input rows use their partition id, which, unlike a
    random number, does not depend on row order and is therefore stable across task retries.
    """
    return df.withColumns(
        {
            "_key_hash": xxhash64(*keys),
            "_position": struct(*order_cols, salt.alias("_salt")),
        }
    )


@dataclass(frozen=True)
class _SplitPoints:
    """The sorted split points (``_cuts``) for each hot ``_key_hash``, and the length of the longest such array.

    There are only a few split points per shuffle partition regardless of input size, so they can be broadcast.
    """

    table: DataFrame
    longest: int

    def assign(self, positioned_df: DataFrame) -> DataFrame:
        """Add ``_piece``, the number of split points before each row, by binary search. It is null for unsplit keys."""
        df = positioned_df.join(broadcast(self.table), "_key_hash", "left")
        df = df.selectExpr(
            "*",
            "if(_cuts IS NULL, NULL, 0) AS _piece",
            "array_size(_cuts) AS _last_piece",
        )
        for step in (1 << bit for bit in reversed(range(self.longest.bit_length()))):
            increment_sql = (
                f"if(get(_cuts, _piece + {step - 1}) < _position, {step}, 0)"
            )
            df = df.withColumn("_piece", expr(f"_piece + {increment_sql}"))
        return df.drop("_key_hash", "_position", "_cuts")


def _find_hot_key_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_count: int,
    min_piece_rows: int,
) -> _SplitPoints | None:
    """Pick split points at regular intervals in each key's sampled rows. Return None if no key needs splitting."""
    spark = df.sparkSession
    chunk_size = max(
        min_piece_rows, row_count // (shuffle_partitions(spark) * _CHUNKS_PER_PARTITION)
    )
    if row_count <= chunk_size * _CHUNKS_PER_PARTITION:
        return None
    sample_df = df.sample(min(1.0, _SAMPLES_PER_CHUNK / chunk_size), seed=0)
    # Add a second split point after all rows tied with the first, so the salt cannot affect later rows' aggregates.
    split_point_pair = array(
        "_position", col("_position").withField("_salt", lit(_MAX_SALT))
    )
    split_points = (
        _add_split_columns(sample_df, keys, order_cols, spark_partition_id())
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy("_key_hash").orderBy("_position")),
        )
        .filter(col("_rank") % min(_SAMPLES_PER_CHUNK, chunk_size) == 0)
        .groupBy("_key_hash")
        .agg(sort_array(flatten(collect_list(split_point_pair))).alias("_cuts"))
        .toArrow()
    )
    return (
        _SplitPoints(
            spark.createDataFrame(split_points), max(map(len, split_points["_cuts"]))
        )
        if split_points.num_rows
        else None
    )
