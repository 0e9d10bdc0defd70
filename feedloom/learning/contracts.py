"""Infer a draft contract from a feed's raw messages, to onboard a product that has none."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    length,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from feedloom.functions.instants import parse_timestamp_lenient
from feedloom.functions.values import ascii_upper, is_email, is_finite
from feedloom.operators.decode import explode_members
from feedloom.operators.joins import lookup_join, lookup_join_stored
from feedloom.operators.latest import latest_by
from feedloom.operators.quantiles import exact_quantiles
from feedloom.storage.scratch import materialize

# Rare values are treated as invalid only if they are this many times less frequent than the rarest allowed value.
_MIN_FREQUENCY_DROP_RATIO = 3
# Propose upper-casing when it brings at least this share of a field's values into its enum.
_MIN_MISCASED_SHARE = 0.01


def propose_contract(
    messages: DataFrame, tolerance: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return one row per top-level key with its inferred type and constraints.

    Real traffic contains bad messages, so up to a ``tolerance`` fraction of values may violate each constraint. Rows
    with ``is_required`` are numbered in the producers' typical key order and have the columns of the contract field
    table, so they can be registered as is. Booleans, objects and arrays are reported under their JSON type and are
    never required. For the owner's review, the output also includes ``presence``, the ``usual_min`` and ``usual_max``
    of numeric fields, the number of messages the ``allowed`` list would reject (``unlisted_count``) and the most
    frequent rejected value (``commonest_unlisted``).
    """
    min_share = float(1 - tolerance)
    value_counts = _count_value_frequencies(messages)
    message_count = value_counts.agg(F.sum("messages")).first()[0] or 1
    value_counts = value_counts.filter("field_name IS NOT NULL")
    fields = materialize(_infer_field_types(value_counts, min_share))
    well_typed = lookup_join_stored(value_counts, fields, ["field_name"]).filter(
        "json_type = field_type"
    )
    strings = well_typed.filter("json_type = 'string'")
    numbers = well_typed.filter(is_finite(col("number")))
    lengths = materialize(_infer_lengths(strings, min_share))
    valid_strings = lookup_join_stored(strings, lengths, ["field_name"], "left").filter(
        "coalesce(length(text) = exact_length, true)"
    )
    quantiles = {"usual_min": tolerance / 2, "usual_max": 1 - tolerance / 2}
    is_supported_type = col("field_type").isin("string", "number", "timestamp", "email")
    is_required = is_supported_type & (col("typed_count") / message_count >= min_share)
    # Required keys share a window partition, roughly bounded by the keys in one message. Every other key gets its own.
    field_order_window = Window.partitionBy(
        when(~is_required, col("field_name"))
    ).orderBy("mean_position", "field_name")
    return (
        fields.join(lengths, "field_name", "left")
        .join(_infer_enums(valid_strings, min_share), "field_name", "left")
        .join(
            exact_quantiles(numbers, ["field_name"], "number", quantiles),
            "field_name",
            "left",
        )
        .select(
            when(is_required, row_number().over(field_order_window))
            .cast("long")
            .alias("field_no"),
            "field_name",
            "field_type",
            is_required.alias("is_required"),
            (col("present_count") / message_count).alias("presence"),
            "greater_than",
            "exact_length",
            "allowed",
            coalesce("upper_case", lit(False)).alias("upper_case"),
            *quantiles,
            "unlisted_count",
            "commonest_unlisted",
        )
    )


def _count_value_frequencies(messages: DataFrame) -> DataFrame:
    """Count scalar values per key, in the only scan of the payloads. ``messages`` counts each message's first key."""
    text = expr(
        "if(json_type IN ('string', 'number'), CAST(value AS string), NULL) AS text"
    )
    counts = (
        explode_members(messages.selectExpr("payload", "payload AS written"))
        .groupBy("field_name", "json_type", text)
        .agg(
            count("*").alias("frequency"),
            expr("""sum(instr(written, concat('"', field_name, '"'))) AS positions"""),
            expr("count_if(coalesce(member_no, 0) = 0) AS messages"),
        )
    )
    return materialize(
        counts.selectExpr(
            "*", "if(json_type = 'number', CAST(text AS double), NULL) AS number"
        )
    )


def _infer_field_types(value_counts: DataFrame, min_share: float) -> DataFrame:
    def meets_min_share(condition: Column) -> Column:
        return F.sum(when(condition, col("frequency"))) >= min_share * F.sum(
            "frequency"
        )

    field_type = (
        when(
            meets_min_share(parse_timestamp_lenient(col("text")).isNotNull()),
            "timestamp",
        )
        .when(meets_min_share(is_email(col("text"))), "email")
        .otherwise(col("json_type"))
    )
    per_json_type = value_counts.groupBy("field_name", "json_type").agg(
        F.sum("frequency").alias("typed_count"),
        F.sum("positions").alias("positions"),
        field_type.alias("field_type"),
        when(meets_min_share(col("number") > 0), 0.0).alias("greater_than"),
    )
    per_field = per_json_type.groupBy("field_name").agg(
        F.sum("typed_count").alias("present_count"),
        expr("sum(positions) / sum(typed_count) AS mean_position"),
        F.max(struct("typed_count", "field_type", "greater_than")).alias("commonest"),
    )
    return per_field.select(
        "field_name", "present_count", "mean_position", "commonest.*"
    )


def _infer_lengths(strings: DataFrame, min_share: float) -> DataFrame:
    by_length = strings.groupBy(
        "field_name", length("text").cast("long").alias("exact_length")
    )
    shares = by_length.agg(expr("sum(frequency) / max(typed_count) AS share"))
    return shares.filter(col("share") >= min_share).drop("share")


def _infer_enums(strings: DataFrame, min_share: float) -> DataFrame:
    normalized_counts = strings.groupBy(
        "field_name", "typed_count", ascii_upper(col("text")).alias("upper")
    ).agg(
        F.sum("frequency").alias("any_case"),
        F.max(struct("frequency", "text")).alias("usual"),
    )
    normalized_counts = materialize(normalized_counts)
    is_allowed = "usual.frequency >= rarest_allowed"
    candidates = lookup_join(
        normalized_counts,
        _find_enum_frequency_cutoffs(normalized_counts, min_share),
        ["field_name"],
    ).groupBy("field_name")
    enum_stats = candidates.agg(
        F.max("typed_count").alias("total"),
        expr(
            f"sort_array(collect_list(usual.text) FILTER (WHERE {is_allowed})) AS allowed"
        ),
        expr(f"sum(usual.frequency) FILTER (WHERE {is_allowed}) AS as_written"),
        expr(f"sum(any_case) FILTER (WHERE {is_allowed}) AS in_any_case"),
        expr(f"bool_and(usual.text = upper) FILTER (WHERE {is_allowed}) AS all_upper"),
        expr(f"max(usual) FILTER (WHERE NOT {is_allowed}) AS unlisted"),
    )
    return (
        enum_stats.selectExpr(
            "*",
            f"all_upper AND in_any_case - as_written >= {_MIN_MISCASED_SHARE} * total AS upper_case",
        )
        .selectExpr(
            "*", "total - if(upper_case, in_any_case, as_written) AS unlisted_count"
        )
        .filter(f"total - unlisted_count >= {min_share} * total")
        .selectExpr(
            "field_name",
            "allowed",
            "upper_case",
            "unlisted_count",
            "unlisted.text AS commonest_unlisted",
        )
    )


def _find_enum_frequency_cutoffs(
    normalized_counts: DataFrame, min_share: float
) -> DataFrame:
    """Return the minimum frequency of an allowed value for each enum field.

    Once the most frequent values cover ``min_share``, the cutoff is placed at the steepest clear drop in frequency, if
    there is one. The cardinality of IDs and names grows with the feed, so a field with more than
    ``2 * sqrt(typed_count)`` allowed values is not an enum. Only the distinct frequencies are sorted here, and their
    number is bounded by the same square root.
    """
    histogram = normalized_counts.groupBy(
        "field_name", "typed_count", col("usual.frequency").alias("rarest_allowed")
    ).agg(count("*").alias("values"), F.sum("any_case").alias("uses"))
    frequency_window = Window.partitionBy("field_name").orderBy(desc("rarest_allowed"))
    drop_ratio = col("rarest_allowed") / lead("rarest_allowed").over(frequency_window)
    cutoffs = histogram.withColumns(
        {
            "length": F.sum("values").over(frequency_window),
            "share": F.sum("uses").over(frequency_window) / col("typed_count"),
            "drop": coalesce(drop_ratio, lit(_MIN_FREQUENCY_DROP_RATIO)),
        }
    )
    best_cutoffs = latest_by(
        cutoffs.filter(col("share") >= min_share),
        ["field_name"],
        ["drop", "rarest_allowed"],
    )
    is_enum = (col("rarest_allowed") > 1) & (col("length") <= 2 * sqrt("typed_count"))
    return best_cutoffs.filter(is_enum).select("field_name", "rarest_allowed")
