"""Data quality reports that check raw messages against validation rules and contracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    xxhash64,
)

from feedloom.contracts import Product
from feedloom.contracts.registry import ProductDefinition
from feedloom.functions.instants import utc_day
from feedloom.operators.conform import conform_messages, conforms, add_conformance_flags
from feedloom.operators.frames import create_local_df, union_all, union_labelled
from feedloom.operators.validate import decode_and_validate

_IMPACT_SCHEMA = (
    "product string, revision bigint, still_accepted bigint, newly_rejected bigint, newly_accepted bigint, "
    "still_rejected bigint, is_safe boolean"
)


def quality_scorecard_daily(
    feeds: Mapping[Product, DataFrame], registry: DataFrame
) -> DataFrame:
    """Count messages per product, day and validation result (``ok`` or an error code), with the owning team."""
    validated = union_labelled(
        {
            product.name: decode_and_validate(feed, product)
            for product, feed in feeds.items()
        },
        "product",
    )
    counts = validated.groupBy(
        "product",
        utc_day("arrived_at").alias("arrival_day"),
        coalesce("error_code", lit("ok")).alias("result_code"),
        "error_field",
    ).agg(count("*").alias("message_count"))
    day_total = F.sum("message_count").over(
        Window.partitionBy("product", "arrival_day")
    )
    shares = counts.withColumn("day_share", col("message_count") / day_total)
    return shares.join(registry.select("product", "owner_team"), "product", "left")


def rule_set_parity(feeds: Mapping[Product, DataFrame]) -> DataFrame:
    """Count messages by job validation result and contract conformance to show where the two disagree."""

    def apply_both_rule_sets(product: Product, messages: DataFrame) -> DataFrame:
        flagged = conform_messages(messages, product.contract).withColumn(
            "contract_accepts", conforms()
        )
        return decode_and_validate(
            flagged, product, keep=["contract_accepts", "normalized"]
        )

    return (
        union_labelled(
            {
                product.name: apply_both_rule_sets(product, feed)
                for product, feed in feeds.items()
            },
            "feed",
        )
        .groupBy(
            "feed",
            coalesce("error_code", lit("ok")).alias("job_result"),
            "contract_accepts",
        )
        .agg(
            count("*").alias("message_count"),
            count_if("normalized").alias("normalized_count"),
        )
        .selectExpr("*", "(job_result = 'ok') = contract_accepts AS agree")
    )


def contract_change_impact(
    messages: DataFrame, definitions: Iterable[ProductDefinition]
) -> DataFrame:
    """For each proposed contract revision, count the product's messages it would newly reject or newly accept."""
    impacts = [
        _compute_product_impact(messages, product)
        for product in definitions
        if product.proposals
    ]
    return (
        union_all(impacts)
        if impacts
        else create_local_df(messages.sparkSession, _IMPACT_SCHEMA)
    )


def _compute_product_impact(
    messages: DataFrame, product: ProductDefinition
) -> DataFrame:
    proposed_contracts = {
        f"passes_{n}": contract for n, contract in enumerate(product.proposals.values())
    }
    payloads = messages.filter(col("topic") == product.topic_in).select("payload")
    count_exprs = (
        f"""struct({revision}L AS revision,
                   count_if(live AND {flag_col}) AS still_accepted,
                   count_if(live AND NOT {flag_col}) AS newly_rejected,
                   count_if(NOT live AND {flag_col}) AS newly_accepted,
                   count_if(NOT live AND NOT {flag_col}) AS still_rejected)"""
        for revision, flag_col in zip(product.proposals, proposed_contracts)
    )
    return (
        add_conformance_flags(
            payloads, {"live": product.contract, **proposed_contracts}
        )
        .selectExpr(f"array({', '.join(count_exprs)}) AS tallies")
        .select(lit(product.name).alias("product"), inline("tallies"))
        .selectExpr("*", "newly_rejected = 0 AS is_safe")
    )


def sample_dead_letters(
    dead_letters: DataFrame, samples_per_error: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of stored dead letters for each error code, with the population size.

    Messages are ranked by a seeded hash of their partition and offset, so the sample is independent of row order.
    Spark applies the rank limit in every task before the shuffle.
    """
    window = Window.partitionBy("error_code").orderBy(
        xxhash64(lit(seed), "partition_no", "offset_no"), "partition_no", "offset_no"
    )
    sampled = dead_letters.withColumn("sample_no", row_number().over(window)).filter(
        col("sample_no") <= samples_per_error
    )
    population_counts = dead_letters.groupBy("error_code").agg(
        count("*").alias("population_count")
    )
    return sampled.join(population_counts, "error_code").select(
        "error_code",
        "sample_no",
        "population_count",
        "partition_no",
        "offset_no",
        "payload",
    )
