"""Infer customer tiers from order history, for orders that the join drops because no customer record matches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    pmod,
    xxhash64,
)

from feedloom.contracts import TIERS
from feedloom.learning.classifier import (
    OrderClassifier,
    compute_amount_baselines,
    fit_logistic_regression,
    record_metrics,
    with_probabilities,
    with_relative_amount,
)
from feedloom.operators.enrich import get_current_tiers
from feedloom.operators.frames import union_all
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import VersionedFolder

# A mean over many orders is more reliable than a single amount, so spend is also included with shrinkage by sample size.
_FEATURES = {
    "spend": "coalesce(avg(relative_amount), 0)",
    "settled_spend": "coalesce(sum(relative_amount), 0) / (count(relative_amount) + 1)",
    "activity": "ln(count(*))",
    "cancel_rate": "count_if(cancelled) / (count(*) + 1)",
}


def infer_tiers(
    orders: DataFrame,
    customers: DataFrame,
    store: VersionedFolder,
    num_folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the ``predicted_tier``, ``confidence`` and ``known_tier`` (if any) of each customer with orders.

    Customers with a known tier get out-of-fold predictions, so their rows measure accuracy without label leakage.
    The rest are scored by a model trained on all labelled customers, which is saved along with the cross-validated
    accuracy.
    """
    baselines = compute_amount_baselines(orders)
    known_tiers = get_current_tiers(customers, LOG_ARRIVAL_COLUMNS).filter(
        col("tier").isin(*TIERS)
    )
    labels = known_tiers.select(
        "customer_id",
        col("tier").alias("known_tier"),
        (array_position(lit(list(TIERS)), col("tier")) - 1.0).alias("label"),
        pmod(xxhash64(lit(seed), "customer_id"), lit(num_folds)).alias("fold"),
    )
    # Unlabelled customers form an extra fold, so that fold's model is trained on all labelled data.
    examples = materialize(
        _build_customer_features(orders, baselines)
        .join(labels, "customer_id", "left")
        .fillna({"fold": num_folds})
    )

    def fit_excluding_fold(fold: int) -> OrderClassifier:
        train_df = examples.filter(f"label IS NOT NULL AND fold != {fold}")
        return OrderClassifier(
            baselines, fit_logistic_regression(train_df, list(_FEATURES), len(TIERS))
        )

    models = run_in_parallel(
        *(partial(fit_excluding_fold, fold) for fold in range(num_folds + 1))
    )
    models[num_folds].save(store)
    predictions = union_all(
        _predict(examples.filter(f"fold = {fold}"), model)
        for fold, model in enumerate(models)
    )
    record_metrics(store, _evaluate_accuracy(predictions))
    return predictions.select(
        "customer_id", "known_tier", "predicted_tier", "confidence"
    )


def score_customers(orders: DataFrame, store: VersionedFolder) -> DataFrame:
    """Predict the tiers of new customers from their orders, using the model saved by :func:`infer_tiers`."""
    model = OrderClassifier.load(store)
    return _predict(_build_customer_features(orders, model.baselines), model).select(
        "customer_id", "predicted_tier", "confidence"
    )


def _evaluate_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the held-out accuracy and the majority-class baseline."""
    per_tier = (
        predictions.filter("known_tier IS NOT NULL")
        .groupBy("known_tier")
        .agg(
            count("*").alias("customers"),
            expr("count_if(predicted_tier = known_tier) AS hits"),
        )
    )
    metrics = per_tier.selectExpr(
        "sum(customers) AS known_count",
        "sum(hits) / sum(customers) AS held_out_accuracy",
        "max(customers) / sum(customers) AS commonest_tier_share",
    )
    return metrics.first().asDict()


def _build_customer_features(orders: DataFrame, baselines: DataFrame) -> DataFrame:
    per_order = (
        with_relative_amount(orders.filter("customer_id IS NOT NULL"), baselines)
        .groupBy("customer_id", "order_id")
        .agg(
            avg("relative_amount").alias("relative_amount"),
            expr("bool_or(status = 'CANCELLED') AS cancelled"),
        )
    )
    return per_order.groupBy("customer_id").agg(
        *(expr(sql).alias(name) for name, sql in _FEATURES.items())
    )


def _predict(features: DataFrame, model: OrderClassifier) -> DataFrame:
    confidence = array_max("probabilities")
    tier = element_at(
        lit(list(TIERS)), array_position("probabilities", confidence).cast("int")
    )
    scored = with_probabilities(features, list(_FEATURES), model.regression)
    return scored.withColumns({"predicted_tier": tier, "confidence": confidence})
