"""Score the cancellation risk of each new order using only its first CREATED record."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from feedloom.contracts import TIERS
from feedloom.learning.classifier import (
    OrderClassifier,
    compute_amount_baselines,
    fit_logistic_regression,
    record_metrics,
    with_probabilities,
    with_relative_amount,
)
from feedloom.operators.enrich import unnest_order
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import VersionedFolder

_QUARTER_OF_DAY = (
    "pmod(unix_seconds(coalesce(created_at, arrived_at)), 24 * 3600) DIV (6 * 3600)"
)
_FEATURES = {
    "size": "coalesce(relative_amount, 0)",
    **{f"is_{tier.lower()}": f"customer_tier <=> '{tier}'" for tier in TIERS},
    **{
        f"in_quarter_{quarter}": f"{_QUARTER_OF_DAY} = {quarter}"
        for quarter in range(3)
    },
}


def get_created_orders(enriched: DataFrame) -> DataFrame:
    """Return each order's first CREATED record by arrival, with its first cancellation's arrival as ``cancelled_at``."""
    created_record = (
        "struct(arrived_at, record_no, customer_tier, amount, currency, created_at)"
    )
    return (
        unnest_order(enriched)
        .filter("order_id IS NOT NULL AND status IN ('CREATED', 'CANCELLED')")
        .groupBy("order_id")
        .agg(
            expr(f"min({created_record}) FILTER (WHERE status = 'CREATED') AS opening"),
            expr("min(arrived_at) FILTER (WHERE status = 'CANCELLED') AS cancelled_at"),
        )
        .filter("opening IS NOT NULL")
        .select("order_id", "opening.*", "cancelled_at")
    )


def train_cancellation_model(
    created_orders: DataFrame, cutoff: datetime, store: VersionedFolder
) -> None:
    """Fit and save a model on data that arrived before ``cutoff``, ignoring later cancellations to avoid leakage."""
    training_orders = created_orders.filter(col("arrived_at") < cutoff)
    label = when(col("cancelled_at") < cutoff, 1.0).otherwise(0.0)
    baselines = compute_amount_baselines(training_orders)
    examples = _with_features(training_orders, baselines).withColumn("label", label)
    OrderClassifier(
        baselines, fit_logistic_regression(examples, list(_FEATURES), classes=2)
    ).save(store)


def score_cancellations(created_orders: DataFrame, store: VersionedFolder) -> DataFrame:
    """Return the saved model's ``cancel_score`` for each order, with the ``was_cancelled`` label observed so far."""
    model = OrderClassifier.load(store)
    return with_probabilities(
        _with_features(created_orders, model.baselines),
        list(_FEATURES),
        model.regression,
    ).selectExpr(
        "order_id",
        "record_no",
        "customer_tier",
        "cancelled_at IS NOT NULL AS was_cancelled",
        "probabilities[1] AS cancel_score",
    )


def backtest(
    enriched: DataFrame, cutoff: datetime, store: VersionedFolder
) -> DataFrame:
    """Train on orders that arrived before ``cutoff``, score the rest, and save their ROC AUC with the model."""
    created_orders = materialize(get_created_orders(enriched))
    train_cancellation_model(created_orders, cutoff, store)
    scores = score_cancellations(
        created_orders.filter(col("arrived_at") >= cutoff), store
    )
    record_metrics(store, {"area_under_roc": _area_under_roc(scores)})
    return scores


def _area_under_roc(scores: DataFrame) -> float:
    labelled = scores.selectExpr(
        "cancel_score", "CAST(was_cancelled AS double) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="cancel_score").evaluate(
        labelled
    )


def _with_features(created_orders: DataFrame, baselines: DataFrame) -> DataFrame:
    feature_exprs = (
        f"CAST({sql} AS double) AS {name}" for name, sql in _FEATURES.items()
    )
    return with_relative_amount(created_orders, baselines).selectExpr(
        "*", *feature_exprs
    )
