"""Shared utilities for order classifiers: per-currency amount normalization, training, scoring and persistence."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, log, signum, when

from feedloom.functions.values import ascii_upper, is_currency_code, is_positive
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import VersionedFolder

_log = logging.getLogger(__name__)

# Clip at about 20x or 1/20 of the baseline amount. Outliers beyond that are more likely data errors than signal.
_MAX_LOG_RATIO = 3.0


@dataclass(frozen=True)
class OrderClassifier:
    """A logistic regression model together with the amount baselines used to compute its features."""

    baselines: DataFrame
    regression: LogisticRegressionModel

    def save(self, store: VersionedFolder) -> None:
        with store.next_version() as folder:
            self.baselines.write.parquet((folder / "baselines").path)
            self.regression.save((folder / "regression").path)

    @classmethod
    def load(cls, store: VersionedFolder) -> OrderClassifier:
        folder = store.current()
        baselines = folder.spark.read.parquet((folder / "baselines").path)
        return cls(
            baselines, LogisticRegressionModel.load((folder / "regression").path)
        )


def record_metrics(store: VersionedFolder, metrics: Mapping[str, float | None]) -> None:
    """Log how the newest model did on held-out data, and keep that beside it as ``quality.json``."""
    model_folder = store.current()
    _log.info("quality of %s: %s", model_folder.path, metrics)
    (model_folder / "quality.json").create_file(json.dumps(metrics))


def compute_amount_baselines(orders: DataFrame) -> DataFrame:
    """Compute the mean log amount per ``currency_code``, ignoring invalid amounts and currencies."""
    valid_orders = orders.filter(is_currency_code(col("currency")))
    per_currency = valid_orders.groupBy(
        ascii_upper(col("currency")).alias("currency_code")
    )
    return materialize(per_currency.agg(avg(_log_amount()).alias("baseline")))


def with_relative_amount(orders: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``relative_amount``: the clipped log ratio of amount to currency baseline, or null if either is unusable."""
    # Safe to broadcast: three-letter currency codes allow at most 17,576 baselines.
    joined = orders.join(
        broadcast(baselines),
        ascii_upper(col("currency")) == col("currency_code"),
        "left",
    )
    log_ratio = _log_amount() - col("baseline")
    clipped = when(
        F.abs(log_ratio) > _MAX_LOG_RATIO, signum(log_ratio) * _MAX_LOG_RATIO
    ).otherwise(log_ratio)
    return joined.withColumn("relative_amount", clipped).drop(
        "currency_code", "baseline"
    )


def fit_logistic_regression(
    examples: DataFrame, feature_columns: list[str], classes: int
) -> LogisticRegressionModel:
    """Fit a logistic regression on a ``label`` column with values from 0 to ``classes - 1``.

    One all-zero example per class acts as a weak prior. It keeps the fit defined when a class, or all data, is missing.
    """
    prior = examples.sparkSession.range(classes, numPartitions=1).selectExpr(
        "CAST(id AS double) AS label", *(f"0D AS {name}" for name in feature_columns)
    )
    training_data = (
        examples.select("label", *feature_columns)
        .unionByName(prior)
        .select("label", _assemble_features(feature_columns))
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training_data)


def with_probabilities(
    df: DataFrame, feature_columns: list[str], model: LogisticRegressionModel
) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class."""
    scored = model.transform(df.select("*", _assemble_features(feature_columns)))
    return scored.select(
        *df.columns, vector_to_array(col("probability")).alias("probabilities")
    )


def _assemble_features(feature_columns: list[str]) -> Column:
    return array_to_vector(array(*feature_columns)).alias("features")


def _log_amount() -> Column:
    return when(is_positive(col("amount")), log("amount"))
