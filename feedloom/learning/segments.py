"""Customer segmentation using k-means on order frequency, recency and regularity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    log1p,
)

from feedloom.functions.instants import utc_day
from feedloom.operators.enrich import get_current_tiers
from feedloom.operators.frames import create_local_df
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import SnapshotTable

FEATURE_COLUMNS = ("order_count", "idle_days", "active_days")


@dataclass(frozen=True)
class SegmentationModel:
    """Standardization parameters for ln(1 + feature), and each segment's centroid in the standardized space.

    ``spreads`` holds the standard deviations; 0 marks a constant feature.
    """

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def coordinates(self) -> list[Column]:
        return [
            (log1p(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(FEATURE_COLUMNS, self.means, self.spreads)
        ]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment_no`` of the nearest centroid."""
        distance_exprs = (
            " + ".join(
                f"pow(_point[{axis}] - ({value!r}D), 2)"
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        )
        return (
            features.withColumn("_point", array(*self.coordinates()))
            .selectExpr(
                "*", f"CAST(array({', '.join(distance_exprs)}) AS array<double>) AS _to"
            )
            .selectExpr(
                *features.columns,
                "CAST(array_position(_to, array_min(_to)) - 1 AS int) AS segment_no",
            )
        )

    def save(self, table: SnapshotTable) -> None:
        schema = (
            "means array<double>, spreads array<double>, centres array<array<double>>"
        )
        table.replace(create_local_df(table.folder.spark, schema, [astuple(self)]))

    @classmethod
    def load(cls, table: SnapshotTable) -> SegmentationModel:
        return cls(*table.read().first())


def segment_customers(
    orders: DataFrame, customers: DataFrame, store: SnapshotTable
) -> DataFrame:
    """Fit and save the model, and return the features, declared tier and segment of each customer with orders."""
    features = compute_order_features(orders)
    model = fit_segments(features)
    model.save(store)
    return model.assign(
        features.join(
            get_current_tiers(customers, LOG_ARRIVAL_COLUMNS), "customer_id", "left"
        )
    )


def compute_order_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's distinct orders, days since the last order (as of the log's last day) and active days."""
    per_customer = materialize(
        orders.filter("customer_id IS NOT NULL AND order_id IS NOT NULL")
        .withColumn("day", utc_day("arrived_at"))
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("day").cast("int").alias("active_days"),
            F.max("day").alias("last_day"),
        )
    )
    last_day = per_customer.agg(F.max("last_day")).first()[0]
    idle_days = datediff(lit(last_day).cast("date"), "last_day").alias("idle_days")
    return per_customer.select("customer_id", "order_count", idle_days, "active_days")


def fit_segments(
    features: DataFrame, num_segments: int = 4, seeds: Sequence[int] = range(4)
) -> SegmentationModel:
    """Run k-means once per seed and keep the best fit, numbering segments by ascending mean ``order_count``.

    The features are small integers, so most customers share a feature vector. Clustering the distinct vectors,
    weighted by their counts, gives the same optimum from a tiny fraction of the rows.
    """
    points = materialize(
        features.groupBy(*FEATURE_COLUMNS)
        .agg(count("*").alias("weight"))
        .orderBy(*FEATURE_COLUMNS)
    )
    moments = features.selectExpr(
        *(f"coalesce(avg(log1p({name})), 0)" for name in FEATURE_COLUMNS),
        *(
            f"if(min({name}) < max({name}), stddev_pop(log1p({name})), 0)"
            for name in FEATURE_COLUMNS
        ),
    ).first()
    scaler = SegmentationModel(
        moments[: len(FEATURE_COLUMNS)], moments[len(FEATURE_COLUMNS) :]
    )
    centroids = _fit_centroids(
        points.select(array(*scaler.coordinates()).alias("features"), "weight"),
        num_segments,
        seeds,
    )
    by_segment = replace(scaler, centres=centroids).assign(points).groupBy("segment_no")
    mean_orders = by_segment.agg(
        expr("sum(order_count * weight) / sum(weight) AS orders")
    ).collect()
    return replace(
        scaler,
        centres=[
            centroids[segment_no]
            for segment_no, _ in sorted(mean_orders, key=lambda row: row[::-1])
        ],
    )


def _fit_centroids(
    points: DataFrame, k: int, seeds: Sequence[int]
) -> list[list[float]]:
    if len(first_points := points.take(k + 1)) <= k:
        return [point.features for point in first_points]
    vectors = points.withColumn("features", array_to_vector(col("features")))
    estimators = (
        KMeans(k=k, weightCol="weight", seed=seed, initSteps=k, tol=1e-3)
        for seed in seeds
    )
    best_model = min(
        run_in_parallel(*(partial(estimator.fit, vectors) for estimator in estimators)),
        key=_fit_rank_key,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _fit_rank_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key that prefers more non-empty clusters, then a lower sum of squared distances."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
