"""Tests for model quality on held-out data, model persistence and degenerate input."""

from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from feedloom.contracts import CUSTOMER, ORDER, STATUSES, TIERS
from feedloom.contracts.registry import load_product_definitions
from feedloom.learning import cancellations, segments, tiers
from feedloom.learning.contracts import propose_contract
from feedloom.operators.conform import conform_messages, conforms
from feedloom.plans.analytics import DEFAULT_TRAINING_CUTOFF
from feedloom.plans.catalog import PLANS
from feedloom.sources.feeds import read_table, read_tables
from feedloom.storage.tables import SnapshotTable, VersionedFolder
from tests.feeds import at, enriched, make_df, order, make_messages_df
from tests.support import assert_matches_sql, collect_sorted

ORDERING_CUSTOMERS_SQL = """
WITH tiers AS (SELECT customer_id, arg_max_null(tier, (arrived_at, record_no)) AS tier FROM customer_log GROUP BY ALL)
SELECT customer_id, {columns} FROM order_log LEFT JOIN tiers USING (customer_id)
WHERE customer_id IS NOT NULL AND {condition} GROUP BY customer_id, tier
"""
KNOWN_TIERS_SQL = ORDERING_CUSTOMERS_SQL.format(
    columns=f"if(tier IN {TIERS}, tier, NULL) AS known_tier", condition="true"
)
BEHAVIOUR_SQL = ORDERING_CUSTOMERS_SQL.format(
    columns="""tier, count(DISTINCT order_id) AS order_count, count(DISTINCT arrived_at::DATE) AS active_days,
               max(max(arrived_at::DATE)) OVER () - max(arrived_at::DATE) AS idle_days""",
    condition="order_id IS NOT NULL",
)
ORDERS_TO_SCORE_SQL = """
WITH records AS (
    SELECT *, order_rec.order_id,
           bool_or(order_rec.status = 'CANCELLED') OVER (PARTITION BY order_rec.order_id) AS was_cancelled
    FROM enriched_log
)
SELECT order_id, record_no, customer_tier, was_cancelled FROM records
WHERE order_id IS NOT NULL AND order_rec.status = 'CREATED'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_no) = 1 AND arrived_at >= '2025-03-01'
"""


def read_quality_metrics(folder) -> dict:
    return json.loads(
        Path(VersionedFolder(folder).current().path, "quality.json").read_text()
    )


def test_tier_model_beats_majority_baseline_and_predicts_same_after_reload(
    spark, data_root, folder
):
    orders, customers = read_tables(
        spark, str(data_root / "sf0.01"), "order_log", "customer_log"
    )
    predictions = tiers.infer_tiers(orders, customers, VersionedFolder(folder))
    assert_matches_sql(predictions, data_root / "sf0.01", KNOWN_TIERS_SQL)
    labelled = collect_sorted(
        predictions.where("known_tier IS NOT NULL"), "known_tier", "predicted_tier"
    )
    accuracy = sum(tier == predicted for tier, predicted in labelled) / len(labelled)
    baseline_accuracy = max(Counter(tier for tier, _ in labelled).values()) / len(
        labelled
    )
    assert accuracy >= baseline_accuracy + 0.10
    assert list(read_quality_metrics(folder).values()) == [
        len(labelled),
        accuracy,
        baseline_accuracy,
    ]
    unlabelled = collect_sorted(
        predictions.where("known_tier IS NULL"), "customer_id", "predicted_tier"
    )
    scored = collect_sorted(
        tiers.score_customers(orders, VersionedFolder(folder)),
        "customer_id",
        "predicted_tier",
    )
    assert unlabelled and set(unlabelled) <= set(scored)


def test_predicts_tier_and_confidence_for_all_edge_case_customers(spark, awkward_dir):
    predictions = PLANS["infer_missing_tier"](spark, str(awkward_dir))
    assert_matches_sql(predictions, awkward_dir, KNOWN_TIERS_SQL)
    assert all(
        tier in TIERS and 0.25 <= p <= 1
        for tier, p in collect_sorted(predictions, "predicted_tier", "confidence")
    )


def test_cancellation_backtest_meets_auc_threshold(spark, data_root, folder):
    enriched_log = read_table(spark, str(data_root / "sf0.1"), "enriched_log")
    scores = cancellations.backtest(
        enriched_log, DEFAULT_TRAINING_CUTOFF, VersionedFolder(folder)
    )
    assert_matches_sql(scores, data_root / "sf0.1", ORDERS_TO_SCORE_SQL)
    scores_pdf = scores.toArrow().to_pandas()
    num_cancelled = scores_pdf.was_cancelled.sum()
    rank_sum = scores_pdf.cancel_score.rank()[scores_pdf.was_cancelled].sum()
    auc = (rank_sum - num_cancelled * (num_cancelled + 1) / 2) / (
        num_cancelled * (len(scores_pdf) - num_cancelled)
    )
    assert auc >= 0.68 and read_quality_metrics(folder)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_predicts_cancellation_score_for_all_edge_case_orders(spark, awkward_dir):
    scores = PLANS["predict_order_cancellation"](spark, str(awkward_dir))
    assert_matches_sql(scores, awkward_dir, ORDERS_TO_SCORE_SQL)
    assert all(0 <= score <= 1 for (score,) in collect_sorted(scores, "cancel_score"))


def test_rows_after_training_cutoff_do_not_leak_into_scores(spark, folder):
    def train_and_score(rows):
        created_orders = cancellations.get_created_orders(
            make_df(spark, "enriched_log", rows)
        )
        model_store = VersionedFolder(folder)
        cancellations.train_cancellation_model(created_orders, at(days=1), model_store)
        return dict(
            collect_sorted(
                cancellations.score_cancellations(created_orders, model_store),
                "order_id",
                "cancel_score",
            )
        )

    train_rows = [enriched(order(n, amount=n + 1.0)) for n in range(9)]
    train_rows.append(enriched(order(9, order_id="o-8", status="CANCELLED")))
    test_row = enriched(order(20, arrived_at=at(days=1)))
    future_rows = [
        enriched(order(30, arrived_at=at(days=2), order_id="o-1", status="CANCELLED")),
        enriched(order(31, arrived_at=at(days=2), order_id="o-20", status="CANCELLED")),
        enriched(order(32, arrived_at=at(days=2), amount=1e6)),
    ]
    assert train_and_score([*train_rows, test_row, *future_rows])[
        "o-20"
    ] == pytest.approx(train_and_score([*train_rows, test_row])["o-20"], rel=1e-9)


def test_segments_are_compact_ordered_and_consistent_for_identical_features(
    spark, data_root
):
    result = PLANS["customer_segments"](spark, str(data_root / "sf0.01"))
    assert_matches_sql(result, data_root / "sf0.01", BEHAVIOUR_SQL)
    segments_pdf = result.toArrow().to_pandas()
    log_features = pd.DataFrame(
        np.log1p(segments_pdf[list(segments.FEATURE_COLUMNS)].astype(float))
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        (
            (
                scaled_features
                - scaled_features.groupby(segments_pdf.segment_no).transform("mean")
            )
            ** 2
        )
        .sum()
        .sum()
    )
    assert inertia <= 0.35 * (scaled_features**2).sum().sum()
    mean_orders = segments_pdf.groupby("segment_no").order_count.mean()
    assert (
        list(mean_orders.index) == [0, 1, 2, 3] and mean_orders.is_monotonic_increasing
    )
    assert (
        segments_pdf.groupby(list(segments.FEATURE_COLUMNS)).segment_no.nunique() == 1
    ).all()


def test_edge_case_customer_features_match_reference_sql(spark, awkward_dir):
    assert_matches_sql(
        PLANS["customer_segments"](spark, str(awkward_dir)), awkward_dir, BEHAVIOUR_SQL
    )


@pytest.mark.parametrize("order_counts", [[5], [1, 1000, 1001, 1002]])
def test_reloaded_model_assigns_few_distinct_points_to_separate_segments(
    spark, folder, order_counts
):
    rows = [(count, 0, 1) for count in order_counts + order_counts[:1] * 500]
    features_df = spark.createDataFrame(rows, list(segments.FEATURE_COLUMNS))
    segments.fit_segments(features_df).save(SnapshotTable(folder))
    assignments = segments.SegmentationModel.load(SnapshotTable(folder)).assign(
        features_df
    )
    assert sorted(
        set(collect_sorted(assignments, "segment_no", "order_count"))
    ) == list(enumerate(order_counts))


def test_proposed_contracts_match_existing_topic_contracts(spark, data_root):
    proposed_fields = (
        PLANS["propose_contract"](spark, str(data_root / "sf0.01"))
        .where("is_required")
        .collect()
    )
    for product, contract in (("orders", ORDER), ("customers", CUSTOMER)):
        fields = sorted(
            (row.field_no, row.field_name, row.field_type)
            for row in proposed_fields
            if row.product == product
        )
        assert fields == [
            (n, field.key, field.kind)
            for n, field in enumerate(contract.fields, start=1)
        ]
    by_name = {row.field_name: row for row in proposed_fields}
    assert (by_name["status"].allowed, by_name["tier"].allowed) == (
        sorted(STATUSES),
        sorted(TIERS),
    )
    assert (by_name["currency"].exact_length, by_name["currency"].upper_case) == (
        3,
        True,
    )
    assert (
        len(by_name["currency"].allowed) == 8 and "CHF" in by_name["currency"].allowed
    )
    assert by_name["orderId"].allowed is by_name["customerId"].allowed is None
    assert by_name["amount"].greater_than == 0 and by_name["name"].allowed is None


def test_proposed_contract_accepts_unseen_valid_messages_and_rejects_invalid(spark):
    rng = random.Random(0)

    # The parcel payloads, both valid and invalid, are synthetic.
    def make_parcel_json(**overrides):
        code = f"p{rng.randrange(10**6):06}"
        depot = rng.choice(["OSL", "BGO"])
        fields = {"code": code, "kg": rng.uniform(1, 9), "depot": depot}
        return json.dumps(
            fields | ({"fragile": True} if rng.random() < 0.3 else {}) | overrides
        )

    invalid_payloads = [
        make_parcel_json(kg=-1),
        make_parcel_json(kg=None),
        make_parcel_json(depot="?"),
        make_parcel_json(code="short"),
        "{}",
        "[",
        None,
    ]
    proposal = propose_contract(
        make_messages_df(
            spark, [make_parcel_json() for _ in range(300)] + invalid_payloads
        )
    )
    assert collect_sorted(
        proposal.where("NOT is_required"), "field_name", "field_type"
    ) == [("fragile", "boolean")]
    registry = make_df(
        spark,
        "product_registry",
        [{"product": "parcels", "topic_in": "t", "live_revision": 1}],
    )
    fields = proposal.where("is_required").selectExpr(
        "'parcels' AS product", "1 AS revision", "*"
    )
    (product,) = load_product_definitions(registry, fields)
    held_out = conform_messages(
        make_messages_df(
            spark, [make_parcel_json() for _ in range(50)] + invalid_payloads
        ),
        product.contract,
    )
    assert collect_sorted(held_out.where(conforms()), "offset_no") == [
        (n,) for n in range(50)
    ]


def test_proposed_contract_infers_allowed_values_and_reports_unlisted_values(spark):
    depots = [f"D{n:02}" for n in range(21)]
    payloads = [
        json.dumps({"depot": depot, "code": str(n)})
        for n, depot in enumerate(depots * 10 + ["???"])
    ]
    proposal = propose_contract(make_messages_df(spark, payloads))
    assert collect_sorted(
        proposal, "field_name", "allowed", "unlisted_count", "commonest_unlisted"
    ) == [
        ("code", None, None, None),
        ("depot", depots, 1, "???"),
    ]
