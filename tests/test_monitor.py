from __future__ import annotations

import json
from types import SimpleNamespace

from feedloom.contracts.registry import ServiceLevel
from feedloom.plans.catalog import PLANS
from feedloom.sources.feeds import INPUT_TOPICS
from feedloom.streaming.monitor import compute_batch_health
from tests.feeds import make_edge_case_tables, write_tables


def test_batch_health_alerts_at_thresholds_and_computes_backlog_from_offsets():
    progress = {
        "batchId": 4,
        "timestamp": "1970-01-01T00:00:10.000Z",
        "batchDuration": 50,
        "observedMetrics": {
            "orders": {
                "message_count": 9,
                "oldest_ms": 9_051,
                "oldest_percent_ms": 9_850,
            },
            "customers": {
                "message_count": 1,
                "oldest_ms": 9_050,
                "oldest_percent_ms": 9_851,
            },
            "something else": {"rows": 1},
        },
        "sources": [
            {"latestOffset": None, "endOffset": {"logOffset": 3}},
            {
                "latestOffset": {"orders.input": {"0": 30, "1": 5}},
                "endOffset": {"orders.input": {"0": 20}},
            },
        ],
        "stateOperators": [{"numRowsTotal": 7, "memoryUsedBytes": 700}],
    }
    service_levels = {
        "orders": ServiceLevel("orders.input"),
        "customers": ServiceLevel("customers.input"),
    }
    customers, orders = compute_batch_health(
        SimpleNamespace(json=json.dumps(progress)), service_levels
    )
    assert (orders.p99_latency_ms, orders.p99_alert, orders.freshness_alert) == (
        200,
        True,
        False,
    )
    assert orders.backlog_count == 15
    assert (
        customers.max_latency_ms,
        customers.p99_alert,
        customers.freshness_alert,
    ) == (1000, False, True)
    assert (customers.backlog_count, customers.state_rows) == (None, 7)


def test_live_monitor_measures_all_messages_without_alerts_under_high_thresholds(
    spark, tmp_path
):
    tables = make_edge_case_tables(size=2000)
    limits = {"topic_in": "t", "p99_limit_ms": 600_000, "freshness_limit_ms": 600_000}
    write_tables(
        tmp_path,
        tables
        | {"product_registry": [limits | {"product": name} for name in INPUT_TOPICS]},
    )
    report = (
        PLANS["live_latency_monitor"](spark, str(tmp_path))
        .orderBy("batch_no")
        .collect()
    )
    for product, table in INPUT_TOPICS.items():
        batches = [row for row in report if row.product == product]
        assert sum(row.message_count for row in batches) == len(tables[table])
        assert batches[0].backlog_count > batches[-1].backlog_count == 0
    assert all(
        row.max_latency_ms >= row.p99_latency_ms >= row.batch_ms and row.state_rows > 0
        for row in report
    )
    assert any(row.p99_latency_ms < row.max_latency_ms for row in report)
    assert not any(row.p99_alert or row.freshness_alert for row in report)
