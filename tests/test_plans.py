"""Check each plan that has reference SQL against that SQL, on both the stored and edge-case datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feedloom.plans.catalog import PLANS, has_reference_sql, load_reference_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir) -> Iterator[dict[str, Future]]:
    """Run the selected tests' comparisons in a thread pool, since a single small job leaves most cores idle."""
    data_dirs = {"stored": data_root / "sf0.001", "awkward": awkward_dir}

    def compare(name: str, feeds: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, str(data_dirs[feeds])),
            data_dirs[feeds],
            load_reference_sql(name),
        )

    pool = ThreadPoolExecutor(5)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["stored", "awkward"])
@pytest.mark.parametrize("name", [name for name in PLANS if has_reference_sql(name)])
def test_plan_matches_reference_sql(request, comparisons, name, feeds):
    comparisons[request.node.nodeid].result()
