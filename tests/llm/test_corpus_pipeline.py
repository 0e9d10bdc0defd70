from __future__ import annotations

import pytest

import corpus_pipeline
from feedloom.llm.tables import read_table
from feedloom.parallel import run_in_parallel
from feedloom.storage.scratch import materialize
from tests.llm.corpus import make_documents, prose, make_edge_case_documents
from tests.support import collect_sorted

ALL_IDS = [None, None, *range(7), 50, 50]
EXPECTED_RETAINED_IDS = {
    "toxicity": ALL_IDS,
    "quality_rules": [None, 6, 50, 50],
    "simhash_near_dedup": [None, None, 0, 3, 4, 5, 6, 50],
    "secret_scans": ALL_IDS,
    "best_fit_packing": ALL_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_root, name, stage):
    docs = make_edge_case_documents(spark)
    data_dir = str(data_root / "sf0.001")
    result, empty_count = run_in_parallel(
        lambda: materialize(stage(spark, docs, data_dir)),
        lambda: stage(spark, docs.limit(0), data_dir).count(),
    )
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted(result, "doc_id")
    ] == EXPECTED_RETAINED_IDS[name] and empty_count == 0


def test_each_stage_removes_its_target_content(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    # The toxic text and the credential are synthetic test data.
    injected = [
        f"{prose(1)} you pathetic idiot, stupid moron, scum and trash",
        prose(2).replace(" ", "### "),
        prose(3),
        prose(3).title(),
        f"{prose(4)} password=q7Zp0Lx9Vb2Nw5Rk",
    ]
    docs, retained_by_stage = (
        read_table(spark, data_dir, "documents").union(
            make_documents(spark, injected, first=-5)
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        retained_by_stage.append(
            [
                text
                for _, text in collect_sorted(
                    docs.filter("doc_id < 0"), "doc_id", "text"
                )
            ]
        )
    assert retained_by_stage == [
        injected[1:],
        injected[2:],
        injected[2::2],
        [injected[2], f"{prose(4)} [SECRET]"],
    ]
