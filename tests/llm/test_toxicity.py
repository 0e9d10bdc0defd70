"""The abusive texts in this module are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedloom.llm import queries
from feedloom.llm.label_model import fit_label_model
from feedloom.llm.tables import read_table
from feedloom.llm.toxicity import drop_toxic, fit_toxicity
from feedloom.llm.voters import Lexicon, VoterEnsemble, Pattern
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, evaluate_on_texts
from tests.support import collect_sorted


def test_label_model_recovers_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    rates = np.array([[0.05, 0.1, 0.02, 0.2, 0.05], [0.9, 0.6, 0.7, 0.8, 0.5]])
    votes = (rng.random((len(y_true), 5)) < rates[y_true.astype(int)]).astype(int)
    votes = np.column_stack([votes, votes[:, 3]])
    model = fit_label_model(
        votes, np.ones(len(y_true)), votes.mean(axis=1), np.zeros(len(y_true), bool)
    )
    assert np.allclose(model.fire_rates[:, :5], rates, atol=0.08)
    assert model.correlations[3, 5] > 0.95 > 0.2 > abs(model.correlations[0, 1])
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.94


def test_voters_match_whole_words_stems_and_patterns():
    ensemble = VoterEnsemble(
        (
            Lexicon("whole", ("scum", "go die")),
            Lexicon("stem", ("idiot*",), 2),
            Pattern("shout", "!!"),
        )
    )
    texts = pa.array(
        ["SCUM!!", "scumble, go diet", "idiots, idiotic", "an idiot, go die", ""]
    )
    assert ensemble.examine(texts).votes.tolist() == [
        [1, 0, 1],
        [0, 0, 0],
        [0, 1, 0],
        [1, 0, 0],
        [0, 0, 0],
    ]


def test_weakly_supervised_classifier_detects_toxicity_without_truncating_text(spark):
    toxic_phrases = (
        "you stupid idiot, pathetic scum",
        "shut up, worthless moron",
        "disgusting loser, fuck this trash",
    )
    texts = [
        prose(n, 60) + (f" {toxic_phrases[n % 3]}" if n % 5 == 0 else "")
        for n in range(200)
    ]
    model = fit_toxicity(make_documents(spark, texts))
    assert collect_sorted(
        drop_toxic(make_documents(spark, texts), model), "doc_id"
    ) == [(n,) for n in range(200) if n % 5]
    *edge_case_scores, toxic_suffix_score = evaluate_on_texts(
        spark,
        [*EDGE_CASE_TEXTS, f"{prose(0, 3000)} {' '.join(toxic_phrases * 9)}"],
        model.score("text"),
    )
    assert (
        0
        <= min(edge_case_scores)
        <= max(edge_case_scores)
        < 0.5
        < toxic_suffix_score
        <= 1
    )


def test_held_out_recall_and_specificity_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.toxicity_scores(spark, data_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    held_out_df = scores.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted(held_out_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0)) and outcomes.count(
        (0, 0)
    ) > 30 * outcomes.count((0, 1))
