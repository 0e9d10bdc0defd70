"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Many noisy voters (labelling functions) are applied to every document. A generative label model estimates their
accuracies and correlations from how they agree. Its posterior labels then train a linear classifier, which weights
individual terms and their frequencies and so is more fine-grained than the votes. A small labelled set is optional: it
adds voters with mined lexicons and aligns the label model with the user's definition of toxicity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from feedloom.llm.expressions import sanitize_text
from feedloom.llm.label_model import LabelModel, fit_label_model
from feedloom.llm.lexicon_mining import mine_lexicons
from feedloom.llm.sampling import bounded_sample
from feedloom.llm.voters import VOTERS, VoterEnsemble, Voter
from feedloom.llm.workers import apply_in_chunks
from feedloom.storage.scratch import materialize

MAX_VOTERS = 16

_UNLABELLED = -1
_L2_PENALTY = 0.1
_DEFAULT_BIAS = -2.0
_DESCENT_STEPS = 600
_TRAINING_ROW = (
    "struct<posterior: double, columns: array<bigint>, values: array<double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble, its fitted label model, and the classifier weights for its features."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as having no toxic signal."""

        def score_batch(batch: pa.Array) -> pa.Array:
            signals = self.panel.examine(batch)
            margins = np.bincount(
                signals.rows, signals.values * self.weights[signals.columns], len(batch)
            )
            return pa.array(_sigmoid(self.bias + margins))

        return apply_in_chunks(score_batch, sanitize_text(text), "double")


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Materialize up to ``max_examples`` distinct ``text`` values with ``toxic`` labels (0 or 1), joined on ``doc_id``.

    Labels that are null or have no matching document are skipped. A text with conflicting labels counts as toxic.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    sample = bounded_sample(valid_labels, max_examples, "doc_id")
    labels_by_id = sample.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    selected_labels = labels_by_id.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(selected_labels), "doc_id"
    )
    return materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))


def fit_toxicity(
    docs: DataFrame,
    examples: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_training_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` and optional ``examples`` from :func:`build_labelled_examples`.

    The label model is fitted on vote pattern counts over all documents. The classifier is fitted on the posterior
    labels of at most ``max_training_rows`` distinct texts. Other columns are ignored. With no training data, the model
    classifies nothing as toxic.
    """
    texts = docs.select(
        sanitize_text("text").alias("text"), lit(_UNLABELLED).alias("toxic")
    )
    if examples is not None:
        voters = (*voters, *mine_lexicons(examples))
        texts = texts.unionByName(examples.select("text", "toxic"))
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, learnt ones included, to bound the vote patterns"
        )
    ensemble = VoterEnsemble(tuple(voters))

    pattern_counts = _count_vote_patterns(texts, ensemble)
    label_model = _fit_to_patterns(pattern_counts, ensemble)
    sample = bounded_sample(
        texts, max_training_rows, "text", total=int(pattern_counts[:, 2].sum())
    )
    weights, bias = _fit_classifier(
        _collect_training_rows(sample, ensemble, label_model, max_training_rows),
        ensemble.n_features,
    )
    return ToxicityModel(ensemble, label_model, weights, bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score("text") < threshold)


def _count_vote_patterns(texts: DataFrame, ensemble: VoterEnsemble) -> np.ndarray:
    """Count texts by vote pattern and label, returning rows of (vote bitmask, label, count)."""

    def encode_votes(batch: pa.Array) -> pa.Array:
        return pa.array(
            ensemble.examine(batch).votes @ (1 << np.arange(len(ensemble.voters)))
        )

    patterns = texts.select(
        apply_in_chunks(encode_votes, col("text"), "bigint").alias("pattern"), "toxic"
    )
    return np.array(
        sorted(patterns.groupBy("pattern", "toxic").count().collect()), np.int64
    ).reshape(-1, 3)


def _fit_to_patterns(pattern_counts: np.ndarray, ensemble: VoterEnsemble) -> LabelModel:
    bitmasks, labels, counts = pattern_counts.T
    votes = bitmasks[:, None] >> np.arange(len(ensemble.voters)) & 1
    is_labelled = labels != _UNLABELLED
    # Upweight the labelled examples to match the unlabelled corpus, which would otherwise dominate as it grows.
    weights = counts * np.where(
        is_labelled,
        max(1.0, counts[~is_labelled].sum() / max(1, counts[is_labelled].sum())),
        1.0,
    )
    net_votes = votes @ np.array(
        [1 if voter.says_toxic else -1 for voter in ensemble.voters]
    )
    initial_posteriors = np.where(is_labelled, labels, np.clip(net_votes / 2, 0.0, 1.0))
    return fit_label_model(votes, weights, initial_posteriors, is_labelled)


def _collect_training_rows(
    texts: DataFrame, ensemble: VoterEnsemble, label_model: LabelModel, max_rows: int
) -> pa.Table:
    def build_training_rows(batch: pa.Array) -> pa.Array:
        signals = ensemble.examine(batch)
        order = np.argsort(signals.rows, kind="stable")
        offsets = np.searchsorted(
            signals.rows[order], np.arange(len(batch) + 1)
        ).astype(np.int32)
        features = [
            pa.ListArray.from_arrays(offsets, entries[order])
            for entries in (signals.columns, signals.values)
        ]
        posterior = label_model.posterior(signals.votes)
        return pa.StructArray.from_arrays(
            [posterior, *features], ["posterior", "columns", "values"]
        )

    training_row = apply_in_chunks(build_training_rows, col("text"), _TRAINING_ROW)
    rows = texts.select(xxhash64("text").alias("key"), training_row.alias("row"))
    return (
        rows.dropDuplicates(["key"])
        .orderBy("key")
        .limit(max_rows)
        .select("row.*")
        .toArrow()
    )


def _fit_classifier(
    training_data: pa.Table, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on soft labels.

    Uses Nesterov accelerated gradient descent, with per-weight step sizes derived from an upper bound on the curvature.
    """
    targets = training_data["posterior"].to_numpy()
    columns, values = (
        training_data[name].combine_chunks() for name in ("columns", "values")
    )
    sample_indices = np.arange(len(targets))
    rows = np.concatenate(
        [np.repeat(sample_indices, columns.value_lengths().to_numpy()), sample_indices]
    )
    columns = np.concatenate(
        [columns.flatten().to_numpy(), np.full(len(targets), n_features)]
    )
    values = np.concatenate([values.flatten().to_numpy(), np.ones(len(targets))])

    prior = np.append(np.zeros(n_features), _DEFAULT_BIAS)
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], len(prior)) / 4
        + _L2_PENALTY
    )
    weights = lookahead = prior
    for step in range(_DESCENT_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - targets
        gradient = np.bincount(
            columns, values * errors[rows], len(prior)
        ) + _L2_PENALTY * (lookahead - prior)
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
