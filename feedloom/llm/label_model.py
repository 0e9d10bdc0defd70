"""A generative label model that combines the votes of noisy voters (labelling functions) into a label probability.

Given the true label, each voter fires with its own probability, which may also depend on one other voter. These
dependencies form the tree with maximum mutual information (Chow and Liu, 1968), so redundant voters are not
double-counted. The tree and the probabilities are fitted jointly by expectation maximization. Fitting needs only the
count of each vote pattern, which for ``n`` voters is at most ``2 ** n`` numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_ITERATIONS = 30


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``prior[y]`` is P(label = y), and ``pairs[y, i, j, a, b]`` is
    P(vote i = a, vote j = b | label = y). ``parents[j]`` is the parent of voter ``j``, or ``j`` itself for the root.
    """

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def fire_rates(self) -> np.ndarray:
        """Firing probability by label and voter: false-positive rates in row 0 and recalls in row 1."""
        return np.einsum("yjjab->yjb", self.pairs)[:, :, 1]

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each voter: the probability that the label is 1 when it fires."""
        return self.prior[1] * self.fire_rates[1] / (self.prior @ self.fire_rates)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters after conditioning on the label."""
        rates = self.fire_rates
        covariance = np.einsum(
            "y,yij->ij",
            self.prior,
            self.pairs[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
        )
        stddev = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        voters = np.arange(votes.shape[1])
        pair_probs = self.pairs[:, self.parents, voters]
        conditional = pair_probs / pair_probs.sum(axis=3, keepdims=True)
        marginal = pair_probs.sum(axis=2, keepdims=True)
        probs = np.where((self.parents == voters)[:, None, None], marginal, conditional)
        log_joint = np.log(self.prior)[:, None] + np.log(probs)[
            :, voters, votes[:, self.parents], votes
        ].sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray,
    weights: np.ndarray,
    initial_probs: np.ndarray,
    is_labelled: np.ndarray,
) -> LabelModel:
    """Fit the model to rows of binary ``votes``, where ``weights`` is the document count of each row.

    ``initial_probs`` are the starting probabilities of label 1, which break the symmetry between the labels. Where
    ``is_labelled`` is true, they are known labels and stay fixed.
    """
    posterior = initial_probs
    for _ in range(_ITERATIONS):
        model = _estimate_parameters(
            votes, np.stack([weights * (1 - posterior), weights * posterior])
        )
        posterior = np.where(is_labelled, initial_probs, model.posterior(votes))
    return model


def _estimate_parameters(votes: np.ndarray, weights_by_label: np.ndarray) -> LabelModel:
    num_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    counts = np.stack([(one_hot.T * weights) @ one_hot for weights in weights_by_label])
    counts = (
        counts.reshape(2, num_voters, 2, num_voters, 2).transpose(0, 1, 3, 2, 4)
        + _PSEUDO_COUNT
    )
    pair_probs = counts / counts.sum(axis=(3, 4), keepdims=True)
    totals = weights_by_label.sum(axis=1) + _PSEUDO_COUNT
    prior = totals / totals.sum()
    marginal_product = pair_probs.sum(axis=4, keepdims=True) * pair_probs.sum(
        axis=3, keepdims=True
    )
    mutual_info = np.einsum(
        "y,yijab->ij", prior, pair_probs * np.log(pair_probs / marginal_product)
    )
    return LabelModel(prior, pair_probs, _maximum_spanning_tree(mutual_info))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at voter 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
