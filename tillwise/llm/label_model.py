"""A generative model that estimates the probability of a latent label from noisy labelling function (LF) votes.

Given the label, each LF depends on at most one other. The dependency forest maximises conditional mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. The forest and the firing rates
are estimated jointly by expectation-maximisation over a histogram of vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Smoothing weight that shrinks firing rates with few observations towards a coarser estimate.
_PSEUDO_COUNT = 1.0
_EPSILON = 1e-12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, LF, parent's vote]`` is the probability that an LF fires; ``parents`` is -1 for a root.
    For diagnostics, ``accuracies`` holds the probability of label 1 given that an LF fires, and ``correlations``
    holds the pairwise LF correlations within a label, averaged over the labels.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label (rows) and each 0/1 vote pattern (columns)."""
        firing_rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_priors = np.log([[1 - self.prevalence], [self.prevalence]])
        return log_priors + np.log(np.where(votes, firing_rates, 1 - firing_rates)).sum(
            axis=2
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        negative, positive = self.log_joint(votes)
        return sigmoid(positive - negative)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_probs: np.ndarray,
    max_iterations: int = 100,
) -> LabelModel:
    """Fit a label model to patterns of 0/1 ``votes``, weighted by ``counts``.

    ``labels`` holds each pattern's true label, or NaN if unknown. Known labels stay fixed, and the rest are
    initialised from ``initial_probs``. Dependencies between LFs can explain away the agreement that identifies
    the label, so edges are added one at a time, as long as each improves the likelihood by more than its BIC
    penalty and none turns agreement between two reliable LFs into evidence against the label.
    """

    def run_em(max_edges: int) -> tuple[float, LabelModel]:
        probs = np.where(np.isnan(labels), initial_probs, labels)
        for _ in range(max_iterations):
            model = _m_step(
                votes, np.stack([counts * (1 - probs), counts * probs]), max_edges
            )
            previous_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.abs(probs - previous_probs).max(initial=0) < 1e-4:
                break
        masked_log_joint = np.where(
            [labels != 1, labels != 0], model.log_joint(votes), -np.inf
        )
        return (
            counts @ np.logaddexp(*masked_log_joint)
            - max_edges * np.log(counts.sum() + 2),
            model,
        )

    best_score, best_model = run_em(0)
    is_reliable = best_model.accuracies > max(0.5, best_model.prevalence)
    for max_edges in range(1, votes.shape[1]):
        score, model = run_em(max_edges)
        if score <= best_score or _reverses_agreement(
            model, is_reliable, votes, counts
        ):
            break
        best_score, best_model = score, model
    return best_model


def _reverses_agreement(
    model: LabelModel, is_reliable: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> bool:
    """Check whether label 1 is less likely than its prior when a reliable LF and its reliable parent both fire."""
    both_fired = votes * _parent_votes(votes, model.parents)
    lift = (counts * (model.posterior(votes) - model.prevalence)) @ both_fired
    return bool(np.any((lift < 0) & is_reliable & is_reliable[model.parents]))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _m_step(votes: np.ndarray, weights: np.ndarray, max_edges: int) -> LabelModel:
    """Estimate the model parameters from ``weights[label]``, the expected row count of each vote pattern."""
    states = np.stack([1 - votes, votes]).astype(np.float64)
    joint_counts = np.array(
        [
            [[(a * weight[:, None]).T @ b for b in states] for a in states]
            for weight in weights
        ]
    )
    totals = weights.sum(axis=1)
    fired = weights @ votes
    parents = _dependency_forest(joint_counts, totals, max_edges)

    overall_rates = (fired.sum(axis=0) + 0.5) / (totals.sum() + 1)
    label_rates = (fired + _PSEUDO_COUNT * overall_rates) / (
        totals[:, None] + _PSEUDO_COUNT
    )
    parent_votes = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes * (parent_votes == v)) + _PSEUDO_COUNT * label_rates)
        / (weights @ (parent_votes == v) + _PSEUDO_COUNT)
        for v in (0, 1)
    ]
    cov = (
        joint_counts[:, 1, 1]
        - fired[:, :, None] * fired[:, None, :] / (totals[:, None, None] + _EPSILON)
    ).sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(cov), _EPSILON))
    prevalence = (totals[1] + 0.5) / (totals.sum() + 1)
    accuracies = (fired[1] + _PSEUDO_COUNT * prevalence) / (
        fired.sum(axis=0) + _PSEUDO_COUNT
    )
    rates = np.clip(np.stack(rates, axis=2), _EPSILON, 1 - _EPSILON)
    return LabelModel(prevalence, parents, rates, accuracies, cov / np.outer(std, std))


def _dependency_forest(
    joint_counts: np.ndarray, label_totals: np.ndarray, max_edges: int
) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest, pruned to its ``max_edges`` strongest edges.

    ``joint_counts`` is indexed by ``[label, vote of i, vote of j, i, j]``.
    """
    expected = joint_counts.sum(axis=2, keepdims=True) * joint_counts.sum(
        axis=1, keepdims=True
    )
    expected /= label_totals.reshape(-1, 1, 1, 1, 1) + _EPSILON
    gains = (
        joint_counts * np.log((joint_counts + _EPSILON) / (expected + _EPSILON))
    ).sum(axis=(0, 1, 2))
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    parents[np.argsort(-best_gains)[max_edges:]] = -1
    return parents
