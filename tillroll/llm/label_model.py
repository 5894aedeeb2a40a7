"""Generative label model for noisy, correlated labelling functions (LFs) over two classes (Ratner et al., 2016).

Given the class, each LF depends on at most one other. Dependencies are learnt as the tree that maximises conditional
mutual information (Chow and Liu, 1968), so that correlated LFs are not double-counted. Expectation maximisation fits
the model to the counts of distinct vote patterns, optionally using ground-truth labels.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 60
_SMOOTHING = 0.25
# Ignore weaker within-class correlations: modelling them could absorb the agreement that identifies the class.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Binary label model over the votes of labelling functions.

    ``joint[c, a, b, i, j]`` is the probability, given class c, that LF i outputs a and LF j outputs b (1 = vote,
    0 = abstain). ``parents`` holds the index of each LF's parent, or its own index for a root. ``says`` is the class
    each LF votes for, and ``prior`` is the class prior.
    """

    says: np.ndarray
    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        polarity: np.ndarray,
        n_unlabelled: np.ndarray,
        n_labelled: np.ndarray,
    ) -> "LabelModel":
        """Fit on vote patterns (rows), given each pattern's unlabelled count and labelled counts per class."""
        vote_margin = votes @ np.where(polarity, 1.0, -1.0)
        posterior = np.select([vote_margin > 1, vote_margin == 1], [0.95, 0.5], 0.02)
        # Without labels to anchor the classes, a dependency between opposing LFs would explain away a single vote.
        allowed_edges = (polarity[:, None] == polarity) | n_labelled.any()
        for _ in range(_ITERATIONS):
            # Propagate labels to unlabelled texts with the same vote pattern, which would otherwise outweigh them.
            posterior = (posterior + n_labelled[:, 1]) / (1 + n_labelled.sum(1))
            weights = n_labelled + n_unlabelled[:, None] * np.stack(
                [1 - posterior, posterior], axis=1
            )
            prior = (weights.sum(0) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
            joint = np.stack(
                [
                    _joint_probabilities(votes, class_weights)
                    for class_weights in weights.T
                ]
            )
            model = cls(
                polarity,
                prior,
                joint,
                _build_dependency_forest(prior, joint, allowed_edges),
            )
            posterior = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it votes. Not meaningful for an LF that never voted."""
        vote_probs = self.prior[:, None] * _vote_rates(self.joint)
        return np.where(self.says, vote_probs[1], vote_probs[0]) / vote_probs.sum(0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations within each class."""
        return _correlations(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for lf, parent in enumerate(self.parents):
            joint = self.joint[:, :, :, lf, parent]
            conditional = (
                joint.sum(2, keepdims=True).repeat(2, 2)
                if parent == lf
                else joint / joint.sum(1, keepdims=True)
            )
            log_odds += np.log(conditional[1] / conditional[0])[
                votes[:, lf].astype(int), votes[:, parent].astype(int)
            ]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _joint_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the pairwise joint probabilities of LF outputs from weighted vote patterns.

    Smoothing adds one pseudo-observation with independent votes, so it does not correlate LFs that always abstain.
    """
    indicators = np.stack([1.0 - votes, 1.0 * votes])
    marginals = (weights @ indicators + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
    counts = np.array(
        [
            [(first.T * weights) @ second for second in indicators]
            for first in indicators
        ]
    )
    return (counts + marginals[:, None, :, None] * marginals[None, :, None, :]) / (
        weights.sum() + 1
    )


def _vote_rates(joint: np.ndarray) -> np.ndarray:
    return joint[:, 1].sum(1)[:, :, 0]


def _correlations(joint: np.ndarray) -> np.ndarray:
    rates = _vote_rates(joint)
    stddevs = np.sqrt(rates * (1 - rates))
    return (joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]) / (
        stddevs[:, :, None] * stddevs[:, None, :]
    )


def _build_dependency_forest(
    prior: np.ndarray, joint: np.ndarray, allowed_edges: np.ndarray
) -> np.ndarray:
    """Build a maximum spanning forest over sufficiently correlated pairs and return each LF's parent."""
    marginal_product = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    mutual_info = np.tensordot(
        prior, (joint * np.log(joint / marginal_product)).sum((1, 2)), 1
    )
    mutual_info[
        ~allowed_edges | (np.abs(_correlations(joint)).max(0) < _MIN_CORRELATION)
    ] = 0
    parents = np.arange(len(mutual_info))
    gains = np.zeros(len(mutual_info))
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        lf = np.where(unvisited, gains, -1).argmax()
        unvisited[lf] = False
        improved = unvisited & (mutual_info[lf] > gains)
        parents[improved], gains[improved] = lf, mutual_info[lf, improved]
    return parents
