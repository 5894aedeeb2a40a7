"""Logistic regression on term counts in excess of those expected for a clean text of the same length."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.label_model import sigmoid
from tillroll.llm.terms import TokenizedTexts

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_L2_PENALTY = 0.1
_TYPICAL_WORDS = 500
# Prior log-odds of a text before training.
_INITIAL_BIAS = -3.0


class TermCounts(NamedTuple):
    """Sparse document-term counts, sorted by ``row`` (text index) then ``term``, plus ``n_words`` for every text."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


def count_terms(texts: pa.Array, terms: list[str]) -> TermCounts:
    """Count term occurrences in each text. ``texts`` must not contain nulls."""
    tokenized = TokenizedTexts(texts)
    return TermCounts(*tokenized.find(terms), tokenized.n_words)


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression classifier over term counts.

    ``usual`` is each term's baseline rate per word in clean texts. ``weights`` holds one coefficient per term, followed
    by the length coefficient and the bias.
    """

    terms: list[str]
    usual: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        counts: TermCounts,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        terms: list[str],
        dropout: float,
    ) -> "TermClassifier":
        """Fit on the counts of ``terms``, with soft labels as ``targets`` and one sample weight per text.

        Each training step masks a ``dropout`` fraction of the term features. This stops the model from relying only on
        the terms that generated the targets, so co-occurring terms gain weight too.
        """
        row, term, count, n_words = counts
        clean_weights = sample_weights * (targets <= 0.5)
        base_rates = np.bincount(term, count * clean_weights[row], len(terms)) / max(
            1, (n_words * clean_weights).sum()
        )
        return cls(
            terms,
            base_rates,
            _train(
                _build_features(counts, base_rates),
                targets,
                sample_weights,
                len(terms),
                dropout,
            ),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability for each text."""
        row, feature, value = _build_features(
            count_terms(texts, self.terms), self.usual
        )
        return sigmoid(np.bincount(row, value * self.weights[feature], len(texts)))


def _build_features(
    counts: TermCounts, base_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format (row, column, value): excess term frequency, log length and intercept."""
    row, term, count, n_words = counts
    rows = np.arange(len(n_words))
    log_excess = np.maximum(
        0, np.log2((1 + count) / (1 + base_rates[term] * n_words[row]))
    )
    return (
        np.concatenate([row, rows, rows]),
        np.concatenate(
            [
                term,
                np.full(len(rows), len(base_rates)),
                np.full(len(rows), len(base_rates) + 1),
            ]
        ),
        np.concatenate(
            [log_excess, np.log1p(n_words / _TYPICAL_WORDS), np.ones(len(rows))]
        ),
    )


def _train(
    features: tuple[np.ndarray, ...],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    n_terms: int,
    dropout: float,
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy with Adam.

    Term weights are non-negative, so no term can lower a score. The length weight and the bias are capped at their
    initial values, so length alone cannot flag a text.
    """
    (row, column, value), rng = features, np.random.default_rng(0)
    initial = np.append(np.zeros(n_terms + 1), _INITIAL_BIAS)
    lower = np.append(initial[:-2], [-np.inf, -np.inf])
    upper = np.append(np.full(n_terms, np.inf), initial[-2:])
    weights = initial
    first_moment = 0.0
    second_moment = 0.0
    for step in range(_TRAINING_STEPS):
        masked_values = value * (
            (column >= n_terms) | (rng.random(len(value)) >= dropout)
        )
        errors = sample_weights * (
            sigmoid(np.bincount(row, masked_values * weights[column], len(targets)))
            - targets
        )
        grad = np.bincount(
            column, masked_values * errors[row], len(weights)
        ) + _L2_PENALTY * (weights - initial)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * np.square(grad)
        update = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights = np.clip(weights - update, lower, upper)
    return weights
