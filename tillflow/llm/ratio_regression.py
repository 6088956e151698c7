"""Logistic regression on binary features scaled by their naive Bayes log-count ratios."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tillflow.llm.training import minimize, sigmoid

_SMOOTHING_ALPHA = 1.0
_BIAS_PENALTY = 1e-2
_CV_FOLDS = 3
_CV_LOSS_TOLERANCE = 1.05
# G statistic corresponding to a p-value of about 1e-6.
_SIGNIFICANCE_THRESHOLD = 24.0


@dataclass(frozen=True)
class Examples:
    """Training texts with their ``labels``, sample ``weights`` and weighted per-class n-gram ``totals``.

    ``blocks`` stores a sparse binary matrix with ``n_features`` columns in coordinate (COO) format. Each block is a
    pair of arrays (text indexes, feature indexes) covering a small batch of texts.
    """

    labels: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    n_features: int

    def only(self, feature_mask: np.ndarray) -> "Examples":
        return replace(
            self,
            blocks=[
                (rows[feature_mask[cols]], cols[feature_mask[cols]])
                for rows, cols in self.blocks
            ],
        )

    def sums_by_text(self, values: np.ndarray) -> np.ndarray:
        size = len(self.labels)
        return sum(
            (np.bincount(rows, values[cols], size) for rows, cols in self.blocks),
            np.zeros(size),
        )

    def sums_by_feature(self, values: np.ndarray) -> np.ndarray:
        size = self.n_features
        return sum(
            (np.bincount(cols, values[rows], size) for rows, cols in self.blocks),
            np.zeros(size),
        )


def fit_weights(
    examples: Examples, min_g_statistic: float, penalties: Sequence[float]
) -> tuple[np.ndarray, float]:
    """Fit the model with balanced class weights and return the log-odds coefficients and the bias.

    Selects the strongest penalty whose cross-validation loss is close to the best. Feature selection and log-count
    ratios are recomputed within each fold.
    """
    penalties = sorted(penalties, reverse=True)
    fold_ids = np.arange(len(examples.labels)) % _CV_FOLDS
    balanced_weights = _balance_class_weights(examples.labels, examples.weights)
    cv_losses = np.zeros(len(penalties))
    for fold in range(_CV_FOLDS if len(penalties) > 1 else 0):
        models = _fit_regularization_path(
            examples, examples.weights * (fold_ids != fold), min_g_statistic, penalties
        )
        log_odds = np.array(
            [
                bias + examples.sums_by_text(coefficients)
                for coefficients, bias in models
            ]
        )
        cv_losses += _log_losses(log_odds, examples.labels) @ (
            balanced_weights * (fold_ids == fold)
        )
    selected_penalty = penalties[
        np.argmax(cv_losses <= _CV_LOSS_TOLERANCE * cv_losses.min())
    ]
    return next(
        _fit_regularization_path(
            examples, examples.weights, min_g_statistic, [selected_penalty]
        )
    )


def g_statistic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic of each column of per-class ``counts`` against the proportions in ``totals``."""
    expected = counts.sum(axis=0) * (totals / max(totals.sum(), 1))[:, None]
    return 2 * np.sum(
        counts * np.log(np.maximum(counts, 1e-12) / np.maximum(expected, 1e-12)), axis=0
    )


def _fit_regularization_path(
    examples: Examples,
    sample_weights: np.ndarray,
    min_g_statistic: float,
    penalties: Sequence[float],
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield one model per penalty, fitted with ``sample_weights`` and warm-started from the previous model."""
    labels = examples.labels
    balanced_weights = _balance_class_weights(examples.labels, sample_weights)
    counts = np.stack(
        [
            examples.sums_by_feature(sample_weights * (labels == label))
            for label in (0, 1)
        ]
    )
    frequencies = (counts + _SMOOTHING_ALPHA) / (
        examples.totals[:, None] + _SMOOTHING_ALPHA
    )
    g_scores = g_statistic(counts, examples.totals)
    # Scaling a feature down by a factor of k multiplies the effective penalty on its weight by k squared.
    shrinkage = np.exp(np.maximum(_SIGNIFICANCE_THRESHOLD - g_scores, 0) / 4)
    scales = (
        np.log(frequencies[1] / frequencies[0])
        / shrinkage
        * (g_scores >= min_g_statistic)
    )
    examples = examples.only(scales != 0)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[-1] + examples.sums_by_text(params[:-1] * scales)
        residuals = balanced_weights * (sigmoid(log_odds) - labels)
        gradient = np.append(
            scales * examples.sums_by_feature(residuals), residuals.sum()
        )
        return float(balanced_weights @ _log_losses(log_odds, labels)), gradient

    params = np.zeros(examples.n_features + 1)
    for penalty in penalties:
        params = minimize(
            compute_loss_and_gradient,
            params,
            np.append(np.full(examples.n_features, penalty), _BIAS_PENALTY),
        )
        yield params[:-1] * scales, float(params[-1])


def _log_losses(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - labels * log_odds


def _balance_class_weights(
    labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    return (
        sample_weights
        * sample_weights.sum()
        / np.maximum(2 * np.bincount(labels, sample_weights, 2), 1e-12)[labels]
    )
