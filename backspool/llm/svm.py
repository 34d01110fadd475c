"""A linear support vector machine for a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_NEWTON_DAMPING = 8.0
# Fraction of labels that can be wrong without flattening the calibration curve.
_LABEL_NOISE_RATE = 0.01


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - y f(x))^2)``.

    Uses the finite Newton method of Keerthi and DeCoste (2005): solve the least-squares problem for the
    current support vectors, line-search towards its solution, and repeat until the objective stops improving.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    labels = np.where(is_positive, 1.0, -1.0)
    # The bias term is effectively unregularised.
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 / 2
            + cost * (np.maximum(1 - labels * (design_matrix @ weights), 0) ** 2).sum()
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        violates_margin = labels * (design_matrix @ weights) < 1
        support_vectors = design_matrix[violates_margin]
        newton_weights = np.linalg.solve(
            np.diag(penalty) + 2 * cost * support_vectors.T @ support_vectors,
            2 * cost * support_vectors.T @ labels[violates_margin],
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**n_halvings
                for n_halvings in range(12)
            ),
            key=objective,
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-9):
            break
        weights = best_weights
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Convert margins to probabilities. By default -1, 0 and 1 map to 0.05, 0.5 and 0.95."""

    slope: float = 3.0
    midpoint: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(self.slope * (margins - self.midpoint) / 2)) / 2

    @classmethod
    def fit(cls, margins: np.ndarray, is_positive: np.ndarray) -> SigmoidCalibrator:
        """Fit Platt scaling by grid search, regularised towards the defaults so that small samples have little effect."""

        def loss(calibrator: SigmoidCalibrator) -> float:
            log_loss = -np.log(
                _LABEL_NOISE_RATE
                + np.where(is_positive, calibrator(margins), 1 - calibrator(margins))
            ).sum()
            return log_loss + _NEWTON_DAMPING * (
                np.log(calibrator.slope / cls.slope) ** 2 + calibrator.midpoint**2
            )

        slopes = np.geomspace(0.75, 12, 17).tolist()
        midpoints = np.linspace(-1, 1, 41).tolist()
        return min(
            (cls(slope, midpoint) for slope in slopes for midpoint in midpoints),
            key=loss,
        )
