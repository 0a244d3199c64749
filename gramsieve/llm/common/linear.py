"""Logistic regression on the sparse features of a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gramsieve.llm.common.tasks import lengths_to_offsets, concat_ranges

_LBFGS_HISTORY_SIZE = 6
_MAX_STEPS = 60
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(targets: np.ndarray) -> float:
    """Return the Laplace-smoothed log-odds of label 1, or zero if there are no targets."""
    return float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: per-row entry counts (``lengths``) with flat ``columns`` and ``values`` arrays."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Build a sparse matrix from the non-zero entries of a dense one."""
        rows, columns = np.nonzero(matrix)
        return cls(
            np.bincount(rows, minlength=len(matrix)),
            columns,
            matrix[rows, columns],
            matrix.shape[1],
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each row's entries, followed by the total entry count."""
        return lengths_to_offsets(self.lengths)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by boolean mask or index array."""
        entry_idx = concat_ranges(self.offsets[:-1][rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows],
            self.columns[entry_idx],
            self.values[entry_idx],
            self.n_columns,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        products = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        products[non_empty] = np.add.reduceat(
            vector[self.columns] * self.values, self.offsets[:-1][non_empty]
        )
        return products

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, self.n_columns
        )


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features.times(self.weights) + self.bias


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    penalty: float,
    row_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression by minimising the summed cross-entropy plus ``penalty / 2`` times the squared weights.

    Targets may be probabilities. The bias is regularised towards the smoothed prior, so the model is finite even
    with one class or no rows.
    """
    prior = prior_log_odds(targets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.times(params) + params[-1] + prior
        residuals = row_weights * (sigmoid(log_odds) - targets)
        loss = np.sum(row_weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        gradient = np.append(features.transposed_times(residuals), residuals.sum())
        return (
            loss + penalty / 2 * _inner_product(params, params),
            gradient + penalty * params,
        )

    fitted_params = _minimise_lbfgs(objective, np.zeros(features.n_columns + 1))
    return LinearModel(fitted_params[:-1], fitted_params[-1] + prior)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_STEPS):
        step = _quasi_newton_step(gradient, history)
        if -_inner_product(step, gradient) <= _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * _inner_product(
            step, gradient
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(
            _inner_product(param_delta, step) / _inner_product(param_delta, grad_delta)
        )
        step -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step *= _inner_product(param_delta, grad_delta) / _inner_product(
            grad_delta, grad_delta
        )
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (
            alpha
            - _inner_product(grad_delta, step) / _inner_product(param_delta, grad_delta)
        ) * param_delta
    return step


def _inner_product(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike the @ operator, einsum starts no BLAS threads that would compete with Spark's.
    return float(np.einsum("i,i", left, right))
