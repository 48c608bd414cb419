"""Logistic regression with a penalty on the logit difference between paired inputs."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200
# A weak prior that positives are rare. It determines the bias when there are no training examples.
_BIAS_PRIOR, _BIAS_RIDGE = -2.0, 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of small integers in coordinate (COO) format, with a weight per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    width: int

    @classmethod
    def of(
        cls,
        entries: Sequence[tuple[list[int], list[int]]],
        weights: Sequence[float],
        width: int,
    ) -> "SparseRows":
        """Build a matrix from two lists of column indices per row.

        Each occurrence of an index adds 1 if it is in the first list and -1 if it is in the second.
        """
        counters = [Counter(positive_cols) for positive_cols, _ in entries]
        for row, (_, negative_cols) in zip(counters, entries, strict=True):
            row.subtract(negative_cols)
        return cls(
            np.repeat(
                np.arange(len(counters)), np.array([len(row) for row in counters], int)
            ),
            np.array([column for row in counters for column in row], int),
            np.array([value for row in counters for value in row.values()], float),
            np.array(weights, float),
            width,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], len(self.weights)
        )

    def gather(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)

    def diagonal(self, row_weights: np.ndarray) -> np.ndarray:
        """Return each column's sum of squares, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values**2 * row_weights[self.rows], self.width
        )


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pairs: SparseRows,
    prior: np.ndarray,
    ridge: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias minimising log loss, a ridge penalty and squared logit differences.

    Each row of ``pairs`` is the difference between two paired inputs. The ridge penalty shrinks the
    weights towards ``prior``. The loss is convex and is minimised with damped Newton steps. Raises
    ``ArithmeticError`` if it does not converge.
    """
    ridge, prior = np.r_[ridge, _BIAS_RIDGE], np.r_[prior, _BIAS_PRIOR]

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return examples.times(params) + params[-1]

    def sum_gradient_terms(per_example: np.ndarray, params: np.ndarray) -> np.ndarray:
        pair_term = pairs.gather(2 * pairs.weights * pairs.times(params))
        return (
            np.r_[examples.gather(per_example) + pair_term, per_example.sum()]
            + ridge * params
        )

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        penalty = (
            pairs.weights @ pairs.times(params) ** 2 + ridge @ (params - prior) ** 2 / 2
        )
        return examples.weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

    params = np.zeros_like(prior)
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(compute_logits(params) / 2)) / 2
        gradient = (
            sum_gradient_terms(examples.weights * (probabilities - labels), params)
            - ridge * prior
        )
        curvature = examples.weights * probabilities * (1 - probabilities)
        hessian_diag = np.r_[
            examples.diagonal(curvature) + pairs.diagonal(2 * pairs.weights),
            curvature.sum(),
        ]
        step = _solve_conjugate_gradient(
            lambda v, curvature=curvature: sum_gradient_terms(
                curvature * compute_logits(v), v
            ),
            gradient,
            hessian_diag + ridge,
        )
        current_loss = compute_loss(params)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return params[:-1], float(params[-1])
        while compute_loss(params - step) > current_loss - 1e-4 * (gradient @ step):
            step = step / 2
        params = params - step
    raise ArithmeticError(
        f"the regression has not settled after {_MAX_ITERATIONS} steps"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve for a Newton step using Jacobi-preconditioned conjugate gradients."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(len(rhs)):
        if norm_sq <= 1e-6 * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution
