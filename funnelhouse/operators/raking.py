"""Proportional fitting (raking) of a small contingency table stored in a single row.

Alternating row and column scaling can take tens of thousands of iterations when the table is
nearly block-diagonal. Newton's method on the log column factors converges to the same solution in
a few dozen.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOLERANCE = 1e-13
_MAX_STEPS = 200


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def rake(table: Column, row_totals: Column, column_totals: Column) -> Column:
    """Scale the rows and columns of ``table`` to match the given marginal totals.

    ``table`` must be an array of rows of positive numbers, and both sets of totals must have the
    same sum. The job fails if the fit does not converge.
    """

    def fit_rows(matrix: Column) -> Column:
        def scale_row(row: Column, target: Column) -> Column:
            return F.transform(row, lambda cell: cell / array_sum(row) * target)

        return F.zip_with(matrix, row_totals, scale_row)

    def has_converged(matrix: Column) -> Column:
        errors = F.transform(
            column_totals, lambda target, j: _column_sum(matrix, j) / target - 1
        )
        return F.forall(errors, lambda error: F.abs(error) <= _TOLERANCE)

    def iterate(matrix: Column, _: Column) -> Column:
        def scale_columns(factors: Column) -> Column:
            return F.transform(
                matrix, lambda row: F.zip_with(row, factors, lambda a, b: a * b)
            )

        direction = _solve_gauss_jordan(_newton_equations(matrix, column_totals))
        updated = fit_rows(_let(_let(direction, _damped_factors), scale_columns))
        return F.when(has_converged(matrix), matrix).otherwise(updated)

    def validate(matrix: Column) -> Column:
        failure = F.raise_error(
            F.lit(f"raking has not settled after {_MAX_STEPS} steps")
        )
        return F.when(has_converged(matrix), matrix).otherwise(failure)

    return F.aggregate(
        F.array_repeat(F.size(table), _MAX_STEPS), fit_rows(table), iterate, validate
    )


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), fn)[0]


def _column_sum(matrix: Column, column_index: Column) -> Column:
    return array_sum(F.transform(matrix, lambda row: row[column_index]))


def _newton_equations(matrix: Column, targets: Column) -> Column:
    """Build the augmented matrix for a Newton step.

    Each row holds the derivatives of one column total with respect to the log factors, followed by
    its residual. Scaling all columns equally has no effect, so the Jacobian is singular. Adding a
    constant to each entry makes the solution unique.
    """

    def build_equation(target: Column, j: Column) -> Column:
        def compute_coefficient(_: Column, k: Column) -> Column:
            cross_terms = F.transform(
                matrix, lambda row: row[j] * row[k] / array_sum(row)
            )
            diagonal_term = F.when(j == k, _column_sum(matrix, j)).otherwise(0.0)
            return diagonal_term - array_sum(cross_terms) + F.array_min(targets)

        return F.array_append(
            F.transform(targets, compute_coefficient), target - _column_sum(matrix, j)
        )

    return F.transform(targets, build_equation)


def _solve_gauss_jordan(equations: Column) -> Column:
    """Solve a positive definite linear system by Gauss-Jordan elimination."""

    def eliminate(rows: Column, pivot: Column) -> Column:
        def reduce_row(row: Column, index: Column) -> Column:
            multiplier = F.when(
                index != pivot, row[pivot] / rows[pivot][pivot]
            ).otherwise(0.0)
            return F.zip_with(row, rows[pivot], lambda a, b: a - multiplier * b)

        return F.transform(rows, reduce_row)

    diagonal = _let(
        equations, lambda rows: F.aggregate(_indices(rows), rows, eliminate)
    )
    return F.transform(diagonal, lambda row, index: F.element_at(row, -1) / row[index])


def _indices(values: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - 1)


def _damped_factors(direction: Column) -> Column:
    """Return scale factors for a Newton step, damped logarithmically to guarantee improvement."""
    step_range = F.array_max(direction) - F.array_min(direction)
    damping = F.coalesce(F.try_divide(F.log1p(step_range), step_range), F.lit(1.0))
    return F.transform(direction, lambda delta: F.exp(delta * damping))
