"""Ratios, plus confidence intervals and significance tests for conversion rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole``, or null instead of raising an error when ``whole`` is 0."""
    return F.try_divide(part, whole)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null when ``whole`` is 0."""
    return F.try_divide(as_column(part) * 100.0, whole)


def signed_log(value: ColumnOrName) -> Column:
    """Apply a monotonic log transform that is defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_exp(value: ColumnOrName) -> Column:
    """Apply the inverse of :func:`signed_log`."""
    return F.signum(value) * F.expm1(F.abs(value))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a rate.

    Unlike the normal approximation, it stays within [0, 1] for small samples. The lower bound is
    exactly 0 with no successes, and the upper bound is exactly 1 with no failures.
    """
    denominator = trials + z * z
    centre = (successes + z * z / 2) / denominator
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4) / denominator
    lower = F.when(successes == 0, 0.0).otherwise(centre - margin)
    upper = F.when(successes == trials, 1.0).otherwise(centre + margin)
    return lower, upper


def two_proportion_z(
    successes: Column, trials: Column, base_successes: Column, base_trials: Column
) -> Column:
    """Return the pooled z statistic against a baseline rate; null if the pooled rate is 0 or 1."""
    pooled_rate = (successes + base_successes) / (trials + base_trials)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / trials + 1 / base_trials)
    )
    return ratio(successes / trials - base_successes / base_trials, standard_error)
