"""Dimension and measure types used to define an explore.

A *view* is a warehouse table with its named fields. An expression is a SQL string or a ``Column``
over a single view. It can reference the table's columns and the view's named dimensions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.statistics import ratio

Expression = str | Column
# Formats a value for display, e.g. ``labels.euro_label``.
DisplayFormatter = Callable[[Column], Column]


def to_column(expression: Expression) -> Column:
    """Convert a SQL string to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


@dataclass(frozen=True, eq=False)
class Dimension:
    """A row-level expression over a single view, used for grouping or filtering.

    ``values_per_user`` is an optional estimate of the maximum cardinality per user. It is an
    optimization hint that allows hot key detection to be skipped and never affects results.
    """

    name: str
    view: str
    expression: Expression
    values_per_user: int | None = None
    display: DisplayFormatter | None = None


@dataclass(frozen=True, eq=False)
class DerivedDimension:
    """A dimension computed from other dimensions, which may belong to different views."""

    name: str
    inputs: Sequence["str | Dimension | DerivedDimension"]
    formula: Callable[..., Column]
    display: DisplayFormatter | None = None


class Aggregation(Enum):
    """A measure's aggregate function. Nulls are ignored; only counts return 0 for empty input."""

    COUNT = auto()
    SUM = auto()
    SUM_EUROS = auto()
    MIN = auto()
    MAX = auto()
    DISTINCT_USERS = auto()
    DISTINCT_VALUES = auto()


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over a single view, optionally filtered by the ``only`` predicate.

    ``COUNT`` and ``DISTINCT_USERS`` do not require an expression.
    """

    name: str
    view: str
    aggregation: Aggregation
    expression: Expression = "1"
    only: Expression | None = None
    display: DisplayFormatter | None = None

    def value(self) -> Column:
        """Return the row-level input to the aggregation, which is null for excluded rows."""
        value = to_column(self.expression)
        if self.aggregation is Aggregation.DISTINCT_USERS:
            value = F.when(F.col("user_id").isNotNull(), value)
        return value if self.only is None else F.when(to_column(self.only), value)


@dataclass(frozen=True, eq=False)
class DerivedMeasure:
    """A measure computed from other measures after aggregation, such as a rate."""

    name: str
    inputs: Sequence["str | Measure | DerivedMeasure"]
    formula: Callable[..., Column]
    display: DisplayFormatter | None = None


AnyDimension = str | Dimension | DerivedDimension
AnyMeasure = str | Measure | DerivedMeasure


def where(view: str, condition: Expression) -> Dimension:
    """Create a row filter for a single view."""
    return Dimension("filter", view, condition)


def average(
    name: str,
    view: str,
    expression: Expression,
    sum_agg: Aggregation = Aggregation.SUM,
    display: DisplayFormatter | None = None,
) -> DerivedMeasure:
    """Create a mean measure that skips nulls. Use ``sum_agg=Aggregation.SUM_EUROS`` for amounts."""
    inputs = [
        Measure(name, view, agg, expression) for agg in (sum_agg, Aggregation.COUNT)
    ]
    return DerivedMeasure(name, inputs, ratio, display)
