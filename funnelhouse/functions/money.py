"""Exact arithmetic on euro amounts.

Amounts are stored as doubles with cent precision. A floating-point sum depends on task completion
order, so totals are computed in decimal cents and converted to euros at the end. A precision of
38 digits is enough for any total of the amounts that the feeds allow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column

_CENTS_TYPE = "decimal(38, 0)"


def to_cents(euros: ColumnOrName = "amount_eur") -> Column:
    """Convert euros to whole cents as a double, for comparison or grouping."""
    return F.rint(as_column(euros) * 100)


def to_euros(cents: ColumnOrName) -> Column:
    """Convert cents to euros."""
    return as_column(cents).cast("double") / 100


def sum_cents(euros: ColumnOrName = "amount_eur") -> Column:
    """Sum euro amounts as cents, which can be re-aggregated; null if there are no amounts."""
    cents = to_cents(euros)
    # Casting a double to decimal goes through a string. Casting via long is much faster.
    return F.sum(
        F.coalesce(cents.try_cast("long").cast(_CENTS_TYPE), cents.cast(_CENTS_TYPE))
    )


def sum_euros(euros: ColumnOrName = "amount_eur") -> Column:
    """Sum euro amounts exactly to the cent; null if there are no amounts."""
    return to_euros(sum_cents(euros))


def round_to_cents(euros: ColumnOrName) -> Column:
    """Round a euro amount to the cent, removing the floating-point error of adding two amounts."""
    return to_euros(to_cents(euros))
