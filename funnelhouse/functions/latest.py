"""Aggregates for the latest non-null value of a changing attribute, such as a user's KYC status.

The value is selected as the maximum of a sortable struct. This needs no sorted input, supports
partial aggregation before the shuffle, and can be merged with an earlier load or micro-batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column


def latest_observation(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the group's latest non-null ``value`` as a struct ``(undated, time, value)``.

    A null timestamp sorts as the latest, and ties are broken by the greatest value. Use ``max`` to
    merge several of these structs.
    """
    value, time = as_column(value), as_column(time)
    observation = F.struct(
        time.isNull().alias("undated"), time.alias("time"), value.alias("value")
    )
    return F.max(F.when(value.isNotNull(), observation))


def latest_value(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the value of the group's :func:`latest_observation`, or null if there is none."""
    return latest_observation(value, time)["value"]
