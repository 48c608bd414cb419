"""Semantic layer of composable dimensions and measures over the warehouse.

>>> explore(warehouse, "dim_users", ["country"], ["users_count", "total_amount_eur"])
"""

from funnelhouse.semantic.fields import (
    Aggregation,
    DerivedDimension,
    DerivedMeasure,
    Dimension,
    Measure,
    average,
    where,
)

__all__ = [
    "Aggregation",
    "DerivedDimension",
    "DerivedMeasure",
    "Dimension",
    "Measure",
    "average",
    "where",
]
