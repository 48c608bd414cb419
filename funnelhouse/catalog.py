"""Registry of the built-in queries and their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_PACKAGES = ("warehouse", "plans", "semantic", "reports", "streaming", "learning")
# These queries return a warehouse table, so their SQL definition is named after that table.
_QUERY_TO_TABLE = {
    "build_dim_users": "dim_users",
    "build_fct_transactions": "fct_transactions",
    "build_fct_funnel": "fct_funnel",
    "upsert_first_step_events": "first_step_events",
}
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def all_queries() -> dict[str, Query]:
    """Return all public ``queries`` module functions by name. Each takes ``(spark, data_dir)``."""
    modules = (
        import_module(f"funnelhouse.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def stores_output(query: Query) -> bool:
    """Return whether the query writes tables and therefore accepts an ``output_dir``."""
    return "output_dir" in inspect.signature(query).parameters


def sql_definition(name: str) -> str | None:
    """Load the SQL for a query or table from its package's ``sql`` directory, or return None.

    These files define each query's expected result in plain DuckDB SQL over the landed tables and
    are not designed to scale. Tests validate the Spark code against them. An ``{{ other }}``
    placeholder expands to the named definition as a subquery.
    """
    file_name = f"{_QUERY_TO_TABLE.get(name, name)}.sql"
    for package in (*_QUERY_PACKAGES, "sources"):
        sql_file = resources.files(f"funnelhouse.{package}") / "sql" / file_name
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(_subquery, sql_file.read_text(encoding="utf-8"))
    return None


def _subquery(include: re.Match) -> str:
    definition = sql_definition(include[1])
    if definition is None:
        raise FileNotFoundError(f"no SQL definition named {include[1]}")
    return f"(\n{definition})"
