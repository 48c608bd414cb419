"""Row-level views for drilling down to the records behind a metric.

These joins preserve the fact table's grain, so rows cannot be pre-aggregated before the shuffle.
Hot keys and null user IDs are salted to mitigate skew instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.joins import salted_join

PROFILE_COLUMNS = ("signup_at", "country", "device", "marketing_channel")


def join_facts_with_users(
    facts: DataFrame, users: DataFrame, user_columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Left join facts to user attributes, which are null for null or unmatched user IDs."""
    return salted_join(
        facts, users.select("user_id", *user_columns), ["user_id"], "left"
    )


def join_users_with_facts(
    users: DataFrame, facts: DataFrame, flag_col: str
) -> DataFrame:
    """Left join users to their fact rows, setting ``flag_col`` to true on matched rows.

    A user without facts gets one row with ``flag_col`` set to false. Unmatched facts are dropped.
    """
    joined = salted_join(
        facts.withColumn(flag_col, F.lit(True)), users, ["user_id"], "right"
    )
    fact_columns = (name for name in facts.columns if name != "user_id")
    return joined.select(
        *users.columns, F.col(flag_col).isNotNull().alias(flag_col), *fact_columns
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns (nulls last) for determinism."""
    sort_keys = [F.asc_nulls_last(name) for name in df.columns]
    first_rows = df.orderBy(*sort_keys).limit(num_rows)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )
