"""Change data capture between two warehouse runs, for systems that replicate the user table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_user_changes(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = ("kyc_status", "total_amount_eur"),
) -> DataFrame:
    """Return the users inserted or updated in ``new``, with old and new values of ``columns``.

    ``changed_columns`` lists every column that differs under null-safe comparison, and is null for
    inserts. ``user_id`` must be unique in both inputs.
    """

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("user_id", F.struct(*new.columns).alias(alias))

    is_insert = F.col("old").isNull()
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in new.columns
    )
    return (
        to_struct(new, "new")
        .join(to_struct(old, "old"), "user_id", "left")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "user_id",
            F.when(is_insert, "insert").otherwise("update").alias("change_type"),
            F.when(~is_insert, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            *(
                F.col(side)[c].alias(f"{side}_{c}")
                for c in columns
                for side in ("old", "new")
            ),
        )
    )
