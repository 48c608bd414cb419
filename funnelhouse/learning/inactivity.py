"""Churn model that predicts which recently active users will stop transacting."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import explode_rows, present
from funnelhouse.functions.times import day_of, start_of_day
from funnelhouse.learning.chances import fit_and_score
from funnelhouse.sources.scratch import materialize

HISTORY_DAYS = 90
HORIZON_DAYS = 30

_L2_PENALTY = 2.0


def inactivity_risk(
    transactions: DataFrame, train_cutoff: date, test_cutoff: date
) -> DataFrame:
    """Score the 30-day inactivity risk of users active in the 90 days before each cutoff.

    The model is fitted on the train cutoff only. The features are transaction recency, frequency
    and history length, all computed from data before the row's own cutoff.
    """
    if test_cutoff < train_cutoff + timedelta(HORIZON_DAYS):
        raise ValueError("the train outcomes must be known by the test cutoff")
    histories_df = materialize(
        _build_user_histories(
            transactions, {"train": train_cutoff, "test": test_cutoff}
        )
    )
    feature_cols = ("recency_days", "span_days", "transactions_90d", "transactions_30d")
    features = array_to_vector(F.array(*map(F.log1p, feature_cols)))
    features_df = histories_df.withColumns({"features": features, "weight": F.lit(1)})
    scored_df = fit_and_score(
        features_df,
        features_df.where(F.col("split") == "train"),
        "inactive",
        _L2_PENALTY,
    )
    return scored_df.select(
        "split", "user_id", "transactions_90d", "recency_days", "inactive", "score"
    )


def _build_user_histories(
    transactions: DataFrame, cutoffs: dict[str, date]
) -> DataFrame:
    days_before_cutoff = F.col("days_before_cutoff")
    in_history = days_before_cutoff.between(1, HISTORY_DAYS)

    def count_within(days: int) -> Column:
        return F.count_if(days_before_cutoff.between(1, days)).alias(
            f"transactions_{days}d"
        )

    cutoff_rows = explode_rows(
        {
            "split": split,
            "days_before_cutoff": F.datediff(F.lit(cutoff), day_of("transaction_time")),
        }
        for split, cutoff in cutoffs.items()
    )
    time = F.col("transaction_time")
    start_time = start_of_day(min(cutoffs.values()) - timedelta(HISTORY_DAYS))
    end_time = start_of_day(max(cutoffs.values()) + timedelta(HORIZON_DAYS))
    return (
        transactions.where(
            present("user_id") & (time >= start_time) & (time < end_time)
        )
        .select("user_id", cutoff_rows)
        .where(days_before_cutoff.between(1 - HORIZON_DAYS, HISTORY_DAYS))
        .groupBy("split", "user_id")
        .agg(
            count_within(HISTORY_DAYS),
            count_within(30),
            F.min(F.when(in_history, days_before_cutoff)).alias("recency_days"),
            F.max(F.when(in_history, days_before_cutoff)).alias("span_days"),
            F.bool_and(in_history).alias("inactive"),
        )
        .where(present("recency_days"))
    )
