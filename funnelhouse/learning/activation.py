"""Card activation propensity model based on features available at signup."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import SEGMENT_COLUMNS
from funnelhouse.functions.columns import present
from funnelhouse.functions.times import day_of
from funnelhouse.learning.chances import fit_and_score
from funnelhouse.sources.scratch import materialize

_FEATURE_COLUMNS = [*SEGMENT_COLUMNS, "quarter_of_day"]
_NUM_HASHED_FEATURES = 2**13
_L2_PENALTY = 10.0


def activation_propensity(dim_users: DataFrame, test_from: date) -> DataFrame:
    """Score every user with a signup timestamp, training only on signups before ``test_from``.

    The features are country, device, channel and signup time of day. They are hashed into a
    fixed-size vector, so free-text channels need no vocabulary and null or unseen values add no
    signal. Users with identical features and labels are pre-aggregated into weighted rows, so the
    regression iterates over those rows instead of all users.
    """
    users_df = dim_users.where(present("signup_at")).select(
        "user_id",
        F.when(day_of("signup_at") < test_from, "train")
        .otherwise("test")
        .alias("split"),
        present("card_activated_at").alias("activated"),
        *SEGMENT_COLUMNS,
        F.floor(F.hour("signup_at") / 6).cast("string").alias("quarter_of_day"),
    )
    train_df = materialize(
        users_df.where(F.col("split") == "train")
        .groupBy(*_FEATURE_COLUMNS, "activated")
        .agg(F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    users_df = hasher.transform(users_df)
    train_df = hasher.transform(train_df)
    scored_df = fit_and_score(users_df, train_df, "activated", _L2_PENALTY)
    return scored_df.select("user_id", "split", "activated", "score")
