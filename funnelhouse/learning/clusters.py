"""User segmentation based on the distribution of transactions across spending categories."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import MAIN_CATEGORIES
from funnelhouse.functions.columns import present
from funnelhouse.sources.scratch import materialize

_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1_000
_MAX_STARTS = 20


def spend_behaviour_clusters(
    transactions: DataFrame,
    segments: int = 5,
    categories: Sequence[str] = MAIN_CATEGORIES,
) -> DataFrame:
    """Compute each user's share of transactions per category and assign a k-means ``segment``.

    Users are weighted equally regardless of transaction count. Many have the same profile, so
    k-means is fitted on the distinct profiles, weighted by user count.
    """
    share_cols = {
        f"{name.lower().replace(' ', '_')}_share": name for name in categories
    }
    users_df = materialize(
        transactions.where(present("user_id") & F.col("category").isin(*categories))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("transactions"),
            *(
                (F.count_if(F.col("category") == category) / F.count("*")).alias(column)
                for column, category in share_cols.items()
            ),
        )
    )
    # Sort the profiles so that centroid initialisation is reproducible across runs.
    profiles_df = materialize(
        users_df.groupBy(*share_cols)
        .agg(F.count("*").alias("users"))
        .sortWithinPartitions(*share_cols)
    )
    profile = F.array(*share_cols)

    sample_profiles = [row[0] for row in profiles_df.select(profile).take(segments + 1)]
    if len(sample_profiles) <= segments:
        profile_index = (
            F.array_position(
                F.lit(sorted(sample_profiles)).cast("array<array<double>>"), profile
            )
            - 1
        )
        return users_df.withColumn("segment", profile_index.cast("int"))

    features = array_to_vector(profile)
    model = _fit_until_converged(profiles_df.withColumn("features", features), segments)
    return model.transform(users_df.withColumn("features", features)).drop("features")


def _fit_until_converged(profiles_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means with successive seeds until a model converges with no empty clusters."""
    kmeans = KMeans(
        k=segments,
        weightCol="users",
        predictionCol="segment",
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    for seed in range(_MAX_STARTS):
        model = kmeans.setSeed(seed).fit(profiles_df)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means did not settle on {segments} segments in {_MAX_STARTS} starts"
    )
