"""Model entry points that take a Spark session and a directory of landed tables.

The default dates define a time-based train/test split over 15 months of data ending in
March 2025.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.learning import activation, clusters, early_spend, forecast, inactivity
from funnelhouse.warehouse.live import dim_users, fct_funnel, fct_transactions


def spend_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their share of transactions in each main category."""
    return clusters.spend_behaviour_clusters(fct_transactions(spark, data_dir))


def activation_propensity(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict each user's probability of activating a card from signup features."""
    return activation.activation_propensity(dim_users(spark, data_dir), test_from)


def inactivity_risk(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: date = date(2025, 1, 1),
    test_cutoff: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict each recently active user's probability of not transacting in the next 30 days."""
    return inactivity.inactivity_risk(
        fct_transactions(spark, data_dir), train_cutoff, test_cutoff
    )


def early_spend_prediction(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each user's spend over the rest of their first 90 days from the first two weeks."""
    return early_spend.early_spend_prediction(
        fct_transactions(spark, data_dir), test_from
    )


def funnel_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily users per step four weeks ahead, backtested on the latest four weeks."""
    return forecast.funnel_volume_forecast(fct_funnel(spark, data_dir))
