"""Predict spend over the rest of a user's first 90 days from their first two weeks."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.money import sum_cents, to_euros
from funnelhouse.functions.statistics import signed_exp, signed_log
from funnelhouse.functions.times import day_of
from funnelhouse.sources.scratch import materialize

EARLY_DAYS = 14
TOTAL_DAYS = 90

# The ridge penalty acts like this many zero-slope pseudo-observations, so it weakens as data grows.
_PRIOR_EXAMPLES = 10
_MEDIAN_RANK_ERROR = 0.0001


def early_spend_prediction(transactions: DataFrame, test_from: date) -> DataFrame:
    """Predict each user's spend on days 14 to 89 from their transactions on days 0 to 13.

    Day 0 is the date of the first transaction. The model is trained on users whose 90-day window
    is complete and started before ``test_from``. Later complete windows go in the ``test`` split,
    and incomplete windows in ``open``.
    """
    spend_df = materialize(_spend_by_phase(transactions))
    last_day = spend_df.agg(F.max("last_day")).first()[0]
    is_open = F.date_add("first_day", TOTAL_DAYS - 1) > F.lit(last_day)
    split = (
        F.when(is_open, "open")
        .when(F.col("first_day") < test_from, "train")
        .otherwise("test")
    )
    users_df = spend_df.withColumns(
        {"split": split, "later_eur": F.when(~is_open, F.col("later_eur"))}
    )
    prediction = _fit_median_spend(users_df.where(F.col("split") == "train")).alias(
        "predicted_eur"
    )
    return users_df.select("user_id", "split", "early_eur", "later_eur", prediction)


def _spend_by_phase(transactions: DataFrame) -> DataFrame:
    # Pre-aggregate by user and day so window partition size does not depend on transaction count.
    day_no = F.col("day_no")

    def sum_over_days(column: str, start: int, end: int) -> Column:
        return coalesce_zero(
            F.sum(F.when((day_no >= start) & (day_no < end), F.col(column)))
        )

    return (
        transactions.where(present("user_id", "transaction_time"))
        .groupBy("user_id", day_of("transaction_time").alias("day"))
        .agg(F.count("*").alias("rows"), sum_cents().alias("cents"))
        .withColumn(
            "day_no",
            F.datediff("day", F.min("day").over(Window.partitionBy("user_id"))),
        )
        .groupBy("user_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            sum_over_days("rows", 0, EARLY_DAYS).alias("early_transactions"),
            to_euros(sum_over_days("cents", 0, EARLY_DAYS)).alias("early_eur"),
            to_euros(sum_over_days("cents", EARLY_DAYS, TOTAL_DAYS)).alias("later_eur"),
        )
    )


def _fit_median_spend(train_df: DataFrame) -> Column:
    """Fit an expression for the conditional median ``later_eur``, which minimises absolute error.

    For users who keep spending, later spend follows a power law of early activity, fitted in log
    space. The fit is then shifted by the median residual over all users to account for churn.
    Predictions are capped at the user's extrapolated early spend plus the median later spend.
    """
    features = [F.log1p("early_transactions"), signed_log("early_eur")]
    target = signed_log("later_eur")
    spenders_df = train_df.where(F.col("later_eur") > 0)

    fitted = F.lit(0.0)
    if num_spenders := spenders_df.count():
        features_df = spenders_df.select(
            array_to_vector(F.array(*features)).alias("features"), target.alias("label")
        )
        model = LinearRegression(
            solver="normal", regParam=_PRIOR_EXAMPLES / num_spenders
        ).fit(features_df)
        coefficients = model.coefficients.toArray().tolist()
        fitted = sum(
            coef * feature for coef, feature in zip(coefficients, features, strict=True)
        )

    residuals_df = train_df.select((target - fitted).alias("residual"), "later_eur")
    medians = residuals_df.approxQuantile(
        ["residual", "later_eur"], [0.5], _MEDIAN_RANK_ERROR
    )
    median_residual, median_spend = (
        quantiles[0] if quantiles else 0.0 for quantiles in medians
    )
    extrapolated_spend = (
        F.greatest("early_eur", F.lit(0.0)) * (TOTAL_DAYS - EARLY_DAYS) / EARLY_DAYS
    )
    return F.least(
        signed_exp(fitted + median_residual), extrapolated_spend + median_spend
    )
