"""Card activation reports: activation rates, confidence intervals and time to activation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import COUNTRIES, DEVICES
from funnelhouse.functions.columns import present
from funnelhouse.functions.statistics import wilson_interval
from funnelhouse.functions.times import day_of
from funnelhouse.operators.raking import array_sum, rake
from funnelhouse.sources.scratch import materialize


def _activation_rates(dim_users: DataFrame, *keys: str) -> DataFrame:
    return (
        dim_users.groupBy(*keys)
        .agg(
            F.count("user_id").alias("users"),
            F.count_if("has_card_activated").alias("activated"),
        )
        .withColumn("activation_rate", F.try_divide("activated", "users"))
    )


def ranked_rates(dim_users: DataFrame, segment: str) -> DataFrame:
    """Return the card activation rate per non-null segment, ranked from highest to lowest."""
    # The unpartitioned window is safe because it ranks only one aggregated row per segment.
    rank_window = Window.orderBy(F.desc("activation_rate"), segment)
    rates = _activation_rates(dim_users.where(present(segment)), segment)
    return rates.withColumn("rate_rank", F.row_number().over(rank_window))


def rates_with_intervals(
    dim_users: DataFrame, segment: str = "country", recent_days: int = 30
) -> DataFrame:
    """Return activation rates with 95% Wilson intervals for all users and for recent signups.

    The recent cohort signed up within the ``recent_days`` days ending on the latest signup date.
    """
    latest_signup = dim_users.agg(day_of(F.max("signup_at"))).scalar()
    is_recent = F.datediff(latest_signup, day_of("signup_at")) < recent_days
    both_cohorts = F.lit(["all", f"last_{recent_days}_days"])
    cohorts = F.when(is_recent, both_cohorts).otherwise(F.lit(["all"]))
    cohort_users = (
        dim_users.where(present(segment))
        .withColumn("cohorts", cohorts)
        .withColumn("cohort", F.explode("cohorts"))
    )
    low, high = wilson_interval(F.col("activated"), F.col("users"))
    return _activation_rates(cohort_users, "cohort", segment).withColumns(
        {"rate_low": low, "rate_high": high}
    )


def survival_curve(
    dim_users: DataFrame, cards: DataFrame, segment: str = "device"
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the cumulative activation rate by day since signup.

    Users without a card are right-censored at the latest signup or card activation date, so recent
    signups with short follow-up do not bias the curve downward.
    """
    latest_signup = dim_users.agg(F.max("signup_at")).scalar()
    latest_activation = cards.agg(F.max("card_activated_at")).scalar()
    observed_until = F.coalesce(
        "card_activated_at", F.greatest(latest_signup, latest_activation)
    )
    day_no = F.greatest(
        F.datediff(day_of(observed_until), day_of("signup_at")), F.lit(0)
    )

    descending_window = Window.partitionBy(segment).orderBy(F.desc("day_no"))
    ascending_window = Window.partitionBy(segment).orderBy("day_no")
    at_risk = F.sum("leaving").over(descending_window)
    survival_prob = F.product(1 - F.col("activations") / F.col("at_risk")).over(
        ascending_window
    )
    return (
        dim_users.where(present("signup_at", segment))
        .withColumn("day_no", day_no)
        .groupBy(segment, "day_no")
        .agg(
            F.count("*").alias("leaving"),
            F.count("card_activated_at").alias("activations"),
        )
        .select(segment, "day_no", at_risk.alias("at_risk"), "activations")
        .where(F.col("activations") > 0)
        .withColumn("activated_share", 1 - survival_prob)
    )


def mix_adjusted_rates(
    dim_users: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    devices: Sequence[str] = DEVICES,
) -> DataFrame:
    """Return each channel's raw activation rate and its rate adjusted to the overall user mix.

    Raking weights each user by a country factor times a device factor, so that the channel's country
    and device marginals match those of all users. The adjusted rate is null for a channel with no
    users in some (country, device) pair. Unlisted countries and devices are excluded.
    """
    population = dim_users.where(
        F.col("country").isin(*countries)
        & F.col("device").isin(*devices)
        & present("user_id", "marketing_channel")
    )
    cells = materialize(
        _activation_rates(population, "marketing_channel", "country", "device")
    )

    def collect_marginals(attribute: str) -> Column:
        totals = sorted(cells.groupBy(attribute).agg(F.sum("users")).collect())
        return F.lit([float(users) for _, users in totals]).cast("array<double>")

    # A channel has at most one cell per listed pair. Sorted, they form one matrix row per country.
    num_devices = len(devices)
    matrix_rows = (
        F.slice("cells.users", 1 + index * num_devices, num_devices)
        for index in range(len(countries))
    )
    country_totals = collect_marginals("country")
    weights = F.flatten(
        rake(F.array(*matrix_rows), country_totals, collect_marginals("device"))
    )
    weighted_rates = F.zip_with(
        weights, "cells.activation_rate", lambda weight, rate: weight * rate
    )
    adjusted_rate = array_sum(weighted_rates) / array_sum(country_totals)
    has_every_pair = F.size("cells") == len(countries) * num_devices

    cell = F.struct("country", "device", "users", "activation_rate")
    return (
        cells.groupBy("marketing_channel")
        .agg(
            F.sum("users").alias("users"),
            (F.sum("activated") / F.sum("users")).alias("activation_rate"),
            F.sort_array(F.collect_list(cell)).alias("cells"),
        )
        .withColumn("adjusted_rate", F.when(has_every_pair, adjusted_rate))
        .drop("cells")
    )
