"""Metrics computed in bounded memory from mergeable sketches and partial aggregates."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.domain import SEGMENT_COLUMNS
from funnelhouse.functions.columns import coalesce_zero, present
from funnelhouse.functions.steps import is_funnel_step
from funnelhouse.functions.times import day_of, explode_periods, start_of_month
from funnelhouse.sources.versioned import VersionedTable

# 2^15 registers give a standard error of 0.6%, so a 5% error exceeds eight standard deviations.
_HLL_LG_CONFIG_K = 15


class DailyActivity:
    """Persisted daily aggregates: a transaction count and a HyperLogLog sketch of active users.

    Each day takes at most 33 KB regardless of user cardinality. The aggregates are mergeable, so
    late-arriving rows and rollups to any period are handled without rescanning transactions.
    """

    _SCHEMA = "activity_date date, transactions long, users_sketch binary"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self._SCHEMA, key=["activity_date"])

    def add(self, load_number: int, transactions: DataFrame) -> None:
        """Merge a load into the daily aggregates. Idempotent per ``load_number``, which starts at 1."""
        updates = (
            transactions.where(present("user_id", "transaction_time"))
            .groupBy(day_of("transaction_time").alias("activity_date"))
            .agg(
                F.count("*").alias("new_transactions"),
                F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("new_sketch"),
            )
        )
        merged = updates.join(self.table.read(), "activity_date", "left").withColumns(
            {
                "transactions": F.col("new_transactions")
                + coalesce_zero("transactions"),
                "users_sketch": F.coalesce(
                    F.hll_union("new_sketch", "users_sketch"), "new_sketch"
                ),
            }
        )
        self.table.commit(load_number, merged)

    def active_users(self) -> DataFrame:
        """Return exact transaction counts and estimated users per day, week, month and year."""
        return (
            self.table.read()
            .select("*", explode_periods("activity_date"))
            .groupBy("grain", "period_start")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(
                    "approx_users"
                ),
            )
        )


def funnel_cube(
    events: DataFrame, users: DataFrame, segments: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Count events and users per step for every subset of the segment columns.

    ``rolled_up`` is a bitmask of the rolled-up columns, with the first column as the most significant
    bit. Each user belongs to exactly one segment combination, so user counts are additive across
    segments. Summing them is cheaper than merging sketches and makes ``approx_users`` exact.
    """
    base_counts = (
        events.where(is_funnel_step())
        .groupBy("user_id", "step_name")
        .agg(F.count("*").alias("events"))
        .join(users, "user_id")
        .groupBy(*segments, "step_name")
        .agg(F.sum("events").alias("events"), F.count("*").alias("users"))
    )
    return (
        base_counts.cube("step_name", *segments)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("events").alias("events"),
            F.sum("users").alias("approx_users"),
        )
        .where(present("step_name"))
        .select("rolled_up", *segments, "step_name", "events", "approx_users")
    )


def amount_quantiles(transactions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return count, min, max and approximate quartiles and p99 of amounts per month and category.

    Each estimate's rank error is at most ``rank_error`` times the count.
    """
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount_eur", list(probabilities.values()), ceil(1 / rank_error)
    )
    return (
        transactions.where(present("transaction_time", "category", "amount_eur"))
        .groupBy(
            start_of_month("transaction_time").alias("transaction_month"), "category"
        )
        .agg(
            F.count("*").alias("n"),
            F.min("amount_eur").alias("min_eur"),
            F.max("amount_eur").alias("max_eur"),
            *(estimates[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def heavy_users(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters in one pass: users with at least ``min_share`` of a month's transactions.

    No user below half that share is reported. A frequent-items sketch per month tracks a fixed
    number of users, with a count error below ``min_share / 5`` of the month's rows.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(20 / min_share)
    return (
        transactions.where(present("user_id", "transaction_time"))
        .groupBy(start_of_month("transaction_time").alias("transaction_month"))
        .agg(
            F.count("*").alias("month_transactions"),
            F.expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})").alias(
                "busiest"
            ),
        )
        .select("*", F.inline("busiest").alias("user_id", "approx_transactions"))
        .where(
            F.col("approx_transactions")
            >= 0.75 * min_share * F.col("month_transactions")
        )
        .select(
            "transaction_month", "user_id", "month_transactions", "approx_transactions"
        )
    )
