"""KYC reports: verification durations, retry outcomes and point-in-time status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.domain import APPROVED
from funnelhouse.functions.columns import present
from funnelhouse.functions.times import hours_between, start_of_month
from funnelhouse.operators.histogram import histogram
from funnelhouse.operators.joins import asof_join
from funnelhouse.operators.ordered import lead, over_time, row_number, lag
from funnelhouse.operators.quantiles import count_values, exact_quantiles
from funnelhouse.operators.skew import find_hot_keys


def duration_histogram(
    dim_users: DataFrame, bins: int = 30, segments: Sequence[str] = ()
) -> DataFrame:
    """Bin approved users by hours from signup to their first completed KYC check of any outcome.

    If ``segments`` is given, returns one histogram per non-null segment, all with the same bins.
    """
    approved_users = dim_users.where(F.col("has_kyc_approved") & present(*segments))
    binned = histogram(approved_users, "time_to_kyc_hours", bins, segments)
    return binned.withColumnRenamed("rows", "users")


def compute_duration_percentiles(
    dim_users: DataFrame, segment: str = "country"
) -> DataFrame:
    """Compute p50, p80 and p95 hours to KYC for approved users, per signup month and segment."""
    approved_users = dim_users.where(
        F.col("has_kyc_approved") & present(segment)
    ).withColumn("signup_month", start_of_month("signup_at"))
    keys = ["signup_month", segment]
    probabilities = {"p50_hours": 0.5, "p80_hours": 0.8, "p95_hours": 0.95}
    quantiles = exact_quantiles(
        count_values(approved_users, keys, "time_to_kyc_hours"), keys, probabilities
    )
    return quantiles.select(*keys, F.col("n").alias("users"), *probabilities)


def _deduplicate_statuses(kyc: DataFrame, time_column: str) -> DataFrame:
    """Deduplicate to one row per user and timestamp, keeping the maximum status on conflict."""
    return (
        kyc.where(present("user_id", time_column))
        .groupBy("user_id", time_column)
        .agg(F.max("kyc_status").alias("kyc_status"))
    )


def _get_decisions(kyc: DataFrame) -> DataFrame:
    return _deduplicate_statuses(kyc.where(present("kyc_status")), "kyc_completed_at")


def build_status_history(kyc: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's KYC status, without gaps or overlaps.

    A new version starts when a check completes with a different status from the previous one.
    """
    hot_keys = find_hot_keys(kyc.where(present("user_id")), ["user_id"])
    decisions = _get_decisions(kyc).withColumnRenamed("kyc_completed_at", "valid_from")
    status_changes = over_time(
        decisions, hot_keys, ["valid_from"], status_before=lag("kyc_status")
    ).where(~F.col("kyc_status").eqNullSafe(F.col("status_before")))
    versions = over_time(
        status_changes,
        hot_keys,
        ["valid_from"],
        version_no=row_number(),
        valid_to=lead("valid_from"),
    )
    return versions.select(
        "user_id",
        F.col("version_no").cast("int"),
        "kyc_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def compute_retry_outcomes(kyc: DataFrame) -> DataFrame:
    """Compute retries, mean hours to retry and next-attempt approvals per attempt number and status."""
    attempts = over_time(
        _deduplicate_statuses(kyc, "kyc_started_at"),
        find_hot_keys(kyc.where(present("user_id")), ["user_id"]),
        ["kyc_started_at"],
        attempt_no=row_number(),
        next_start=lead("kyc_started_at"),
        next_status=lead("kyc_status"),
    )
    return attempts.groupBy(
        F.col("attempt_no").cast("int").alias("attempt_no"), "kyc_status"
    ).agg(
        F.count("*").alias("attempts"),
        F.count("next_start").alias("retried"),
        F.count_if(F.col("next_status") == APPROVED).alias("next_approved"),
        F.avg(hours_between("kyc_started_at", "next_start")).alias(
            "avg_hours_to_retry"
        ),
    )


def transactions_without_approval(transactions: DataFrame, kyc: DataFrame) -> DataFrame:
    """Return transactions made when the user had no KYC decision or the latest was not an approval."""
    valid_transactions = transactions.where(
        present("user_id", "transaction_time")
    ).select("user_id", "transaction_time", "amount_eur", "transaction_type")
    return (
        asof_join(
            valid_transactions,
            _get_decisions(kyc),
            "user_id",
            "transaction_time",
            "kyc_completed_at",
        )
        .where(~F.col("kyc_status").eqNullSafe(APPROVED))
        .select(*valid_transactions.columns, "kyc_status", "kyc_completed_at")
    )
