"""Reports on transaction type distribution, user spend and RFM segmentation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import explode_rows, coalesce_zero, present
from funnelhouse.functions.money import sum_cents, to_euros
from funnelhouse.functions.statistics import percent
from funnelhouse.functions.times import day_of, start_of_month
from funnelhouse.operators.joins import salted_join
from funnelhouse.operators.quantiles import count_values, order_statistics
from funnelhouse.sources.scratch import materialize


def type_share(transactions: DataFrame) -> DataFrame:
    """Compute the count and percentage of transactions per non-null type."""
    counts = (
        transactions.where(present("transaction_type"))
        .groupBy("transaction_type")
        .agg(F.count("*").alias("transactions"))
    )
    total = counts.agg(F.sum("transactions")).scalar()
    return counts.withColumn("pct_of_total", percent("transactions", total))


def type_share_by_segment(
    transactions: DataFrame,
    users: DataFrame,
    segments: Sequence[str] = ("country", "device"),
) -> DataFrame:
    """Compute transaction counts and percentages per type, separately for each segment column."""
    segment_rows = explode_rows(
        {"segment_kind": name, "segment": F.col(name)} for name in segments
    )
    segment_total = F.sum("transactions").over(
        Window.partitionBy("segment_kind", "segment")
    )
    return (
        transactions.where(present("transaction_type"))
        .groupBy("user_id", "transaction_type")
        .agg(F.count("*").alias("transactions"))
        .join(users, "user_id")
        .select(segment_rows, "transaction_type", "transactions")
        .where(present("segment"))
        .groupBy("segment_kind", "segment", "transaction_type")
        .agg(F.sum("transactions").alias("transactions"))
        .withColumn("pct_of_segment", percent("transactions", segment_total))
    )


def compute_type_share_by_tenure(
    transactions: DataFrame,
    users: DataFrame,
    mature_after: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compute each type's share of count and amount for ``new``, ``mature`` and ``unknown`` users.

    Tenure is evaluated at transaction time, and is unknown if that or the signup time is null.
    """
    is_new = F.col("transaction_time") < F.col("signup_at") + F.lit(mature_after)
    tenure = F.when(is_new, "new").when(~is_new, "mature").otherwise("unknown")
    valid_transactions = transactions.where(present("transaction_type")).select(
        "user_id", "transaction_time", "transaction_type", "amount_eur"
    )

    def compute_share(metric: str) -> Column:
        return percent(metric, F.sum(metric).over(Window.partitionBy("tenure")))

    return (
        salted_join(
            valid_transactions,
            users.select("user_id", "signup_at"),
            ["user_id"],
            "left",
        )
        .groupBy(tenure.alias("tenure"), "transaction_type")
        .agg(
            F.count("*").alias("transactions"),
            coalesce_zero(sum_cents()).alias("cents"),
        )
        .withColumns(
            {
                "total_amount_eur": to_euros("cents"),
                "pct_of_transactions": compute_share("transactions"),
                "pct_of_amount": compute_share("cents"),
            }
        )
        .drop("cents")
    )


def compute_spend_per_active_user(
    transactions: DataFrame,
    users: DataFrame,
    segments: Sequence[str] = ("country", "device"),
) -> DataFrame:
    """Compute monthly active users and mean spend per segment. Unknown users get null segments."""
    return (
        transactions.where(present("user_id", "transaction_time"))
        .groupBy(
            "user_id", start_of_month("transaction_time").alias("transaction_month")
        )
        .agg(coalesce_zero(sum_cents()).alias("cents"))
        .join(users, "user_id", "left")
        .groupBy("transaction_month", *segments)
        .agg(
            F.count("*").alias("active_users"),
            to_euros(F.sum("cents")).alias("total_amount_eur"),
        )
        .withColumn(
            "eur_per_active_user", F.col("total_amount_eur") / F.col("active_users")
        )
    )


def get_top_spenders(
    transactions: DataFrame, users: DataFrame, top_n: int = 10, segment: str = "country"
) -> DataFrame:
    """Return the ``top_n`` spenders per non-null segment and their percentage of its total spend.

    Spark applies the rank limit before the shuffle, so no task has to process an entire segment.
    """
    user_spend = (
        transactions.where(present("amount_eur"))
        .groupBy("user_id")
        .agg(sum_cents().alias("cents"))
        .join(users.where(present(segment)).select("user_id", segment), "user_id")
    )
    segment_totals = user_spend.groupBy(segment).agg(
        F.sum("cents").alias("segment_cents")
    )
    rank_window = Window.partitionBy(segment).orderBy(F.desc("cents"), "user_id")
    return (
        user_spend.withColumn("spend_rank", F.row_number().over(rank_window))
        .where(F.col("spend_rank") <= top_n)
        .join(segment_totals, segment)
        .select(
            segment,
            "spend_rank",
            "user_id",
            to_euros("cents").alias("total_amount_eur"),
            percent("cents", "segment_cents").alias(f"pct_of_{segment}"),
        )
    )


def rfm_segments(transactions: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each transacting user's recency, frequency and monetary value from 1 to ``num_bins``.

    A score is ``1 + floor(num_bins * W / N)``, where W of the N users rank strictly lower, so ties
    get the same score. To avoid ranking every user, the exact quantile thresholds are computed
    first and each user's values are compared against them.
    """
    user_metrics = materialize(
        transactions.where(present("user_id", "transaction_time"))
        .groupBy("user_id")
        .agg(
            F.unix_date(day_of(F.max("transaction_time")))
            .cast("long")
            .alias("last_day"),
            F.count("*").alias("transactions"),
            coalesce_zero(sum_cents()).alias("cents"),
        )
    )
    metrics = ("last_day", "transactions", "cents")
    metric_rows = explode_rows(
        {"metric": name, "value": F.col(name)} for name in metrics
    )
    value_counts = count_values(user_metrics.select(metric_rows), ["metric"], "value")
    # A user scores above k if and only if their value exceeds the value at this rank.
    ranks = {
        f"top_of_{k}": lambda n, k=k: F.ceil(n * k / num_bins) - 1
        for k in range(1, num_bins + 1)
    }
    threshold_rows = order_statistics(value_counts, ["metric"], ranks).collect()
    thresholds = {row.metric: [row[name] for name in ranks] for row in threshold_rows}

    def compute_score(metric: str) -> Column:
        return sum(
            ((F.col(metric) > t).cast("int") for t in thresholds.get(metric, [])),
            F.lit(1),
        )

    reference_day = max(thresholds.get("last_day", []), default=0)
    return user_metrics.select(
        "user_id",
        (reference_day - F.col("last_day")).cast("int").alias("recency_days"),
        "transactions",
        to_euros("cents").alias("total_amount_eur"),
        compute_score("last_day").alias("recency_score"),
        compute_score("transactions").alias("frequency_score"),
        compute_score("cents").alias("monetary_score"),
    )
