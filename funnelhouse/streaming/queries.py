"""Entry points that run each streaming job given a Spark session and a landing directory.

Each processes the available files, stops, and returns its stored result. Calling it again with the
same ``output_dir`` resumes from the checkpoint. The default is a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.feeds import (
    CARDS,
    FUNNEL_EVENTS,
    KYC,
    TRANSACTIONS,
    USERS,
    read_feed,
    stream_feed,
)
from funnelhouse.sources.scratch import new_scratch_dir
from funnelhouse.streaming.approvals import ApprovalToCard
from funnelhouse.streaming.onboarding import OnboardingState
from funnelhouse.streaming.sessions import OnboardingSessions
from funnelhouse.streaming.stalls import StalledOnboarding
from funnelhouse.streaming.transactions import HourlySpend, TransactionFact
from funnelhouse.streaming.user_counts import DailyFunnel, MonthlyActiveUsers


def stream_fct_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new files into the transaction fact table with exactly-once semantics."""
    job = TransactionFact(
        spark, output_dir or new_scratch_dir(spark, "transaction_fact")
    )
    return job.run(stream_feed(spark, data_dir, TRANSACTIONS)).drop("transaction_month")


def stream_hourly_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate spend by hour and transaction type, quarantining rows that arrive too late."""
    job = HourlySpend(spark, output_dir or new_scratch_dir(spark, "hourly_spend"))
    return job.run(stream_feed(spark, data_dir, TRANSACTIONS))


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events and distinct users per day and funnel step."""
    job = DailyFunnel(spark, output_dir or new_scratch_dir(spark, "daily_funnel"))
    return job.run(stream_feed(spark, data_dir, FUNNEL_EVENTS))


def stream_monthly_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count monthly active users per marketing channel."""
    job = MonthlyActiveUsers(
        spark, output_dir or new_scratch_dir(spark, "active_users")
    )
    return job.run(
        stream_feed(spark, data_dir, TRANSACTIONS), read_feed(spark, data_dir, USERS)
    )


def stream_onboarding_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each user's milestones and stage across four independent streams."""
    job = OnboardingState(
        spark, output_dir or new_scratch_dir(spark, "onboarding_state")
    )
    feeds = (USERS, KYC, CARDS, TRANSACTIONS)
    return job.run(*(stream_feed(spark, data_dir, feed) for feed in feeds))


def stream_approval_to_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join KYC approvals to the card activations that follow within seven days."""
    job = ApprovalToCard(
        spark, output_dir or new_scratch_dir(spark, "approval_to_card")
    )
    return job.run(
        stream_feed(spark, data_dir, KYC), stream_feed(spark, data_dir, CARDS)
    )


def stream_stalled_onboarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track users stalled between two steps for more than three days."""
    job = StalledOnboarding(spark, output_dir or new_scratch_dir(spark, "stalls"))
    return job.run(stream_feed(spark, data_dir, FUNNEL_EVENTS))


def stream_onboarding_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's funnel events into sessions."""
    job = OnboardingSessions(spark, output_dir or new_scratch_dir(spark, "sessions"))
    return job.run(stream_feed(spark, data_dir, FUNNEL_EVENTS))
