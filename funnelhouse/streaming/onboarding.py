"""Each user's current onboarding state, from four streams that arrive independently."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.domain import APPROVED, STAGES
from funnelhouse.functions.columns import present
from funnelhouse.functions.latest import latest_value
from funnelhouse.functions.steps import has_reached_stage
from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.versioned import VersionedTable, user_bucket
from funnelhouse.streaming.job import StreamJob


class OnboardingState(StreamJob):
    """Maintains one row per user with their milestones and the furthest stage they have reached.

    The streams are unioned rather than joined. Every field is a min or max aggregate, so arrival
    order across streams does not matter, rows are partially aggregated before the shuffle, and the
    state is one small record per user. Only users with new rows are written.
    """

    @cached_property
    def states(self) -> VersionedTable:
        """The onboarding state table, keyed by user."""
        schema = """
            user_id long, signup_at timestamp_ntz, kyc_status string,
            card_activated_at timestamp_ntz, first_transaction_at timestamp_ntz, stage string
        """
        return self._table("onboarding_state", schema, ["user_id"], user_bucket())

    def start(
        self,
        users: DataFrame,
        kyc: DataFrame,
        cards: DataFrame,
        transactions: DataFrame,
    ) -> list[StreamingQuery]:
        updates = union_by_name(
            [
                users.select("user_id", "signup_at"),
                kyc.select("user_id", "kyc_started_at", "kyc_status"),
                cards.select("user_id", "card_activated_at"),
                transactions.select("user_id", "transaction_time"),
            ]
        )
        flags = {
            "has_kyc_approved": F.col("kyc_status") == APPROVED,
            "has_card_activated": present("card_activated_at"),
            "has_topup": present("first_transaction_at"),
        }
        furthest_stage = F.coalesce(
            *(
                F.when(has_reached_stage(stage), stage.label)
                for stage in reversed(STAGES)
            )
        )
        states = (
            updates.where(present("user_id"))
            .groupBy("user_id")
            .agg(
                F.min("signup_at").alias("signup_at"),
                latest_value("kyc_status", "kyc_started_at").alias("kyc_status"),
                F.min("card_activated_at").alias("card_activated_at"),
                F.min("transaction_time").alias("first_transaction_at"),
            )
            .withColumns(flags)
            .withColumn("stage", furthest_stage)
        )
        return [self._upsert_aggregates(states, self.states)]

    def read(self) -> DataFrame:
        return self.states.read()
