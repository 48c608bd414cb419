"""Match KYC approvals with the card activations that follow them."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.domain import APPROVED
from funnelhouse.functions.columns import present
from funnelhouse.functions.times import hours_between, time_bucket
from funnelhouse.operators.joins import interval_join, union_by_name
from funnelhouse.sources.versioned import VersionedTable, month_partition
from funnelhouse.streaming.job import StreamJob


class ApprovalToCard(StreamJob):
    """Appends each pair of an approval and an activation up to ``LIMIT`` later, exactly once.

    Either side may arrive first and arbitrarily late, so a stream-stream join could never evict its
    state. Milestones are stored in a table instead. Each micro-batch reads only its own users from
    the same and adjacent weekly buckets, and emits the pairs in which at least one side is new.
    """

    LIMIT = timedelta(days=7)

    @cached_property
    def milestones(self) -> VersionedTable:
        """State table of all distinct approvals and activations seen so far."""
        schema = "slot long, user_id long, is_approval boolean, time timestamp_ntz"
        return self._table(
            "milestones", schema, part=F.floor(F.col("slot") / 4), sort_by="slot"
        )

    @cached_property
    def matches(self) -> VersionedTable:
        """Output table of matched approval and activation pairs."""
        schema = """
            user_id long, kyc_completed_at timestamp_ntz, card_activated_at timestamp_ntz,
            hours_to_card double
        """
        return self._table("matches", schema, part=month_partition("card_activated_at"))

    def start(self, kyc: DataFrame, cards: DataFrame) -> list[StreamingQuery]:
        def to_milestones(
            df: DataFrame, time_column: str, is_approval: bool
        ) -> DataFrame:
            return df.where(present("user_id", time_column)).select(
                time_bucket(time_column, self.LIMIT).alias("slot"),
                "user_id",
                F.lit(is_approval).alias("is_approval"),
                F.col(time_column).alias("time"),
            )

        approved_kyc_df = kyc.where(F.col("kyc_status") == APPROVED)
        approvals_df = to_milestones(
            approved_kyc_df, "kyc_completed_at", is_approval=True
        )
        activations_df = to_milestones(cards, "card_activated_at", is_approval=False)
        milestones_df = union_by_name([approvals_df, activations_df])
        return [
            self._for_each_batch(
                milestones_df, lambda batch: batch.distinct(), self._match
            )
        ]

    def read(self) -> DataFrame:
        return self.matches.read()

    def _match(self, batch: DataFrame, version: int) -> None:
        slot = F.col("slot")
        keys_df = batch.select(
            "user_id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        )
        existing_df = self.milestones.read(version - 1, of_users=keys_df)
        self.milestones.commit(
            version, batch.join(existing_df, batch.columns, "left_anti")
        )

        new_df = self.milestones.written_in(version)
        candidates_df = union_by_name(
            [new_df.withColumn("is_new", F.lit(True)), existing_df]
        )

        def select_join_side(
            df: DataFrame, time_alias: str, is_new_alias: str
        ) -> DataFrame:
            return df.select(
                "user_id",
                F.col("time").alias(time_alias),
                F.col("is_new").alias(is_new_alias),
            )

        pairs_df = interval_join(
            select_join_side(
                candidates_df.where("is_approval"), "kyc_completed_at", "new_approval"
            ),
            select_join_side(
                candidates_df.where("NOT is_approval"), "card_activated_at", "new_card"
            ),
            "user_id",
            "kyc_completed_at",
            "card_activated_at",
            self.LIMIT,
        )
        hours = hours_between("kyc_completed_at", "card_activated_at")
        self.matches.commit(
            version,
            pairs_df.where("new_approval OR new_card").withColumn(
                "hours_to_card", hours
            ),
        )
