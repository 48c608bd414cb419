"""Schemas and readers for the five raw feeds and the experiment assignment log.

Types are never inferred. Timestamps have no time zone. In the landed Parquet tables every row also
has a ``load_date``, the date of the morning run that first ingested it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from funnelhouse.sources.files import join_path

_INTEGER = LongType()
_AMOUNT = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Feed:
    """Definition of a raw feed. ``time_column`` names its event time column."""

    name: str
    schema: StructType
    time_column: str

    @property
    def columns(self) -> list[str]:
        """The business columns, in declared order."""
        return self.schema.fieldNames()

    @property
    def table(self) -> str:
        """Name of the landed table."""
        return f"raw_{self.name}"

    @property
    def landed_schema(self) -> StructType:
        """Schema of the landed table."""
        return StructType([*self.schema, StructField("load_date", DateType())])


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


USERS = Feed(
    "users",
    _build_schema(
        user_id=_INTEGER,
        signup_at=_TIME,
        country=_TEXT,
        device=_TEXT,
        marketing_channel=_TEXT,
    ),
    "signup_at",
)
KYC = Feed(
    "kyc",
    _build_schema(
        user_id=_INTEGER, kyc_started_at=_TIME, kyc_completed_at=_TIME, kyc_status=_TEXT
    ),
    "kyc_started_at",
)
CARDS = Feed(
    "cards",
    _build_schema(user_id=_INTEGER, card_activated_at=_TIME, card_type=_TEXT),
    "card_activated_at",
)
TRANSACTIONS = Feed(
    "transactions",
    _build_schema(
        user_id=_INTEGER,
        transaction_time=_TIME,
        amount_eur=_AMOUNT,
        category=_TEXT,
        merchant_country=_TEXT,
        transaction_type=_TEXT,
    ),
    "transaction_time",
)
FUNNEL_EVENTS = Feed(
    "funnel_events",
    _build_schema(
        user_id=_INTEGER, step_order=_INTEGER, step_name=_TEXT, event_time=_TIME
    ),
    "event_time",
)
FEEDS = (USERS, KYC, CARDS, TRANSACTIONS, FUNNEL_EVENTS)

ASSIGNMENTS_SCHEMA = _build_schema(
    user_id=_INTEGER, experiment=_TEXT, arm=_TEXT, assigned_at=_TIME
)


class RawTables(NamedTuple):
    """One DataFrame per feed, regardless of source."""

    users: DataFrame
    kyc: DataFrame
    cards: DataFrame
    transactions: DataFrame
    funnel_events: DataFrame

    def by_feed(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Iterate over ``(feed, DataFrame)`` pairs."""
        return zip(FEEDS, self, strict=True)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the landed table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the landed table of one feed."""
    return read_table(spark, data_dir, feed.table, feed.landed_schema)


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the landed tables of all five feeds."""
    return RawTables(*(read_feed(spark, data_dir, feed) for feed in FEEDS))


def read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of user assignments to onboarding experiment arms."""
    return read_table(spark, data_dir, "experiment_assignments", ASSIGNMENTS_SCHEMA)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the landed table of one feed as a stream that picks up files as they arrive."""
    # The file stream source needs a directory or a glob. The braces turn the name into a glob, so
    # a single-file table can be streamed too.
    pattern = join_path(data_dir, f"{{{feed.table}.parquet}}")
    return (
        spark.readStream.schema(feed.landed_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
