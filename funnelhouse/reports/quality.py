"""Data quality checks on the raw tables: invalid rows, reconciliation and late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse import domain
from funnelhouse.functions.columns import explode_rows, coalesce_zero, present
from funnelhouse.functions.money import sum_cents, to_euros
from funnelhouse.functions.times import day_of, seconds_between
from funnelhouse.operators.joins import salted_join, union_by_name
from funnelhouse.operators.skew import find_hot_keys
from funnelhouse.sources.feeds import FEEDS, Feed, RawTables

# The categorical column to validate in each feed, and its accepted values.
_EXPECTED_CODES = {
    "users": ("device", domain.DEVICES),
    "kyc": ("kyc_status", domain.KYC_STATUSES),
    "cards": ("card_type", domain.CARD_TYPES),
    "transactions": ("transaction_type", domain.TRANSACTION_TYPES),
    "funnel_events": ("step_name", domain.STEP_NAMES),
}


def audit_raw_tables(raw: RawTables) -> DataFrame:
    """Count the rows that fail each data quality check, returning one row per raw table.

    The checks cover null or unknown user IDs, null timestamps, timestamps before signup,
    duplicate rows, and null or invalid codes. A row can fail more than one check.

    Each table is scanned once and grouped by all its columns, which avoids skew on ``user_id``.
    The columns needed for the checks are then joined to the signups in a single salted join.
    """
    hot_keys = find_hot_keys(
        union_by_name(df.select("user_id") for df in raw), ["user_id"]
    )
    signup = F.struct(F.min("signup_at").alias("at")).alias("signup")
    signups = raw.users.groupBy("user_id").agg(signup)

    def deduplicate_with_counts(feed: Feed, df: DataFrame) -> DataFrame:
        code_column, valid_codes = _EXPECTED_CODES[feed.name]
        return (
            df.groupBy(*feed.columns)
            .agg(F.count("*").alias("copies"))
            .select(
                F.lit(feed.table).alias("table_name"),
                "user_id",
                F.col(feed.time_column).alias("time"),
                F.coalesce(~F.col(code_column).isin(*valid_codes), F.lit(True)).alias(
                    "has_bad_code"
                ),
                "copies",
            )
        )

    deduplicated = union_by_name(
        deduplicate_with_counts(feed, df) for feed, df in raw.by_feed()
    )
    joined = salted_join(deduplicated, signups, ["user_id"], "left", hot_keys)

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("copies"))

    count_exprs = {
        "row_count": F.col("copies"),
        "null_user_rows": row_count_if(~present("user_id")),
        "unknown_user_rows": row_count_if(present("user_id") & ~present("signup")),
        "null_time_rows": row_count_if(~present("time")),
        "before_signup_rows": row_count_if(F.col("time") < F.col("signup.at")),
        "repeated_rows": F.col("copies") - 1,
        "bad_code_rows": row_count_if(F.col("has_bad_code")),
    }
    # Add a placeholder row (null copies) per table so that empty tables appear in the report.
    single_row = raw.users.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(
        explode_rows({"table_name": feed.table} for feed in FEEDS)
    )
    return (
        union_by_name([joined, placeholders])
        .groupBy("table_name")
        .agg(
            *(
                coalesce_zero(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )


def get_milestone_times(raw: RawTables) -> DataFrame:
    """Return the earliest source and app event times per user, for steps with a source system."""
    sources = {
        domain.VIEWED_SIGNUP.name: (raw.users, "signup_at"),
        domain.KYC_COMPLETED.name: (raw.kyc, "kyc_completed_at"),
        domain.CARD_ACTIVATED.name: (raw.cards, "card_activated_at"),
    }
    source_dfs = [
        df.select(
            "user_id",
            F.lit(step).alias("step_name"),
            F.col(time_col).alias("source_time"),
        )
        for step, (df, time_col) in sources.items()
    ]
    app_events = raw.funnel_events.where(F.col("step_name").isin(*sources))
    return (
        union_by_name(
            [*source_dfs, app_events.select("user_id", "step_name", "event_time")]
        )
        .where(present("user_id"))
        .groupBy("user_id", "step_name")
        .agg(
            F.min("source_time").alias("source_time"),
            F.min("event_time").alias("event_time"),
        )
    )


def reconcile_funnel(raw: RawTables, tolerance_seconds: float = 60) -> DataFrame:
    """Return mismatches between app tracking and the source systems, per user and step.

    ``problem`` is ``missing_event``, ``missing_source`` or ``time_differs``.
    ``gap_seconds`` is the event time minus the source time.
    """
    gap_seconds = seconds_between("source_time", "event_time")
    mismatch_type = (
        F.when(present("source_time") & ~present("event_time"), "missing_event")
        .when(present("event_time") & ~present("source_time"), "missing_source")
        .when(F.abs(gap_seconds) > tolerance_seconds, "time_differs")
    )
    return (
        get_milestone_times(raw)
        .withColumns({"problem": mismatch_type, "gap_seconds": gap_seconds})
        .where(present("problem"))
        .select(
            "user_id",
            "step_name",
            "problem",
            "source_time",
            "event_time",
            "gap_seconds",
        )
    )


def compute_tracking_coverage(raw: RawTables) -> DataFrame:
    """Compute the share of source milestones with a matching app event, per day and step.

    Lower coverage with a steady milestone count indicates a tracking outage, not a real drop.
    """
    return (
        get_milestone_times(raw)
        .where(present("source_time"))
        .groupBy(day_of("source_time").alias("milestone_date"), "step_name")
        .agg(F.count("*").alias("milestones"), F.count("event_time").alias("tracked"))
        .withColumn("coverage", F.col("tracked") / F.col("milestones"))
    )


def load_freshness(raw: RawTables, grace_days: int = 1) -> DataFrame:
    """Return the row count, late row count and event date range per table and ``load_date``.

    ``earliest_date`` indicates how far back reports must be recomputed after that load.
    """

    def select_dates(feed: Feed, df: DataFrame) -> DataFrame:
        table_name = F.lit(feed.table)
        event_date = day_of(feed.time_column)
        return df.select(
            table_name.alias("table_name"), "load_date", event_date.alias("date")
        )

    return (
        union_by_name(select_dates(feed, df) for feed, df in raw.by_feed())
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.datediff("load_date", "date") > grace_days).alias("late_rows"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
        )
    )


def compute_late_row_restatement(
    landed_transactions: DataFrame, grace_days: int = 1
) -> DataFrame:
    """Return each day's initial and restated metrics, with the last load date that affected them.

    Initial metrics cover rows loaded at most ``grace_days`` after their transaction date.
    """
    transaction_date = day_of("transaction_time")
    is_on_time = F.datediff("load_date", transaction_date) <= grace_days
    daily_user_totals = (
        landed_transactions.where(present("transaction_time"))
        .groupBy(transaction_date.alias("transaction_date"), "user_id")
        .agg(
            F.count_if(is_on_time).alias("first_rows"),
            sum_cents(F.when(is_on_time, F.col("amount_eur"))).alias("first_cents"),
            F.count("*").alias("final_rows"),
            sum_cents().alias("final_cents"),
            F.max("load_date").alias("settled_on"),
        )
    )

    def build_metrics(prefix: str) -> list[Column]:
        row_count = F.col(f"{prefix}_rows")
        return [
            F.sum(row_count).alias(f"{prefix}_transactions"),
            F.count_if(present("user_id") & (row_count > 0)).alias(f"{prefix}_users"),
            to_euros(coalesce_zero(F.sum(f"{prefix}_cents"))).alias(
                f"{prefix}_amount_eur"
            ),
        ]

    return daily_user_totals.groupBy("transaction_date").agg(
        *build_metrics("first"),
        *build_metrics("final"),
        F.max("settled_on").alias("settled_on"),
    )
