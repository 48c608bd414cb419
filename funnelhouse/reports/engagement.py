"""Active user and retention reports. A user is active in a period if they transact in it.

Transactions are first aggregated to one row per user and day or month. This bounds each user's row
count by the number of calendar periods, so windows partitioned by user are safe from skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.domain import CARD_PAYMENT
from funnelhouse.functions.columns import explode_rows, coalesce_zero, present
from funnelhouse.functions.money import sum_cents, to_euros
from funnelhouse.functions.statistics import ratio
from funnelhouse.functions.times import start_of_month, calendar_months_between
from funnelhouse.operators.calendar import calendar_window, fill_gaps
from funnelhouse.operators.joins import union_by_name
from funnelhouse.sources.scratch import materialize

_ROLLING_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def monthly_active_users(transactions: DataFrame) -> DataFrame:
    """Return the exact distinct user count for each calendar month with a transaction."""
    return (
        transactions.where(present("transaction_time"))
        .groupBy(start_of_month("transaction_time").alias("transaction_month"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def active_users_by_definition(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Count monthly active users under four definitions, with one column per definition.

    The definitions are: a card payment, any transaction, a tracked app event, and any of these.
    """

    def select_activity(df: DataFrame, time_column: str, **flags: Column) -> DataFrame:
        aliased_flags = (flag.alias(name) for name, flag in flags.items())
        month = start_of_month(time_column).alias("activity_month")
        return df.where(present("user_id", time_column)).select(
            month, "user_id", *aliased_flags
        )

    is_card_payment = F.col("transaction_type") == CARD_PAYMENT
    flag_columns = ("card_paying_users", "transacting_users", "in_app_users")
    activity_sources = [
        select_activity(
            transactions,
            "transaction_time",
            card_paying_users=is_card_payment,
            transacting_users=F.lit(True),
        ),
        select_activity(events, "event_time", in_app_users=F.lit(True)),
    ]
    return (
        union_by_name(activity_sources)
        .groupBy("activity_month", "user_id")
        .agg(*(F.bool_or(name).alias(name) for name in flag_columns))
        .groupBy("activity_month")
        .agg(
            *(F.count_if(name).alias(name) for name in flag_columns),
            F.count("*").alias("any_users")
        )
    )


def growth_accounting(transactions: DataFrame) -> DataFrame:
    """Split each month's active users into new, retained and returning, and count lapsed users."""
    month_column = "transaction_month"
    months_since_active = F.col("months_since_active")
    previous_active_month = F.lag(month_column).over(
        Window.partitionBy("user_id").orderBy(month_column)
    )
    monthly_counts = (
        transactions.where(present("user_id", "transaction_time"))
        .select("user_id", start_of_month("transaction_time").alias(month_column))
        .distinct()
        .withColumn(
            "months_since_active",
            calendar_months_between(previous_active_month, month_column),
        )
        .groupBy(month_column)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(months_since_active.isNull()).alias("new_users"),
            F.count_if(months_since_active == 1).alias("retained_users"),
            F.count_if(months_since_active > 1).alias("returning_users"),
        )
    )
    previous_active_users = F.lag("active_users", default=0).over(
        calendar_window(month_column)
    )
    lapsed_users = previous_active_users - F.col("retained_users")
    return fill_gaps(monthly_counts, month_column, "month").withColumn(
        "lapsed_users", lapsed_users
    )


def _get_active_days(transactions: DataFrame) -> DataFrame:
    """Return each user's distinct ``activity_date`` values, partitioned by user.

    To reduce shuffle size, each month's days are packed into a bitmask and unpacked after the shuffle.
    """
    day_bit = F.expr("shiftleft(1, dayofmonth(CAST(transaction_time AS DATE)) - 1)")
    return (
        transactions.where(present("user_id", "transaction_time"))
        .groupBy("user_id", start_of_month("transaction_time").alias("month"))
        .agg(F.bit_or(day_bit).alias("days"))
        .repartition("user_id")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .where(F.bit_get("days", "offset") == 1)
        .select("user_id", F.date_add("month", "offset").alias("activity_date"))
    )


def rolling_active_users(transactions: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts and ``stickiness`` for every day.

    Each active day opens an interval that ends when the rolling window expires or the user is next
    active. Intervals become +1 and -1 deltas by date, and a running sum gives the counts. This
    avoids exploding each row into the 30 days it contributes to.
    """
    date_column = "activity_date"
    next_date = F.lead(date_column).over(
        Window.partitionBy("user_id").orderBy(date_column)
    )
    intervals = (
        _get_active_days(transactions)
        .withColumn(
            "gap",
            F.least(
                F.datediff(next_date, date_column), F.lit(max(_ROLLING_DAYS.values()))
            ),
        )
        .groupBy(date_column, "gap")
        .agg(F.count("*").alias("users"))
    )

    user_count = F.col("users")
    start_delta = {
        date_column: F.col(date_column),
        **dict.fromkeys(_ROLLING_DAYS, user_count),
    }
    end_deltas = [
        {
            date_column: F.date_add(date_column, F.least("gap", F.lit(days))),
            **dict.fromkeys(_ROLLING_DAYS, 0),
        }
        | {name: -user_count}
        for name, days in _ROLLING_DAYS.items()
    ]
    daily_changes = (
        intervals.select(explode_rows([start_delta, *end_deltas]))
        .groupBy(date_column)
        .agg(*(F.sum(name).alias(name) for name in _ROLLING_DAYS))
    )

    running_window = calendar_window(date_column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fill_gaps(daily_changes, date_column, "day")
        .withColumns({name: F.sum(name).over(running_window) for name in _ROLLING_DAYS})
        .withColumn(
            "last_day",
            F.max(F.when(F.col("active_1d") > 0, F.col(date_column))).over(full_window),
        )
        .where(F.col(date_column) <= F.col("last_day"))
        .select(
            date_column,
            *_ROLLING_DAYS,
            ratio("active_1d", "active_30d").alias("stickiness")
        )
    )


def cohort_retention(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return retention and cumulative spend per user, by signup month and months since signup.

    Every cohort has a row for each month through the month of the latest transaction.
    """
    cohort_users = users.where(present("user_id", "signup_at")).select(
        "user_id", start_of_month("signup_at").alias("signup_month")
    )
    # Keep transactions without a cohort in this small table, as they may determine the latest month.
    activity = materialize(
        transactions.where(present("transaction_time"))
        .groupBy("user_id", start_of_month("transaction_time").alias("month"))
        .agg(sum_cents().alias("cents"))
        .join(cohort_users, "user_id", "left")
        .groupBy("signup_month", "month")
        .agg(F.count("*").alias("active_users"), F.sum("cents").alias("cents"))
        .withColumn("months_since", calendar_months_between("signup_month", "month"))
    )
    cohort_spine = (
        cohort_users.groupBy("signup_month")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn(
            "age",
            calendar_months_between(
                "signup_month", activity.agg(F.max("month")).scalar()
            ),
        )
        .where(F.col("age") >= 0)
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
    )

    cohort_size = F.col("cohort_users")
    active_users = coalesce_zero("active_users")
    running_window = Window.partitionBy("signup_month").orderBy("months_since")
    return cohort_spine.join(activity, ["signup_month", "months_since"], "left").select(
        "signup_month",
        "months_since",
        cohort_size,
        active_users.alias("active_users"),
        (active_users / cohort_size).alias("retention"),
        (
            to_euros(F.sum(coalesce_zero("cents")).over(running_window)) / cohort_size
        ).alias("cumulative_eur_per_user"),
    )
