"""Report entry points that take a Spark session and a directory of landed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.reports import (
    activation,
    amounts,
    approximate,
    backlog,
    engagement,
    experiments,
    funnel,
    journeys,
    kyc,
    quality,
    spend,
    volumes,
)
from funnelhouse.sources.arrivals import FileArrivalTracker
from funnelhouse.sources.feeds import (
    CARDS,
    KYC,
    TRANSACTIONS,
    read_assignments,
    read_feed,
    read_raw_tables,
)
from funnelhouse.sources.scratch import new_scratch_dir
from funnelhouse.warehouse.live import dim_users, fct_funnel, fct_transactions, profiles


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per onboarding step, with conversion from the first step."""
    return funnel.event_funnel(fct_funnel(spark, data_dir))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours between consecutive onboarding steps."""
    return funnel.step_durations(fct_funnel(spark, data_dir))


def funnel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with each step's earliest timestamp and the hours between steps."""
    return funnel.timelines(fct_funnel(spark, data_dir))


def step_duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median hours between steps by country and device."""
    return funnel.compute_step_duration_medians(
        fct_funnel(spark, data_dir), profiles(spark, data_dir)
    )


def funnel_dropoff_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel drop-off by country, device and channel."""
    return funnel.compute_dropoff_by_segment(
        fct_funnel(spark, data_dir), profiles(spark, data_dir)
    )


def funnel_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly signup cohort's funnel with the previous month's."""
    return funnel.compute_cohort_conversion(
        fct_funnel(spark, data_dir), profiles(spark, data_dir)
    )


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who reached signup, KYC approval, card activation and first top-up."""
    return funnel.user_funnel(dim_users(spark, data_dir))


def onboarding_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day user backlog and its age for each onboarding stage."""
    return backlog.backlog_by_day(dim_users(spark, data_dir))


def stage_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel by marketing channel, with spend per stage."""
    return funnel.compute_stage_spend(dim_users(spark, data_dir))


def milestone_durations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours to KYC, card activation and first transaction by marketing channel."""
    return funnel.compute_milestone_durations(dim_users(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who complete the steps in order within 30 days of their first signup view."""
    return journeys.ordered_funnel(fct_funnel(spark, data_dir))


def funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user paths through the funnel, including those with skipped or out-of-order steps."""
    return journeys.compute_funnel_paths(fct_funnel(spark, data_dir))


def funnel_completion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a user at each step eventually tops up."""
    return journeys.completion_chance(fct_funnel(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day and step."""
    return volumes.daily_funnel(fct_funnel(spark, data_dir))


def daily_funnel_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volumes with a seven-day moving average and alerts on spikes and drops."""
    return volumes.compute_trend_alerts(fct_funnel(spark, data_dir))


def launch_before_after(
    spark: SparkSession, data_dir: str, launch_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Compare daily volumes by device for the four weeks before and after a feature launch."""
    return volumes.compare_pre_post_launch(
        fct_funnel(spark, data_dir), profiles(spark, data_dir), launch_date
    )


def experiment_funnel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per A/B test arm, with lift and significance against control."""
    return experiments.compute_funnel_lift(
        read_assignments(spark, data_dir), fct_funnel(spark, data_dir)
    )


def activation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by card activation rate."""
    return activation.ranked_rates(dim_users(spark, data_dir), "country")


def activation_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device platforms by card activation rate."""
    return activation.ranked_rates(dim_users(spark, data_dir), "device")


def recent_activation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activation rates and confidence intervals by country, for all and recent signups."""
    return activation.rates_with_intervals(dim_users(spark, data_dir))


def activation_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative card activation rate by days since signup and device."""
    return activation.survival_curve(
        dim_users(spark, data_dir), read_feed(spark, data_dir, CARDS)
    )


def mix_adjusted_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activation rates by channel, reweighted to the overall country and device mix."""
    return activation.mix_adjusted_rates(dim_users(spark, data_dir))


def kyc_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of KYC duration for approved users."""
    return kyc.duration_histogram(dim_users(spark, data_dir))


def kyc_duration_histogram_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of KYC duration per device, using 30 shared bins."""
    return kyc.duration_histogram(dim_users(spark, data_dir), segments=["device"])


def kyc_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KYC duration percentiles in hours for approved users, by signup month and country."""
    return kyc.compute_duration_percentiles(dim_users(spark, data_dir))


def kyc_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's KYC status history as validity intervals (SCD Type 2)."""
    return kyc.build_status_history(read_feed(spark, data_dir, KYC))


def kyc_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize KYC retry frequency, time to retry and retry outcomes."""
    return kyc.compute_retry_outcomes(read_feed(spark, data_dir, KYC))


def transactions_without_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made while the user's KYC status was not approved."""
    attempts = read_feed(spark, data_dir, KYC)
    return kyc.transactions_without_approval(
        fct_transactions(spark, data_dir), attempts
    )


def transaction_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of transactions per type."""
    return spend.type_share(fct_transactions(spark, data_dir))


def type_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transaction types by country and by device."""
    return spend.type_share_by_segment(
        fct_transactions(spark, data_dir), profiles(spark, data_dir)
    )


def type_share_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share of count and amount by user tenure."""
    return spend.compute_type_share_by_tenure(
        fct_transactions(spark, data_dir), profiles(spark, data_dir)
    )


def spend_per_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active users and their mean spend by country and device."""
    return spend.compute_spend_per_active_user(
        fct_transactions(spark, data_dir), profiles(spark, data_dir)
    )


def top_spenders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders per country and their share of its total spend."""
    return spend.get_top_spenders(
        fct_transactions(spark, data_dir), profiles(spark, data_dir)
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores from 1 to 5 for each user."""
    return spend.rfm_segments(fct_transactions(spark, data_dir))


def category_amount_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of amounts for the six most frequent categories."""
    return amounts.category_boxes(fct_transactions(spark, data_dir))


def category_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with amounts outside their category's box-plot fences."""
    return amounts.category_outliers(fct_transactions(spark, data_dir))


def log_amount_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize log-scaled card payment amounts by merchant country and category."""
    return amounts.log_card_payments(fct_transactions(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users with a transaction per calendar month."""
    return engagement.monthly_active_users(fct_transactions(spark, data_dir))


def active_users_by_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly users with a card payment, a transaction, an app event, or any of these."""
    events = fct_funnel(spark, data_dir)
    return engagement.active_users_by_definition(
        fct_transactions(spark, data_dir), events
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly active user growth into new, retained, resurrected and churned users."""
    return engagement.growth_accounting(fct_transactions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day and 30-day active users, with stickiness."""
    return engagement.rolling_active_users(fct_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by monthly signup cohort, with cumulative spend per user."""
    return engagement.cohort_retention(
        fct_transactions(spark, data_dir), profiles(spark, data_dir)
    )


def raw_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown users, duplicates, and invalid timestamps and codes per raw table."""
    return quality.audit_raw_tables(read_raw_tables(spark, data_dir))


def reconcile_funnel_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone mismatches between app tracking and the source tables."""
    return quality.reconcile_funnel(read_raw_tables(spark, data_dir))


def tracking_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of source milestones with an app event to detect tracking outages."""
    return quality.compute_tracking_coverage(read_raw_tables(spark, data_dir))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and late arrivals per table and daily load to detect backfills."""
    return quality.load_freshness(read_raw_tables(spark, data_dir))


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's initial metrics with those restated for late-arriving rows."""
    return quality.compute_late_row_restatement(
        read_feed(spark, data_dir, TRANSACTIONS)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate active users at every grain from the sketches alone."""
    activity_dir = output_dir or new_scratch_dir(spark, "activity")
    activity = approximate.DailyActivity(spark, activity_dir)
    arrival_tracker = FileArrivalTracker(spark, data_dir, [TRANSACTIONS], activity_dir)
    for load_number, tables in arrival_tracker.loads_after(activity.table.version()):
        activity.add(load_number, *tables)
    return activity.active_users()


def approx_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per step over a cube of country, device and channel, including subtotals."""
    return approximate.funnel_cube(
        fct_funnel(spark, data_dir), profiles(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of amounts per month and category."""
    return approximate.amount_quantiles(fct_transactions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 1% of a month's transactions."""
    return approximate.heavy_users(fct_transactions(spark, data_dir))
