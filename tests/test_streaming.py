"""Test that results are independent of arrival order, batch boundaries, crashes and restarts."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.catalog import all_queries, sql_definition
from funnelhouse.sources import versioned
from funnelhouse.sources.feeds import FUNNEL_EVENTS, TRANSACTIONS, stream_feed
from funnelhouse.streaming import queries
from funnelhouse.streaming.sessions import OnboardingSessions
from funnelhouse.streaming.stalls import StalledOnboarding
from funnelhouse.streaming.transactions import HourlySpend, TransactionFact
from funnelhouse.streaming.user_counts import DailyFunnel
from tests.awkward_data import generate_edge_case_tables, land_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    rows_of,
    settings,
    stop_at_call,
    get_peak_execution_memory,
)

STREAMING_QUERIES = [name for name in all_queries() if name.startswith("stream_")]
NOON = at("2024-05-01 12:00")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_shuffled_batches(seed: int) -> list[dict]:
    rng = random.Random(seed)
    batches = [{}, {}, {}]
    for name, table in generate_edge_case_tables(seed).items():
        shuffled_indices = rng.sample(range(table.num_rows), table.num_rows)
        for batch_index, batch in enumerate(batches):
            batch[name] = table.take(shuffled_indices[batch_index::3])
    return batches


def remove_last_batch_commit(job_dir):
    """Delete each checkpoint's last commit log entry to simulate a crash just before the commit."""
    for commits_dir in job_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_sql_with_out_of_order_rows_and_crash_recovery(spark, tmp_path, name):
    data_dir = tmp_path / "landed"
    job_dir = tmp_path / "job"
    first_batch, second_batch, third_batch = make_shuffled_batches(seed=2)
    if name == "stream_monthly_active_users":
        first_batch["raw_users"] = generate_edge_case_tables(seed=2)["raw_users"]
        del second_batch["raw_users"], third_batch["raw_users"]

    def run_query():
        return all_queries()[name](spark, str(data_dir), str(job_dir))

    land_tables(first_batch, data_dir, part=1)
    run_query()

    land_tables(second_batch, data_dir, part=2)
    if name != "stream_fct_transactions":
        table_count = len(list(job_dir.glob("*/changes-*1")))
        with stop_at_call(versioned, "mark_complete", table_count):
            pytest.raises(StreamingQueryException, run_query)
    assert_matches_sql(run_query(), sql_definition(name), data_dir)

    remove_last_batch_commit(job_dir)
    land_tables(third_batch, data_dir, part=3)
    assert_matches_sql(run_query(), sql_definition(name), data_dir)


def test_running_job_ingests_one_new_file_per_micro_batch(spark, tmp_path):
    first_batch, *later_batches = make_shuffled_batches(seed=3)
    data_dir = land_tables(first_batch, tmp_path / "landed")
    job = DailyFunnel(spark, str(tmp_path / "job"), interval="100 milliseconds")
    [query] = job.start(stream_feed(spark, data_dir, FUNNEL_EVENTS, files_per_batch=1))
    try:
        for batch_index, batch in enumerate(later_batches, start=1):
            land_tables(batch, tmp_path / "landed", batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.counts.version() == 3
    assert_matches_sql(job.read(), sql_definition("stream_daily_funnel"), data_dir)


def test_fact_table_is_partitioned_by_month_without_buffering(
    spark, awkward_dir, tmp_path
):
    job = TransactionFact(spark, str(tmp_path))
    [query] = job.start(stream_feed(spark, awkward_dir, TRANSACTIONS))
    query.awaitTermination()

    assert get_peak_execution_memory(spark, query.runId) == 0
    assert len(list(tmp_path.glob("fct_transactions/transaction_month=*"))) > 1
    stored_df = job.read().drop("transaction_month")
    assert_matches_sql(
        stored_df, sql_definition("stream_fct_transactions"), awkward_dir
    )


def test_rows_beyond_allowed_lateness_go_to_side_table(spark, awkward_dir, tmp_path):
    job = HourlySpend(spark, str(tmp_path))
    job.run(stream_feed(spark, awkward_dir, TRANSACTIONS))
    late_sql = "FROM raw_transactions WHERE (load_date <= transaction_time::DATE + 3) IS NOT TRUE"
    assert_matches_sql(job.read_set_aside(), late_sql, awkward_dir)


def iter_batch_results(spark, query, root, batches):
    for index, batch in enumerate(batches):
        rows = [
            (user, 0, step, NOON + offset, date(2025, 1, 1))
            for user, step, offset in batch
        ]
        events = {
            FUNNEL_EVENTS.table: make_arrow_table(rows, FUNNEL_EVENTS.landed_schema)
        }
        yield rows_of(
            query(spark, land_tables(events, root / "landed", index), str(root / "job"))
        )


def test_inactive_user_stalls_and_late_event_retracts_stall(spark, tmp_path):
    timeout = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    batches = [
        [(1, "VIEWED_SIGNUP", timedelta(0)), (None, "HELP_OPENED", timeout)],
        [(None, "HELP_OPENED", timeout + epsilon)],
        [(1, "STARTED_REGISTRATION", timeout + epsilon)],
        [(1, "STARTED_REGISTRATION", timeout)],
    ]
    results = iter_batch_results(
        spark, queries.stream_stalled_onboarding, tmp_path, batches
    )
    assert list(results) == [
        [],
        [(1, 1, "VIEWED_SIGNUP", NOON, None)],
        [(1, 1, "VIEWED_SIGNUP", NOON, NOON + timeout + epsilon)],
        [],
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    hour = timedelta(hours=1)
    batches = [
        [(1, "HELP_OPENED", timedelta(0)), (1, "KYC_COMPLETED", hour)],
        [(1, "VIEWED_SIGNUP", hour / 2)],
    ]
    results = iter_batch_results(
        spark, queries.stream_onboarding_sessions, tmp_path, batches
    )
    assert list(results) == [
        [(1, NOON, NOON, 1, None), (1, NOON + hour, NOON + hour, 1, 3)],
        [(1, NOON, NOON + hour, 3, 3)],
    ]


def test_session_merge_writes_only_affected_rows(spark, tmp_path):
    hour = timedelta(hours=1)
    batches = [
        [(1, "HELP_OPENED", n * hour) for n in hours]
        for hours in (range(5_000), [11.5])
    ]
    results = iter_batch_results(
        spark, queries.stream_onboarding_sessions, tmp_path, batches
    )
    assert list(map(len, results)) == [5_000, 4_999]
    [changes_dir] = tmp_path.glob("job/sessions/changes-*2")
    assert spark.read.parquet(str(changes_dir)).count() == 3


@pytest.mark.parametrize("job", [DailyFunnel, OnboardingSessions, StalledOnboarding])
def test_each_micro_batch_is_read_once(spark, tmp_path, job):
    for batch_index in (0, 1):
        rows = [
            (user, 1, "VIEWED_SIGNUP", NOON, date(2025, 1, 1)) for user in range(50)
        ]
        events = {
            FUNNEL_EVENTS.table: make_arrow_table(rows, FUNNEL_EVENTS.landed_schema)
        }
        data_dir = land_tables(events, tmp_path / "landed", batch_index)
    stream_df = stream_feed(spark, data_dir, FUNNEL_EVENTS, files_per_batch=1)
    [query] = job(spark, str(tmp_path / "job")).start(stream_df)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [50, 50]
