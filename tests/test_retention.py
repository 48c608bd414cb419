"""Tests for purging dormant users: retention rules, crash recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from funnelhouse.cli import main
from funnelhouse.sources import runs
from funnelhouse.sources.feeds import (
    CARDS,
    FUNNEL_EVENTS,
    KYC,
    TRANSACTIONS,
    USERS,
    RawTables,
)
from funnelhouse.warehouse import store
from funnelhouse.warehouse.retention import purge_dormant
from tests.support import SimulatedCrash, at, make_df, rows_of, stop_at_call

CUTOFF = date(2024, 4, 1)
EARLY, JUST_BEFORE, ON_CUTOFF = map(
    at, ("2024-01-05", "2024-03-31 23:59:59.999999", "2024-04-01")
)
# Purged: user 1 was last active a microsecond before the cutoff, and 9 is not in the user table.
# Retained: users 2, 3 and 4 each have recent activity in only one table, and 5 has no timestamps.
DORMANT_USER_IDS = {1, 9}
EXPECTED_TOTALS = [
    ("dim_users", None, 0, 0, 1, 1),
    ("dim_users", date(2024, 1, 1), 1, 1, 3, 3),
    ("fct_funnel", None, 1, 1, 1, 1),
    ("fct_funnel", date(2024, 1, 1), 1, 1, 0, 0),
    ("fct_funnel", date(2024, 4, 1), 0, 0, 1, 1),
    ("fct_transactions", date(2024, 1, 1), 0, 0, 3, 1),
    ("fct_transactions", date(2024, 3, 1), 2, 1, 0, 0),
    ("fct_transactions", date(2024, 4, 1), 0, 0, 1, 1),
]


@pytest.fixture
def stored(spark, tmp_path):
    signups = [(1, EARLY), (2, EARLY), (3, EARLY), (4, EARLY), (5, None)]
    payments = [*[(1, JUST_BEFORE), (3, EARLY)] * 2, (3, ON_CUTOFF), (None, EARLY)]
    events = [(1, None), (4, ON_CUTOFF), (5, None), (9, EARLY)]
    raw = RawTables(
        make_df(
            spark, USERS.schema, [(*row, "DE", "iOS", "Organic") for row in signups]
        ),
        make_df(spark, KYC.schema, []),
        make_df(spark, CARDS.schema, [(2, ON_CUTOFF, "Virtual")]),
        make_df(
            spark,
            TRANSACTIONS.schema,
            [(*row, 1.0, None, None, None) for row in payments],
        ),
        make_df(
            spark,
            FUNNEL_EVENTS.schema,
            [(user_id, 1, "VIEWED_SIGNUP", ts) for user_id, ts in events],
        ),
    )
    return list(map(rows_of, store.rebuild_warehouse(raw, tmp_path, by_date=True)))


def read_warehouse_rows(spark, warehouse_dir):
    return list(map(rows_of, store.read_warehouse(spark, warehouse_dir)))


def exclude_dormant_users(tables):
    return [[row for row in rows if row[0] not in DORMANT_USER_IDS] for rows in tables]


def test_purge_is_atomic_and_completes_on_retry(spark, stored, tmp_path):
    for crash_point in ((store, "_write", 2), (runs, "mark_complete", 1)):
        with stop_at_call(*crash_point), pytest.raises(SimulatedCrash):
            purge_dormant(spark, tmp_path, CUTOFF)
        assert read_warehouse_rows(spark, tmp_path) == stored

    result = purge_dormant(spark, tmp_path, CUTOFF)
    assert rows_of(result.totals) == EXPECTED_TOTALS
    assert read_warehouse_rows(spark, tmp_path) == exclude_dormant_users(stored)
    [retained_run_dir] = set(tmp_path.iterdir()) - set(
        map(Path, result.folders_to_remove)
    )
    assert retained_run_dir == max(tmp_path.iterdir())
    assert (
        retained_run_dir / "fct_transactions" / "transaction_date=2024-04-01"
    ).is_dir()


def test_purge_command_logs_previous_run_and_is_idempotent(
    spark, stored, tmp_path, caplog
):
    main(["purge", "--warehouse", str(tmp_path), "--cutoff", "2024-04-01"])
    assert str(min(tmp_path.iterdir())) in caplog.text

    rerun = purge_dormant(spark, tmp_path, CUTOFF)
    assert rows_of(rerun.totals) == [
        (*row[:2], 0, 0, *row[4:]) for row in EXPECTED_TOTALS if row[4]
    ]
    assert read_warehouse_rows(spark, tmp_path) == exclude_dormant_users(stored)
    assert list(runs.RunStore(spark, tmp_path).published()) == [2, 1]
