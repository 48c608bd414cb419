import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from funnelhouse.sources import versioned
from funnelhouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    new_scratch_dir,
    get_checkpoint_dir,
)
from funnelhouse.sources.versioned import VersionedTable
from tests.support import SimulatedCrash, make_df, rows_of, stop_at_call

SCHEMA = "user_id long, score int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["user_id"], snapshot_every=3)


def commit(table, version, rows, deleted=()):
    delete_keys_df = make_df(table.spark, "user_id long", [(key,) for key in deleted])
    table.commit(
        version, make_df(table.spark, SCHEMA, rows), delete_keys_df if deleted else None
    )


def test_each_version_reflects_upserts_and_deletes_in_commit_order(spark, table):
    batches = [
        ({1: 10, 2: 20, None: 0}, []),
        ({2: 21, 3: 30}, [1]),
        ({None: 1, 3: 31}, [3]),
        ({1: 11}, [None, 9]),
        ({}, []),
    ]
    expected_states = [{}]
    for version, (upserts, deleted) in enumerate(batches, start=1):
        commit(table, version, upserts.items(), deleted)
        retained = {
            key: value
            for key, value in expected_states[-1].items()
            if key not in deleted
        }
        expected_states.append(retained | upserts)
    for version, expected in enumerate(expected_states):
        assert rows_of(table.read(version)) == rows_of(expected.items())
    lookup_keys_df = make_df(spark, "user_id long", [(2,), (2,), (9,)])
    assert rows_of(table.read(of_users=lookup_keys_df)) == [(2, 21)]

    obsolete_dirs = table.obsolete_folders()
    assert len(obsolete_dirs) == 2
    for path in obsolete_dirs:
        shutil.rmtree(path)
    assert rows_of(table.read(4)) == rows_of(expected_states[4].items())
    assert rows_of(table.read()) == rows_of(expected_states[5].items())


def test_commit_is_idempotent_and_rejects_version_gaps(table):
    commit(table, 1, [(1, 10)])
    commit(table, 1, [(1, 99)])
    with pytest.raises(ValueError, match="version 2 next"):
        commit(table, 3, [(1, 30)])
    assert rows_of(table.read()) == [(1, 10)]


def test_interrupted_commit_is_not_visible_and_can_be_retried(table):
    commit(table, 1, [(1, 10)])
    with stop_at_call(versioned, "mark_complete"), pytest.raises(SimulatedCrash):
        commit(table, 2, [(1, 99), (2, 99)])
    assert rows_of(table.read()) == [(1, 10)]
    commit(table, 2, [(1, 11)])
    assert rows_of(table.read()) == [(1, 11)]


def test_interrupted_snapshot_causes_no_data_loss(table):
    commit(table, 1, [(1, 10)])
    commit(table, 2, [(2, 20)])
    with stop_at_call(versioned, "mark_complete", number=2), pytest.raises(
        SimulatedCrash
    ):
        commit(table, 3, [(1, 11)])
    assert rows_of(table.read()) == [(1, 11), (2, 20)]


def test_table_without_primary_key_keeps_duplicates(spark, tmp_path):
    append_only_table = VersionedTable(spark, str(tmp_path), SCHEMA, snapshot_every=2)
    for version in (1, 2, 3):
        commit(append_only_table, version, [(1, 10)])
    assert rows_of(append_only_table.read()) == [(1, 10)] * 3


def test_snapshots_rewrite_only_high_churn_partitions_and_lookups_prune_partitions(
    spark, tmp_path
):
    partition = F.floor(F.col("user_id") / 100)
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["user_id"], partition, snapshot_every=12
    )
    expected = dict.fromkeys(range(300), 0)
    commit(table, 1, expected.items())
    commit(table, 2, [(100, 2)], deleted=[101])
    for version in range(3, 26):
        commit(table, version, [(version, version)])
    expected |= {100: 2} | {version: version for version in range(3, 26)}
    del expected[101]

    assert {path.name for path in tmp_path.glob("snapshot-*/part=*")} == {"part=0"}
    for path in table.obsolete_folders():
        shutil.rmtree(path)
    assert rows_of(table.read()) == rows_of(expected.items())
    lookup_df = table.read(of_users=make_df(spark, "user_id long", [(250,)]))
    assert rows_of(lookup_df) == [(250, 0)]
    assert {Path(f).parent.name for f in lookup_df.inputFiles() if "part=" in f} == {
        "part=2"
    }


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "run")
    second_dir = new_scratch_dir(spark, "run")
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get(CHECKPOINT_DIR_SETTING))


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_checkpoint_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_stub_session("yarn"))
