from unittest.mock import patch

import pytest

from funnelhouse.llm.key_sets import KeySet
from funnelhouse.operators import joins
from tests.support import get_final_plan, make_df, rows_of

NUMBERS = [None, -(2**63), *range(-70, 135), 2**63 - 1]


@pytest.mark.parametrize("most_broadcast", [0, 1_000], ids=["shuffled", "broadcast"])
def test_keep_and_drop_split_rows_by_key_membership(spark, most_broadcast):
    rows = [(file, n, f"text {n}") for file in (1, 2, None) for n in NUMBERS] * 2
    members = {(1, n) for n in (-(2**63), -65, -64, -1, 0, 63, 64, 127)} | {
        (2, 2**63 - 1),
        (2, 1),
    }
    key_rows = [*members, *members, (1, None), (None, 5)]
    df = make_df(spark, "file long, row long, text string", rows)
    with patch.object(joins, "_MAX_BROADCAST_ROWS", most_broadcast):
        keys = KeySet(make_df(spark, "file long, row long", key_rows))
    assert rows_of(keys.keep(df)) == rows_of(row for row in rows if row[:2] in members)
    assert rows_of(keys.drop(df)) == rows_of(
        row for row in rows if row[:2] not in members
    )


def test_consecutive_keys_are_packed_to_fit_broadcast_limit(spark):
    with patch.object(joins, "_MAX_BROADCAST_ROWS", 10):
        matched_df = KeySet(spark.range(640)).keep(spark.range(1_000))
    assert matched_df.count() == 640
    assert "hashpartitioning" not in get_final_plan(matched_df)


def test_empty_key_set_matches_no_rows(spark):
    keys = KeySet(spark.range(0))
    assert (keys.keep(spark.range(3)).count(), keys.drop(spark.range(3)).count()) == (
        0,
        3,
    )
