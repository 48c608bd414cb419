from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from funnelhouse.functions import times
from funnelhouse.functions.latest import latest_value
from funnelhouse.functions.money import sum_euros
from funnelhouse.functions.statistics import two_proportion_z, wilson_interval
from tests.support import at, make_df, rows_of, settings

HOUR = timedelta(hours=1)
NOON = at("2024-01-01 12:00")
EVENING = at("2024-01-01 20:00")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone_in_dst_gap(spark, zone):
    start = at("2024-03-31 01:00")
    end = at("2024-03-31 02:30:00.000001")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = make_df(
            spark, "start timestamp_ntz, end timestamp_ntz", [(start, end)]
        ).select(
            times.seconds_between("start", "end"),
            times.seconds_between("end", "start"),
            times.hour_start("end"),
            times.time_bucket("end", HOUR) - times.time_bucket("start", HOUR),
        )
        assert rows_of(result_df) == [
            (5400.000001, -5400.000001, at("2024-03-31 02:00"), 1)
        ]


def test_weeks_start_on_monday_across_year_boundary(spark):
    sunday_df = make_df(spark, "time timestamp_ntz", [(at("2025-01-05 23:59:59"),)])
    assert dict(rows_of(sunday_df.select(times.explode_periods("time")))) == {
        "day": date(2025, 1, 5),
        "week": date(2024, 12, 30),
        "month": date(2025, 1, 1),
        "year": date(2025, 1, 1),
    }


def test_sum_euros_avoids_floating_point_error(spark):
    amounts = [1e15, *[0.1] * 10, 0.07, 1.15, -1e15, None]
    total_df = make_df(
        spark, "amount_eur double", [(amount,) for amount in amounts]
    ).agg(sum_euros())
    assert rows_of(total_df) == [(2.22,)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("FAILED", NOON), ("APPROVED", EVENING)], "APPROVED"),
        ([("FAILED", NOON), (None, EVENING)], "FAILED"),
        ([("APPROVED", None), ("FAILED", EVENING)], "APPROVED"),
        ([("APPROVED", NOON), ("FAILED", NOON)], "FAILED"),
        ([("🐾", None), ("～", None)], "🐾"),
        ([(None, NOON)], None),
    ],
)
def test_latest_value(spark, rows, expected):
    attempts_df = make_df(spark, "status string, time timestamp_ntz", rows)
    assert rows_of(attempts_df.agg(latest_value("status", "time"))) == [(expected,)]


def test_rate_statistics_match_reference_values(spark):
    lower, upper = wilson_interval(F.lit(81), F.lit(263))
    z_score = two_proportion_z(F.lit(60), F.lit(100), F.lit(40), F.lit(100))
    zero_variance_z = two_proportion_z(F.lit(5), F.lit(5), F.lit(7), F.lit(7))
    [row] = rows_of(spark.range(1).select(lower, upper, z_score, zero_variance_z))
    assert row[:3] == pytest.approx((0.2553, 0.3662, 2.8284), abs=1e-4)
    assert row[3] is None
