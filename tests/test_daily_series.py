"""Series without gaps, breaks, and settling estimates on small made-up readings."""

from __future__ import annotations

import math
import statistics

import pytest

from table_checks import assert_matches_sql, data_dir, final_plan
from loomstat.operators import daily_series as D
from loomstat.plans import jobs


def readings(spark, *rows):
    return spark.createDataFrame(rows, "station string, obs_date string, element string, value double")


def test_gaps_lie_on_straight_lines_and_ends_stay_open(spark):
    rows = [
        ("A", "20130227", "TMAX", 100.0), ("A", "20130227", "TMAX", 80.0), ("A", "20130302", "TMAX", 160.0), ("A", "20130301", "TMAX", -9999.0),
        ("A", "20130228", "TMIN", 10.0), ("A", "20130303", "TMIN", 40.0), ("A", "20130230", "TMAX", 1.0), ("A", "20130305", "PRCP", 1.0), ("B", "20130101", "TMIN", 5.0),
    ]
    got = [tuple(r) for r in D.complete_daily_series(readings(spark, *rows)).orderBy("station", "obs_date").collect()]
    assert got == [
        ("A", "20130227", 10.0, False, None, False), ("A", "20130228", 12.0, True, 1.0, False), ("A", "20130301", 14.0, True, 2.0, True),
        ("A", "20130302", 16.0, False, 3.0, True), ("A", "20130303", None, False, 4.0, False), ("B", "20130101", None, False, 0.5, False),
    ]


def test_break_is_where_the_range_jumps(spark):
    def station(name, ranges):
        return [(name, f"2013{1 + i // 28:02}{1 + i % 28:02}", e, v) for i, r in enumerate(ranges) for e, v in (("TMAX", r), ("TMIN", 0.0))]

    rows = station("jump", [50.0] * 12 + [90.0] * 28) + station("flat", [50.0] * 40) + station("short", [50.0] * 9 + [90.0] * 20)
    rows += station("tie", [50.0] * 15 + [90.0] * 10 + [50.0] * 15)  # both ends of the middle part split equally well
    got = {r.station: r for r in D.station_breaks(readings(spark, *rows)).collect()}
    assert set(got) == {"jump", "tie"}
    assert tuple(got["jump"])[1:5] == (40, "20130113", 5.0, 9.0)
    assert math.isclose(got["jump"].statistic, 39)  # the means explain the whole variance
    assert got["tie"].break_date == "20130116"


def test_job_writes_what_its_sql_states_and_refuses_an_existing_folder(spark, duck, scratch_dir):
    source = f"{data_dir()}/observations.parquet"
    assert_matches_sql(jobs.complete_daily_series_job(spark, source, f"{scratch_dir}/out"), duck, D.COMPLETE_DAILY_SERIES_SQL)
    with pytest.raises(jobs.JobError):
        jobs.complete_daily_series_job(spark, source, f"{scratch_dir}/out")


def test_dates_between_readings_are_added_last(spark):
    series = D.complete_daily_series(readings(spark, ("A", "10130101", "TMAX", 0.0), ("A", "20130101", "TMAX", 100.0)))
    plan = final_plan(series)
    assert series.count() == 365244 and plan.index("Generate") < plan.index("Window")
