"""Deliveries withdrawn from saved daily means, on small made-up readings."""

from __future__ import annotations

import os

import pytest

from loomstat.operators.weather import daily_mean_range
from loomstat.plans import jobs
from loomstat.plans.__main__ import main as cli_main

ROWS = [
    (1, "a", "S", "20130101", "TMAX", 100.0), (2, "b", "S", "20130101", "TMAX", 140.0), (3, "c", "S", "20130101", "TMIN", 60.0),
    (4, "b", "S", "20130102", "TMAX", 90.0), (5, "c", "S", "20130102", "TMIN", 50.0),
    (6, "a", "S", "20130103", "TMAX", 90.0), (7, "c", "S", "20130103", "TMIN", 20.0),
]


def test_withdrawn_deliveries_leave_no_trace_and_other_dates_alone(spark, scratch_dir):
    source, saved = os.path.join(scratch_dir, "obs"), os.path.join(scratch_dir, "saved")
    obs = spark.createDataFrame(ROWS, "seq long, file string, station string, obs_date string, element string, value double")
    obs.write.parquet(source)

    def result(df):
        return sorted(tuple(r) for r in df.collect())

    assert result(jobs.save_daily_means_job(spark, source, saved)) == [("20130101", 8.0, 1), ("20130102", 4.0, 1), ("20130103", 7.0, 1)]
    once = [("20130101", 4.0, 1), ("20130103", 7.0, 1)]  # the low of the first day now pairs with the earlier high
    assert result(jobs.withdraw_delivery_job(spark, source, saved, "b")) == once
    written = spark.read.parquet(f"{saved}/means/batch={1:012d}")
    assert {r.obs_date for r in written.collect()} == {"20130101", "20130102"}
    assert result(jobs.withdraw_delivery_job(spark, source, saved, "b")) == once
    assert result(jobs.withdraw_delivery_job(spark, source, saved, "unknown")) == once
    assert result(jobs.withdraw_delivery_job(spark, source, saved, "a")) == result(daily_mean_range(obs.where("file = 'c'"))) == []


def test_failures_are_not_silent(spark, scratch_dir):
    with pytest.raises(jobs.JobError):
        jobs.withdraw_delivery_job(spark, "unused", os.path.join(scratch_dir, "none"), "a")
    assert cli_main(["withdraw_delivery", "unused", os.path.join(scratch_dir, "none"), "a"]) == 1
