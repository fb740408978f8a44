"""Every report equals its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, data_dir
from loomstat.operators import weather as W
from loomstat.plans import weather_queries as wq


def test_float32_mean_matches_within_float_precision(spark, duck):
    assert_matches_sql(wq.daily_mean_range_float32(spark, data_dir()), duck, W.DAILY_MEAN_RANGE_FLOAT32_SQL, rel=1e-6)


def test_sorted_rows_come_in_order(spark):
    rows = wq.sort_by_key(spark, data_dir()).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [r.station.encode() for r in rows]
    assert keys == sorted(keys)


def test_station_daily_range_is_in_date_order(spark):
    dates = [r.obs_date for r in wq.station_daily_range(spark, data_dir()).collect()]
    assert dates == sorted(dates)
