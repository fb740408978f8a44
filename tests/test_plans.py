"""Plan properties: work stays in the JVM, filters reach the scan, small sides broadcast."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from loomstat.plans import weather_queries as wq

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(wq.pair_in_order(spark, data_dir()))
    assert "PushedFilters: [In(element, [TMAX,TMIN]), IsNotNull(value)" in text
    assert "ReadSchema: struct<seq:bigint,station:string,obs_date:string,element:string,value:double>" in text


def test_hot_key_table_is_broadcast(spark):
    text = plan(wq.pair_in_order(spark, data_dir()))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_positions_with_many_partitions_and_wide_rows(spark):
    from pyspark.sql import functions as F

    from loomstat.operators.order import sort_by_key

    n = 400_000
    rows = spark.range(n).select(
        F.format_string("S%09d", (F.col("id") * 7919) % n).alias("station"), F.repeat(F.lit("x"), 60).alias("name"), ((F.col("id") * 7919) % n).alias("place")
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = sort_by_key(rows, ["station"]).agg(F.count("*"), F.count_distinct("pos"), F.count_if(F.col("pos") != F.col("place") + 1)).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(got) == (n, n, 0)
