"""Streams over small made-up deliveries, stopped and restarted between them.

All readings, draws and lines below are invented for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import types as T

from loomstat.streaming import merges

OBS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
DRAWS = T.StructType(
    [T.StructField("stream_id", T.LongType()), T.StructField("draw_no", T.LongType()), T.StructField("u", T.DoubleType())]
)
TEXT = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType())]
)


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_station_day_merge_is_idempotent(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    rows = [(1, "f", "S", "20130101", "TMAX", 50.0), (2, "f", "S", "20130101", "TMIN", 10.0)]
    deliver(spark, rows, OBS, src)
    deliver(spark, rows, OBS, src)
    deliver(spark, [(3, "g", "S", "20130101", "TMAX", 70.0), (4, "g", "T", "20130101", "TMAX", 1.0)], OBS, src)
    run(merges.start_station_day_range_upsert(spark, src, OBS, out, ck))
    got = [tuple(r) for r in merges.read_station_day_ranges(spark, out).collect()]
    assert got == [("S", "20130101", 70.0, 10.0, 6.0)]


def test_station_list_keeps_the_first_delivery(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    schema = merges.STATION_LIST
    deliver(spark, [("A", "Alpha", 1.0, 2.0, None, "AA", "Europe")], schema, src)
    run(merges.start_station_list_upsert(spark, src, schema, out, ck))
    deliver(spark, [("A", "Other", 1.0, 2.0, None, "AA", "Asia"), ("B", "Beta", 3.0, 4.0, 5.0, "BB", None)], schema, src)
    run(merges.start_station_list_upsert(spark, src, schema, out, ck))
    got = sorted(tuple(r) for r in merges.read_station_list(spark, out).collect())
    assert got == [("A", "Alpha", 1.0, 2.0, None, "AA", "Europe"), ("B", "Beta", 3.0, 4.0, 5.0, "BB", None)]


def states(query):
    run(query)
    return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)
