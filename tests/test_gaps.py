"""Reporting gaps of a stream and tables merged when read, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from pyspark.sql import types as T

from loomstat.streaming import gaps

OBS = T.StructType([T.StructField(c, T.StringType()) for c in ("station", "obs_date", "element")])


def test_spans_do_not_depend_on_the_order_of_dates():
    rng = random.Random(1)
    for _ in range(200):
        days = [rng.randrange(60) for _ in range(rng.randrange(1, 12))]
        spans = []
        for batch in itertools.batched(days, 3):
            spans = gaps.join_spans([*spans, *((d, d) for d in batch)], 7)
        ordered = sorted(days)
        assert gaps.gaps_between(spans) == {(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > 7}


def test_late_dates_correct_reported_gaps(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    expected = [
        (["20130101", "20130201", "20130109"], {("20130101", "20130109", 7), ("20130109", "20130201", 22)}),
        (["20130120"], {("20130101", "20130109", 7), ("20130109", "20130120", 10), ("20130120", "20130201", 11)}),  # splits
        (["20130103", "20130103"], {("20130109", "20130120", 10), ("20130120", "20130201", 11)}),  # removes
        (["20130122", "2013-01-12", "20130229", "", None], {("20130109", "20130120", 10), ("20130122", "20130201", 9)}),  # shortens
        (["20121231", "20130302"], {("20130109", "20130120", 10), ("20130122", "20130201", 9), ("20130201", "20130302", 28)}),
    ]
    for dates, found in expected:
        spark.createDataFrame([("S", d, "SNOW") for d in dates] + [("T", "20130101", None)], OBS).write.mode("append").parquet(src)
        for _ in range(2):  # the second start finds nothing new
            query = gaps.start_reporting_gaps(spark, src, OBS, out, ck)
            query.awaitTermination()
            assert query.exception() is None
        assert {tuple(r)[1:] for r in gaps.read_reporting_gaps(spark, out).collect()} == found


def test_stations_share_states(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, d) for d in ("src", "out", "ck"))
    spark.createDataFrame([(f"S{i}", d, "SNOW") for i in range(600) for d in ("20130101", "20130201")], OBS).write.parquet(src)
    query = gaps.start_reporting_gaps(spark, src, OBS, out, ck, files_per_batch=100)
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= gaps.STATION_SHARES
    assert gaps.read_reporting_gaps(spark, out).where("n_missing = 30").count() == 600
