"""Pairings, means and records on a small hand-made set of weather lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir, frames_equal
from loomstat.operators import weather as W
from loomstat.operators.scan import label_runs, ordered_scan
from loomstat.plans.tables import observations
from loomstat.sources.observations import parse_weather_lines, quarantine_weather_lines

# Made-up readings that cover each pairing case: a pair on the first line,
# another element in between, TMIN first, no TMIN, repeats, a negative range.
LINES = [
    "USW00094728,20130101,TMAX,44,,,X,2400",
    "USW00094728,20130101,TMIN,-33,,,X,2400",
    "USW00094728,20130101,PRCP,0,,,X,2400",
    "ST000000001,20130101,TMAX,300",
    "ST000000001,20130101,PRCP,5",
    "ST000000001,20130101,TMIN,180",
    "ST000000002,20130101,TMIN,10",
    "ST000000002,20130101,TMAX,60",
    "USW00094728,20130102,TMAX,6,,,X,2400",
    "ST000000001,20130102,TMAX,320",
    "ST000000001,20130102,TMAX,310",
    "ST000000001,20130102,TMIN,200",
    "ST000000001,20130102,TMIN,190",
    "ST000000002,20130102,TMAX,20",
    "ST000000002,20130102,TMIN,40",
]
STATIONS = [("USW00094728", "NorthAmerica"), ("ST000000001", "Africa"), ("ST000000002", "Europe")]


@pytest.fixture()
def obs(spark):
    raw = spark.createDataFrame([("w.csv", i + 1, line) for i, line in enumerate(LINES)], "file string, line_no bigint, line string")
    parsed = parse_weather_lines(raw, "fail")
    return parsed.withColumn("seq", F.col("line_no"))


@pytest.fixture()
def stations(spark):
    return spark.createDataFrame(STATIONS + STATIONS[:1], "station string, continent string")


def ranges(df):
    return sorted((r.station, r.obs_date, round(r.temp_range, 6)) for r in df.collect())


def test_ordered_pairs(obs):
    got = ranges(W.temperature_range(obs))
    assert got == [
        ("ST000000001", "20130101", 12.0),
        ("ST000000001", "20130102", 11.0),
        ("ST000000001", "20130102", 12.0),
        ("ST000000002", "20130102", -2.0),
        ("USW00094728", "20130101", 7.7),
    ]


def test_order_free_pairs(obs):
    got = ranges(W.pair_by_key(obs))
    assert got == [
        ("ST000000001", "20130101", 12.0),
        ("ST000000001", "20130102", 13.0),
        ("ST000000002", "20130101", 5.0),
        ("ST000000002", "20130102", -2.0),
        ("USW00094728", "20130101", 7.7),
    ]


def test_daily_means_by_both_pairings(obs):
    ordered = {r.obs_date: round(r.mean_range, 6) for r in W.daily_mean_range(obs).collect()}
    assert ordered == {"20130101": 9.85, "20130102": 7.0}
    by_key = {r.obs_date: round(r.mean_range, 6) for r in W.daily_mean_range(obs, pairing="by_key").collect()}
    assert by_key == {"20130101": round(24.7 / 3, 6), "20130102": 5.5}


def test_nested_records_give_the_same_means(obs):
    nested = W.records_mean_range(W.station_day_records(obs)).toPandas()
    flat = W.daily_mean_range(obs).toPandas()
    frames_equal(nested, flat)
    sizes = sorted(r.n_readings for r in W.station_day_records(obs).collect())
    assert sizes == [1, 2, 2, 3, 3, 4]


def test_continent_means(obs, stations):
    got = {(r.continent, r.obs_date): round(r.mean_range, 6) for r in W.continent_daily_mean_range(obs, stations).collect()}
    assert got == {
        ("Africa", "20130101"): 12.0,
        ("Africa", "20130102"): 11.5,
        ("Europe", "20130102"): -2.0,
        ("NorthAmerica", "20130101"): 7.7,
    }


def test_float32_mean_rounds_like_32_bit_arithmetic(obs):
    got = {r.obs_date: r.mean_range for r in W.daily_mean_range(obs, float32=True).collect()}
    import numpy as np

    r = [np.float32(np.float32(x) / np.float32(10)) for x in (77.0, 120.0)]
    expected = np.float32(np.float32(float(r[0]) + float(r[1])) / np.float32(2))
    assert got["20130101"] == pytest.approx(float(expected), abs=0)


def test_single_state_scan_per_file(obs):
    pairs = W.file_order_pairs(obs)
    got = sorted((r.station, r.obs_date, r.tmax - r.tmin) for r in pairs.collect())
    assert got == [
        ("ST000000001", "20130101", 120.0),
        ("ST000000001", "20130102", 110.0),
        ("ST000000001", "20130102", 120.0),
        ("ST000000002", "20130102", -20.0),
        ("USW00094728", "20130101", 77.0),
    ]


def test_malformed_lines_fail_or_drop(spark):
    # Made-up broken lines: one too short, one with a non-numeric TMAX.
    raw = spark.createDataFrame(
        [("b.csv", 1, "A,20130102"), ("b.csv", 2, "A,20130103,TMAX,abc"), ("b.csv", 3, "A,20130103,PRCP,M"), ("b.csv", 4, "A,20130103,TMIN, 5 ")],
        "file string, line_no bigint, line string",
    )
    kept = parse_weather_lines(raw, "drop").collect()
    assert [(r.line_no, r.element, r.value) for r in kept] == [(3, "PRCP", None), (4, "TMIN", 5.0)]
    bad = sorted((r.line_no, r.reason) for r in quarantine_weather_lines(raw).collect())
    assert bad == [(1, "short"), (2, "bad_value")]
    with pytest.raises(Exception, match="malformed weather line"):
        parse_weather_lines(raw, "fail").collect()


def test_hot_keys_split_into_chunks_give_the_same_pairs(spark):
    obs = observations(spark, data_dir())
    whole = W.pair_in_order(obs).toPandas()
    split = W.pair_in_order(obs, chunk_rows=2).toPandas()
    frames_equal(split, whole)


def test_contiguous_records_split_interrupted_station_days(spark):
    obs = observations(spark, data_dir())
    whole = W.station_day_records_contiguous(obs).toPandas()
    split = W.station_day_records_contiguous(obs, chunk_rows=5).toPandas()
    frames_equal(split, whole)
    assert whole["n_readings"].sum() == obs.count()


def test_duplicate_runs_with_chunks(spark):
    obs = observations(spark, data_dir())
    frames_equal(W.duplicate_reading_runs(obs, chunk_rows=3).toPandas(), W.duplicate_reading_runs(obs).toPandas())


def test_histogram_of_readings_adds_up_to_the_rows(spark):
    obs = observations(spark, data_dir())
    hist = W.readings_per_record_histogram(obs)
    assert hist.agg(F.sum(F.col("value") * F.col("freq"))).first()[0] == obs.count()


def test_chunk_size_can_come_from_the_session(spark):
    obs = observations(spark, data_dir())
    whole = W.pair_in_order(obs).toPandas()
    spark.conf.set("spark.loomstat.chunkRows", "7")
    try:
        split = W.pair_in_order(obs).toPandas()
    finally:
        spark.conf.unset("spark.loomstat.chunkRows")
    frames_equal(split, whole)


def test_late_readings_with_chunked_stations(spark):
    obs = observations(spark, data_dir())
    frames_equal(W.late_readings(obs, chunk_rows=50).toPandas(), W.late_readings(obs).toPandas())


def test_late_readings_on_a_small_example(spark):
    # Made-up load order: 0102 first, then 0101 twice around a 0103.
    rows = [(1, "S", "20130102"), (2, "S", "20130101"), (3, "S", "20130103"), (4, "S", "20130101"), (5, "T", "20130101")]
    obs = spark.createDataFrame(rows, "seq bigint, station string, obs_date string")
    got = [tuple(r) for r in W.late_readings(obs).collect()]
    assert got == [("S", "20130101", 2, 2, "20130102")]


def test_element_coverage_on_a_small_example(spark):
    # Made-up days: both elements, TMAX only, TMIN with a null value, PRCP only.
    rows = [
        ("S", "20130101", "TMAX", 10.0), ("S", "20130101", "TMIN", 1.0),
        ("S", "20130102", "TMAX", 12.0),
        ("S", "20130103", "TMIN", None),
        ("S", "20130104", "PRCP", 3.0),
    ]
    obs = spark.createDataFrame(rows, "station string, obs_date string, element string, value double")
    assert [tuple(r) for r in W.station_element_coverage(obs).collect()] == [("S", 4, 2, 1, 1)]


def test_station_filter_matches_exactly(spark):
    names = ["A1", "a1", "A1 ", " A1", "A10", None, "A1"]
    df = spark.createDataFrame(list(enumerate(names)), "seq bigint, station string")
    assert sorted(r.seq for r in W.filter_station(df, "A1").collect()) == [0, 6]


def test_element_filter_matches_exactly_and_keeps_null_values(spark):
    rows = [(0, "TMAX", 1), (1, "tmax", 1), (2, "TMIN", None), (3, "TMINX", 1), (4, None, 1), (5, "PRCP", 1)]
    df = spark.createDataFrame(rows, "seq bigint, element string, value int")
    assert sorted(r.seq for r in W.filter_elements(df).collect()) == [0, 2]
    assert [r.seq for r in W.filter_elements(df, ["PRCP"]).collect()] == [5]


@pytest.mark.parametrize("chunk_rows", [None, 2])
def test_runs_of_adjacent_equal_rows(spark, chunk_rows):
    # The same key again after another one opens a new run, and so does null; nulls continue each other.
    keys = ["a", "a", "b", "a", None, None, "a", "a", "a"]
    df = spark.createDataFrame([(g, i, k) for g in ("x", "y") for i, k in enumerate(keys)], "g string, seq bigint, k string")
    rows = label_runs(df, ["k"], ["seq"], ["g"], chunk_rows=chunk_rows).orderBy("g", "seq").collect()
    assert [r.run_id for r in rows] == [1, 1, 2, 3, 4, 4, 5, 5, 5] * 2


@pytest.mark.parametrize("chunk_rows", [None, 2])
def test_duplicate_runs_on_a_small_example(spark, chunk_rows):
    # Made-up readings: three in a row, an interrupted repeat, repeated nulls, a repeat on the next day.
    readings = [("d1", "TMAX", 5), ("d1", "TMAX", 5), ("d1", "TMAX", 5), ("d1", "TMIN", 5), ("d1", "TMAX", 5), ("d1", "PRCP", None), ("d1", "PRCP", None), ("d2", "PRCP", None)]
    df = spark.createDataFrame([(i, "S", *r) for i, r in enumerate(readings)], "seq bigint, station string, obs_date string, element string, value int")
    got = sorted(tuple(r) for r in W.duplicate_reading_runs(df, chunk_rows).collect())
    assert got == [("S", "d1", 0, "TMAX", 5, 3), ("S", "d1", 5, "PRCP", None, 2)]


def test_contiguous_records_on_a_small_example(spark):
    # A station-day that another one interrupts gives two records.
    readings = [("A", "d1", "TMAX", 1), ("A", "d1", "TMIN", 2), ("B", "d1", "TMAX", 3), ("A", "d1", "PRCP", 4), ("A", "d2", "TMAX", 5)]
    df = spark.createDataFrame([("f", i, *r) for i, r in enumerate(readings)], "file string, seq bigint, station string, obs_date string, element string, value int")
    got = W.station_day_records_contiguous(df).orderBy("first_seq").collect()
    assert [(r.first_seq, r.station, r.obs_date, [x.value for x in r.readings]) for r in got] == [
        (0, "A", "d1", [1, 2]), (2, "B", "d1", [3]), (3, "A", "d1", [4]), (4, "A", "d2", [5]),
    ]


def test_nested_means_do_not_depend_on_the_parts(spark, obs):
    whole = W.records_mean_range(W.station_day_records(obs)).toPandas()
    adjacent = W.records_mean_range(W.station_day_records_contiguous(obs)).toPandas()
    assert len(whole) == 2
    for part_rows in (1, 2, 5):
        frames_equal(W.nested_mean_range(obs, part_rows=part_rows).toPandas(), whole)
        frames_equal(W.contiguous_mean_range(obs, part_rows=part_rows).toPandas(), adjacent)


def test_late_readings_keep_the_number_of_shuffle_partitions(spark):
    obs = spark.range(300).selectExpr("id AS seq", "concat('S', id % 30) AS station", "string(20130201 - id % 7) AS obs_date")
    scanned = ordered_scan(obs, ["station"], ["seq"], maxes={"newest": (F.col("obs_date"), False)})
    assert scanned.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_labelled_runs_keep_the_number_of_shuffle_partitions(spark):
    obs = spark.range(300).selectExpr("id AS seq", "concat('f', id % 30) AS file", "id % 7 AS station")
    labelled = label_runs(obs, ["station"], ["seq"], ["file"])
    assert labelled.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
