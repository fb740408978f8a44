"""The concordance, the station-day table and the comparison of results, on small rows made up for the tests."""

from __future__ import annotations

import glob
import io
import os

import pytest

from loomstat.operators import concordance
from loomstat.operators.compare import differing_values
from loomstat.operators.station_days import STATION_DAY_TABLE_SQL, read_station_days, station_day_table
from loomstat.plans import __main__ as cli
from loomstat.plans import jobs
from loomstat.sources.observations import parse_weather_lines
from table_checks import assert_matches_sql


def test_concordance_finds_a_word_in_its_letter_only(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.mkdir(source)
    for name, text in {"a.txt": "The cat.\n\nthe CAT's the\n", "b.txt": "dog" + "\nthe" * 20}.items():
        with open(f"{source}/{name}", "w") as f:
            f.write(text)
    whole = jobs.concordance_job(spark, source, out).collect()
    rows = {(r["word"], r["file"][-5:]): (r["n"], r["lines"]) for r in whole}
    assert rows == {
        ("the", "a.txt"): (3, [1, 3]), ("cat", "a.txt"): (2, [1, 3]), ("s", "a.txt"): (1, [3]),
        ("dog", "b.txt"): (1, [1]), ("the", "b.txt"): (20, list(range(2, 22))),
    }
    with pytest.raises(jobs.JobError):
        jobs.concordance_job(spark, source, out)
    # The files of all other letters are corrupted on purpose: a lookup must not read them.
    for part in glob.glob(f"{out}/initial=[!t]/*.parquet"):
        with open(part, "wb") as f:
            f.write(b"corrupted for the test")
    assert {(r["file"][-5:], r["n"]) for r in concordance.find_word(spark, out, "THE").collect()} == {("a.txt", 3), ("b.txt", 20)}
    assert concordance.find_word(spark, out, "this").count() == 0


def test_long_lists_are_stored_in_blocks(spark, scratch_dir):
    lines = spark.createDataFrame([("f", i, "so so") for i in (1, 9, 10, 25, 25)] + [("f", 3, None)], "file string, line_no long, text string")
    concordance.write_concordance(lines, f"{scratch_dir}/out", block_lines=10)
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 3
    assert [tuple(r) for r in concordance.read_concordance(spark, f"{scratch_dir}/out").collect()] == [("so", "f", 10, [1, 9, 10, 25])]


def test_station_days_keep_the_latest_reading_and_need_no_shuffle(spark, scratch_dir):
    source, out = f"{scratch_dir}/it's in", f"{scratch_dir}/it's out"
    os.mkdir(source)
    with open(f"{source}/a.csv", "w") as f:
        f.write("S,20130101,TMAX,100\nS,20130101,TMAX,120\nS,20130101,SNOW,7\nS,20130101,tmin,1\nshort,line\nT,odd,PRCP,M\nT,odd,PRCP,5\nT,odd,PRCP,M\n")
    with open(f"{source}/b.csv", "w") as f:
        f.write("S,20130101,SNOW,-9999\nU,20130101,TMIN,x\n")
    days = jobs.station_day_table_job(spark, source, out, buckets=4)
    assert sorted(tuple(r) for r in days.collect()) == [
        ("S", "20130101", 12.0, None, None, None, -9999.0, None), ("T", "odd", None, None, None, 0.5, None, None),
    ]
    assert {r["reason"] for r in spark.read.parquet(f"{out}/malformed").collect()} == {"short", "bad_value"}

    again = read_station_days(spark, f"{out}/days")
    joined = days.hint("merge").join(again.groupBy("station").count(), "station")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 2


def test_comparison_lists_both_kinds_of_difference(spark, scratch_dir):
    for run, lines in {"old": ["20130101\t1.5", "20130102\t2.0", "odd date\t3.0"], "new": ["20130102\t2.0000000001", "20130101\t1.25", "20130103\t0.1"]}.items():
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch_dir}/{run}")
    printed = io.StringIO()
    found = jobs.daily_mean_comparison_job(spark, f"{scratch_dir}/old", f"{scratch_dir}/new", out=printed)
    expected = {("20130101", 1.5, 1.25), ("odd date", 3.0, None), ("20130103", None, 0.1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert printed.getvalue().splitlines() == ["20130101\t1.5\t1.25", "20130103\t-\t0.1", "odd date\t3.0\t-"]
    swapped = jobs.daily_mean_comparison_job(spark, f"{scratch_dir}/new", f"{scratch_dir}/old", out=printed)
    assert {tuple(r) for r in swapped.collect()} == {(d, n, o) for d, o, n in expected}
    assert cli.main(["daily_mean_comparison", f"{scratch_dir}/old", f"{scratch_dir}/missing"]) == 1


def test_values_without_a_number_agree_only_with_each_other(spark):
    old = spark.createDataFrame([(1, float("nan")), (2, float("nan")), (3, None), (4, None)], "k int, v double")
    new = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, None), (4, 1.0)], "k int, v double")
    assert {r["k"] for r in differing_values(old, new, ["k"], "v", 0.1).collect()} == {2, 4}


def test_stored_tables_match_duckdb(spark, tables, duck, scratch_dir):
    concordance.write_concordance(tables["text_lines"], f"{scratch_dir}/words")
    assert_matches_sql(concordance.read_concordance(spark, f"{scratch_dir}/words"), duck, concordance.CONCORDANCE_SQL)
    parsed = parse_weather_lines(tables["weather_lines"], "drop")
    assert_matches_sql(station_day_table(parsed, ("file", "line_no")), duck, STATION_DAY_TABLE_SQL)
