"""File-to-file jobs on small folders of made-up input files."""

from __future__ import annotations

import glob
import io
import os

import pytest

from loomstat.plans import jobs
from loomstat.plans.__main__ import main as cli_main
from loomstat.sources.seqfile import read_sequence_file


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def output_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


# Made-up weather files in the raw layout; the second file repeats a
# station-day so that its pair spans two files.
WEATHER_A = "S1,20130101,TMAX,100\nS1,20130101,TMIN,40\nS2,20130101,TMAX,50\nshort\nS1,20130102,TMAX,10\n"
WEATHER_B = "S2,20130101,TMIN,10,,,X,0700\nS1,20130102,TMIN,-10\nS1,20130102,TMAX,abc\n"


def test_word_count_job_writes_sorted_lines_and_refuses_existing_output(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    write(src, "a.txt", "b a\nB a\n")
    write(src, "b.txt", "don't\n")
    log = io.StringIO()
    jobs.word_count_job(spark, src, out, out=log)
    assert output_lines(out) == ["B\t1", "a\t2", "b\t1", "dont\t1"]
    assert "elapsed" in log.getvalue()
    with pytest.raises(jobs.JobError):
        jobs.word_count_job(spark, src, out)


def test_letter_count_job_prints_frequencies(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    write(src, "a.txt", "Abba\n")
    log = io.StringIO()
    jobs.letter_count_job(spark, src, out, out=log)
    assert output_lines(out) == ["a\t2", "b\t2"]
    assert log.getvalue().splitlines() == ["a\t0.5", "b\t0.5"]


def test_vocabulary_jobs(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write(src, "a.txt", "bb a ccc\nbb dd\n")
    hist_out, trace_out = os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "t")
    jobs.vocabulary_by_length_job(spark, src, hist_out)
    hist = output_lines(hist_out)
    assert len(hist) == 100 and hist[:4] == ["0\t0", "1\t1", "2\t2", "3\t1"]
    jobs.vocabulary_by_length_trace_job(spark, src, trace_out)
    assert output_lines(trace_out) == ["1\t1", "2\t1", "3\t1", "2\t2"]


def test_weather_jobs_pair_across_files_and_drop_malformed_lines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write(src, "a.csv", WEATHER_A)
    write(src, "b.csv", WEATHER_B)
    out = os.path.join(scratch_dir, "daily")
    daily = jobs.worldwide_daily_mean_range_job(spark, src, out, "drop", out=io.StringIO())
    got = {r.obs_date: (r.mean_range, r.n_pairs) for r in daily.collect()}
    assert got == {"20130101": ((6.0 + 4.0) / 2, 2), "20130102": (2.0, 1)}
    stored = sorted(read_sequence_file(spark, out, "k string, v double").collect())
    assert stored == [("20130101", 5.0), ("20130102", 2.0)]
    with pytest.raises(Exception):
        jobs.worldwide_daily_mean_range_job(spark, src, os.path.join(scratch_dir, "fail"), "fail", out=io.StringIO())


def test_station_and_records_jobs(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write(src, "a.csv", WEATHER_A)
    write(src, "b.csv", WEATHER_B)
    log = io.StringIO()
    ranges = jobs.station_daily_range_job(spark, src, os.path.join(scratch_dir, "s"), "S1", "drop", out=log)
    got = sorted((os.path.basename(r.file), r.line_no, r.obs_date, r.temp_range) for r in ranges.collect())
    assert got == [("a.csv", 2, "20130101", 6.0), ("b.csv", 2, "20130102", 2.0)]
    assert log.getvalue().splitlines() == ["20130101\t6.0", "20130102\t2.0"]
    rec_out = os.path.join(scratch_dir, "r")
    jobs.worldwide_daily_mean_range_records_job(spark, src, rec_out)
    assert output_lines(rec_out) == ["20130101\t5.0", "20130102\t2.0"]


def test_continent_job_writes_composite_keys(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write(src, "a.csv", WEATHER_A)
    write(src, "b.csv", WEATHER_B)
    st = os.path.join(scratch_dir, "stations.parquet")
    spark.createDataFrame([("S1", "Europe"), ("S2", None)], "station string, continent string").write.parquet(st)
    out = os.path.join(scratch_dir, "c")
    jobs.continent_daily_mean_range_job(spark, src, st, out)
    assert output_lines(out) == ["Europe,20130101\t6.0", "Europe,20130102\t2.0"]


def test_euler_job_reads_its_histogram_back(spark, scratch_dir):
    draws = os.path.join(scratch_dir, "draws.parquet")
    rows = [(1, i, u) for i, u in enumerate([0.6, 0.6, 0.2, 0.9, 0.5])] + [(2, 0, 0.99), (2, 1, 0.02)]
    spark.createDataFrame(rows, "stream_id bigint, draw_no bigint, u double").write.parquet(draws)
    log = io.StringIO()
    est = jobs.euler_estimate_job(spark, draws, os.path.join(scratch_dir, "scratch"), out=log).first()
    assert (est.estimate, est.n_trials) == (2.0, 3)
    assert log.getvalue().splitlines()[:2] == ["2\t3", "estimate: 2.0"]


def test_ingest_job_writes_every_line_to_one_of_two_tables(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write(src, "a.csv", WEATHER_A)
    write(src, "b.csv", WEATHER_B)
    typed, bad = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    good = jobs.observation_ingest_job(spark, src, typed, bad)
    quarantined = spark.read.parquet(bad)
    assert good.count() + quarantined.count() == 8
    assert sorted((os.path.basename(r.file), r.line_no, r.reason) for r in quarantined.collect()) == [
        ("a.csv", 4, "short"),
        ("b.csv", 3, "bad_value"),
    ]


def test_command_line_exit_codes(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    write(src, "a.txt", "x y x\n")
    assert cli_main(["letter_count", src, out]) == 0
    assert output_lines(out) == ["x\t2", "y\t1"]
    assert cli_main(["letter_count", src, out]) == 1
