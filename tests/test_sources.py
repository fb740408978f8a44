"""Readers and writers: round trips through fresh folders."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from loomstat.operators.order import sort_by_key
from loomstat.sources.kvtext import read_kv_lines, write_kv_text
from loomstat.sources.seqfile import read_sequence_file, stored_classes, write_sequence_file
from loomstat.sources.text import read_numbered_lines, read_text_lines


def write_file(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_text_lines_end_at_lf_cr_and_crlf(spark, scratch_dir):
    write_file(scratch_dir, "a.txt", b"one\r\ntwo\rthree\n\nfour")
    write_file(scratch_dir, "b.txt", "café\n".encode())
    rows = sorted((os.path.basename(r.file), r.text) for r in read_text_lines(spark, scratch_dir).collect())
    assert rows == [("a.txt", ""), ("a.txt", "four"), ("a.txt", "one"), ("a.txt", "three"), ("a.txt", "two"), ("b.txt", "café")]


def test_many_folders_are_listed_by_a_few_tasks_per_core(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    n = 8 * cores + 32
    for i in range(n):
        write_file(os.path.join(scratch_dir, f"part={i}"), "a.txt", f"line {i}\n".encode())
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, tracker = spark.conf.get(setting), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(scratch_dir, "listing")
    try:
        lines = read_text_lines(spark, scratch_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    deadline = time.monotonic() + 30
    while not (jobs := tracker.getJobIdsForGroup(scratch_dir)) and time.monotonic() < deadline:
        time.sleep(0.1)
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * cores
    assert spark.conf.get(setting) == before
    assert sorted(r.text for r in lines.collect()) == sorted(f"line {i}" for i in range(n))


def test_line_numbers_survive_input_splits(spark, scratch_dir):
    body = "".join(f"line {i:05d}\n" for i in range(1, 5001)).encode()
    write_file(scratch_dir, "big.txt", body)
    write_file(scratch_dir, "small.txt", b"x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_numbered_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.line_no, r.line) for r in rows if r.file.endswith("big.txt"))
    assert big == [(i, f"line {i:05d}") for i in range(1, 5001)]
    assert sorted((r.line_no, r.line) for r in rows if r.file.endswith("small.txt")) == [(1, "x"), (2, "y")]


def test_kv_text_is_written_in_key_order(spark, scratch_dir):
    df = spark.createDataFrame([("b", "2", 3), ("a", "9", 1), ("a", "10", 2)], "s string, d string, n bigint")
    out = os.path.join(scratch_dir, "kv")
    write_kv_text(df.repartition(3), out, ["s", "d"], "n")
    lines = [r.line for r in read_kv_lines(spark, out).collect()]
    assert lines == ["a,10\t2", "a,9\t1", "b,2\t3"]
    with pytest.raises(FileExistsError):
        write_kv_text(df, out, ["s", "d"], "n")


def test_sequence_file_round_trip_over_several_parts(spark, scratch_dir):
    df = spark.createDataFrame([(f"2013010{i}", i / 3) for i in range(1, 8)], "k string, v double").repartition(3)
    out = os.path.join(scratch_dir, "seq")
    write_sequence_file(df, out, "k", "v")
    assert {c[1:] for c in stored_classes(spark, out)} == {("org.apache.hadoop.io.Text", "org.apache.hadoop.io.DoubleWritable")}
    back = sorted(read_sequence_file(spark, out, "key string, value double").collect())
    assert back == sorted(df.collect())
    with pytest.raises(TypeError):
        read_sequence_file(spark, out, "key bigint, value double")


def test_sequence_file_rejects_mixed_width_integers(spark, scratch_dir):
    df = spark.createDataFrame([(1, 5), (2**40, 6)], "k bigint, v bigint")
    with pytest.raises(TypeError, match="32-bit"):
        write_sequence_file(df, os.path.join(scratch_dir, "bad"), "k", "v")
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))
    wide = spark.createDataFrame([(2**40, 5), (2**41, 6)], "k bigint, v bigint")
    out = os.path.join(scratch_dir, "ok")
    write_sequence_file(wide, out, "k", "v")
    assert sorted(read_sequence_file(spark, out, "key bigint, value bigint").collect()) == sorted(wide.collect())


def test_positions_after_sorting_are_global(spark):
    df = spark.createDataFrame([(k,) for k in "zyxwvutsrqponmlkjihgfedcbaaa"], "k string").repartition(5)
    rows = sort_by_key(df, ["k"]).collect()
    assert [r.pos for r in rows] == list(range(1, 29))
    assert [r.k for r in rows] == sorted("zyxwvutsrqponmlkjihgfedcbaaa")
    counts = sort_by_key(df, ["k"]).groupBy("k").agg(F.count("*").alias("c")).where("k = 'a'").first().c
    assert counts == 3


def test_sequence_file_with_a_part_of_another_kind_fails(spark, scratch_dir):
    for name, rows in {"a": [("x", 1.0)], "b": [("y", "text")]}.items():
        write_sequence_file(spark.createDataFrame(rows, ["k", "v"]).coalesce(1), os.path.join(scratch_dir, name), "k", "v")
    os.mkdir(os.path.join(scratch_dir, "both"))
    for name in "ab":
        os.link(os.path.join(scratch_dir, name, "part-00000"), os.path.join(scratch_dir, "both", f"part-{name}"))
    with pytest.raises(Exception, match="(?i)type"):
        read_sequence_file(spark, os.path.join(scratch_dir, "both"), "key string, value double").collect()
