"""Batch jobs that read an input folder and write an output folder.

Each job refuses to start when its output folder exists, raises on failure
(the command line turns that into exit code 1) and returns the DataFrame it
wrote, so callers can inspect it without reading the files back.  Results are
computed once: they are stored with ``checkpoint()``, and files are written from
there, so the session needs a checkpoint folder.

Weather jobs read headerless CSV files; ``(file, line_no)`` of each line is
its load order.  Text jobs read every line of every file in the folder.
"""

from __future__ import annotations

import sys
import time
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import climate as C
from loomstat.operators import concordance as K
from loomstat.operators import series as S
from loomstat.operators import text as X
from loomstat.operators import weather as W
from loomstat.operators.compare import differing_values
from loomstat.operators.daily_series import complete_daily_series
from loomstat.operators.phrases import collocations
from loomstat.operators.station_days import read_station_days, station_day_table, write_station_days
from loomstat.sources.fs import path_exists
from loomstat.sources.kvtext import kv_line, read_kv_lines, split_kv_line, write_kv_text
from loomstat.sources.observations import parse_weather_lines, quarantine_weather_lines
from loomstat.sources.seqfile import read_sequence_file, write_sequence_file
from loomstat.sources.text import read_numbered_lines, read_text_lines
from loomstat.streaming.withdrawals import SavedDailyMeans

LINE_ORDER = ("file", "line_no")


class JobError(RuntimeError):
    """A job refused to run or could not finish."""


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise JobError(f"output folder already exists: {path}")


def _print_lines(df: DataFrame, out: TextIO) -> None:
    """Print a DataFrame's single string column, one partition at a time."""
    for row in df.toLocalIterator():
        print(row[0], file=out)


def _observations(spark: SparkSession, input_dir: str, on_malformed: str) -> DataFrame:
    return parse_weather_lines(read_numbered_lines(spark, input_dir), on_malformed)


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str, out: TextIO = sys.stdout) -> DataFrame:
    """Write ``word<TAB>n`` for every case-sensitive word, in byte order of word."""
    _refuse_existing(spark, output_dir)
    start = time.monotonic()
    counts = X.word_count(read_text_lines(spark, input_dir)).checkpoint()
    write_kv_text(counts, output_dir, ["word"], "n")
    print(f"elapsed: {time.monotonic() - start:.3f} s", file=out)
    return counts


def vocabulary_by_length_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``word_len<TAB>n_words`` for lengths 0 to 99 and any longer length seen."""
    _refuse_existing(spark, output_dir)
    hist = X.vocabulary_by_length(read_text_lines(spark, input_dir)).checkpoint()
    write_kv_text(hist, output_dir, ["word_len"], "n_words")
    return hist


def vocabulary_by_length_trace_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``word_len<TAB>n_so_far`` per distinct word, in byte order of word."""
    _refuse_existing(spark, output_dir)
    trace = X.running_vocabulary_by_length(read_text_lines(spark, input_dir)).checkpoint()
    write_kv_text(trace, output_dir, ["word_len"], "n_so_far", order=["word"])
    return trace


def letter_count_job(spark: SparkSession, input_dir: str, output_dir: str, out: TextIO = sys.stdout) -> DataFrame:
    """Write ``letter<TAB>n`` in letter order and print each letter's frequency."""
    _refuse_existing(spark, output_dir)
    freq = X.letter_frequency(read_text_lines(spark, input_dir)).checkpoint()
    write_kv_text(freq, output_dir, ["letter"], "n")
    _print_lines(freq.orderBy("letter").select(kv_line(["letter"], "frequency")), out)
    return freq


def observation_ingest_job(spark: SparkSession, input_dir: str, typed_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse raw weather files into a typed Parquet table and a quarantine table.

    Every line lands in exactly one of the two: well-formed lines as
    (file, line_no, station, obs_date, element, value), malformed ones
    unchanged with their reason.  Refuses to start when either folder exists.
    """
    _refuse_existing(spark, typed_dir)
    _refuse_existing(spark, quarantine_dir)
    lines = read_numbered_lines(spark, input_dir)
    quarantine_weather_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    typed = parse_weather_lines(lines, "drop")
    typed.write.mode("errorifexists").parquet(typed_dir)
    return spark.read.parquet(typed_dir)


def station_daily_range_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    station: str,
    on_malformed: str = "drop",
    out: TextIO = sys.stdout,
) -> DataFrame:
    """One station's (date, range) pairs as a SequenceFile, read back and printed.

    Returns the pairs with the file and line of their TMIN line.
    """
    _refuse_existing(spark, output_dir)
    obs = _observations(spark, input_dir, on_malformed)
    ranges = W.station_daily_range(obs, station, order=LINE_ORDER).checkpoint()
    write_sequence_file(ranges, output_dir, "obs_date", "temp_range")
    stored = read_sequence_file(spark, output_dir, "obs_date string, temp_range double")
    _print_lines(stored.select(kv_line(["obs_date"], "temp_range")), out)
    return ranges.select(F.col("tmin_file").alias("file"), F.col("tmin_line_no").alias("line_no"), "obs_date", "temp_range")


def worldwide_daily_mean_range_job(
    spark: SparkSession, input_dir: str, output_dir: str, on_malformed: str = "drop", out: TextIO = sys.stdout
) -> DataFrame:
    """Daily mean range over all stations as a (date, mean) SequenceFile, read back and printed."""
    _refuse_existing(spark, output_dir)
    daily = W.daily_mean_range(_observations(spark, input_dir, on_malformed), order=LINE_ORDER).checkpoint()
    write_sequence_file(daily.orderBy("obs_date"), output_dir, "obs_date", "mean_range")
    stored = read_sequence_file(spark, output_dir, "obs_date string, mean_range double")
    _print_lines(stored.select(kv_line(["obs_date"], "mean_range")), out)
    return daily


def worldwide_daily_mean_range_records_job(
    spark: SparkSession, input_dir: str, output_dir: str, on_malformed: str = "drop"
) -> DataFrame:
    """Daily mean range from station-day records, written as ``yyyyMMdd<TAB>mean``."""
    _refuse_existing(spark, output_dir)
    daily = W.nested_mean_range(_observations(spark, input_dir, on_malformed), order=LINE_ORDER).checkpoint()
    write_kv_text(daily, output_dir, ["obs_date"], "mean_range")
    return daily


def continent_daily_mean_range_job(
    spark: SparkSession, input_dir: str, stations_path: str, output_dir: str, on_malformed: str = "drop"
) -> DataFrame:
    """Mean range per continent and date, written as ``Continent,yyyyMMdd<TAB>mean``.

    ``stations_path`` is a Parquet table with ``station`` and ``continent``.
    """
    _refuse_existing(spark, output_dir)
    obs = _observations(spark, input_dir, on_malformed)
    stations = spark.read.parquet(stations_path)
    result = W.continent_daily_mean_range(obs, stations, order=LINE_ORDER).checkpoint()
    write_kv_text(result, output_dir, ["continent", "obs_date"], "mean_range")
    return result


def euler_estimate_job(
    spark: SparkSession,
    draws_path: str,
    scratch_dir: str,
    by: str = "stream_id",
    order: str = "draw_no",
    value: str = "u",
    out: TextIO = sys.stdout,
) -> DataFrame:
    """Estimate e from uniform draws through a stored trial-length histogram.

    Trials end when their sum first exceeds 1.  The (length, count)
    histogram is written as a SequenceFile to ``scratch_dir``, read back,
    printed, and reduced to its weighted mean.  Lengths are stored as 32-bit
    integers and counts as doubles, exact up to 2**53 trials.
    """
    _refuse_existing(spark, scratch_dir)
    start = time.monotonic()
    draws = spark.read.parquet(draws_path)
    runs = S.threshold_runs(draws, [by], [order], value, 1.0)
    hist = S.run_length_histogram(runs)
    stored_hist = hist.select(
        F.when(F.col("value") <= F.lit(2**31 - 1), F.col("value").cast("int"))
        .otherwise(F.raise_error(F.lit("trial longer than 2**31 - 1 draws")))
        .alias("value"),
        F.col("freq").cast("double").alias("freq"),
    )
    write_sequence_file(stored_hist.orderBy("value"), scratch_dir, "value", "freq")
    back = read_sequence_file(spark, scratch_dir, "value int, freq double").select(
        F.col("value").cast("bigint").alias("value"), F.col("freq").cast("bigint").alias("freq")
    )
    _print_lines(back.orderBy("value").select(kv_line(["value"], "freq")), out)
    wm = S.weighted_mean(back, "value", "freq")
    result = wm.select(F.col("mean").alias("estimate"), F.col("total_weight").cast("bigint").alias("n_trials"))
    row = result.first()
    print(f"estimate: {row['estimate']}", file=out)
    print(f"elapsed: {time.monotonic() - start:.3f} s", file=out)
    return result


def monthly_climate_job(spark: SparkSession, observations: str, output_dir: str) -> DataFrame:
    """Write the monthly climate of each station, from a Parquet table of observations, as Parquet."""
    _refuse_existing(spark, output_dir)
    C.monthly_climate(spark.read.parquet(observations)).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def complete_daily_series_job(spark: SparkSession, observations: str, output_dir: str) -> DataFrame:
    """Write each station's highs and lows without gaps, from a Parquet table of observations, as Parquet."""
    _refuse_existing(spark, output_dir)
    complete_daily_series(spark.read.parquet(observations)).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def collocations_job(spark: SparkSession, text_lines: str, output_dir: str) -> DataFrame:
    """Write the fixed expressions of a Parquet table of text lines as Parquet."""
    _refuse_existing(spark, output_dir)
    collocations(spark.read.parquet(text_lines)).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def save_daily_means_job(spark: SparkSession, observations: str, output_dir: str) -> DataFrame:
    """Save the daily means of a Parquet table of observations, so that deliveries can be withdrawn later."""
    _refuse_existing(spark, output_dir)
    saved = SavedDailyMeans(spark, output_dir)
    saved.save(spark.read.parquet(observations))
    return saved.read()


def withdraw_delivery_job(spark: SparkSession, observations: str, saved_dir: str, file: str) -> DataFrame:
    """Take the delivery ``file`` back and repair the daily means saved in ``saved_dir``."""
    if not path_exists(spark, saved_dir):
        raise JobError(f"no saved daily means: {saved_dir}")
    saved = SavedDailyMeans(spark, saved_dir)
    saved.withdraw(spark.read.parquet(observations), file)
    return saved.read()


def reading_history_job(spark: SparkSession, observations: str, output_dir: str, history_dir: str | None = None) -> DataFrame:
    """Write the history of every reading as Parquet: that of ``history_dir``, if given, with a delivery of observations added."""
    _refuse_existing(spark, output_dir)
    history = spark.read.parquet(history_dir) if history_dir else None
    C.reading_history(spark.read.parquet(observations), history).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def concordance_job(spark: SparkSession, input_dir: str, output_dir: str, numbered: bool = False) -> DataFrame:
    """Write where each word of a folder of text files occurs; see ``loomstat.operators.concordance``.

    With ``numbered``, ``input_dir`` is a Parquet table (file, line_no, text) whose line numbers are kept.
    """
    _refuse_existing(spark, output_dir)
    lines = spark.read.parquet(input_dir) if numbered else read_numbered_lines(spark, input_dir, "text")
    K.write_concordance(lines, output_dir)
    return K.read_concordance(spark, output_dir)


def station_day_table_job(spark: SparkSession, input_dir: str, output_dir: str, buckets: int = 64) -> DataFrame:
    """Write a folder of raw weather files as a daily table, bucketed by station, to ``<output_dir>/days``.

    Malformed lines go to ``<output_dir>/malformed``, with their reason.
    """
    _refuse_existing(spark, output_dir)
    lines = read_numbered_lines(spark, input_dir)
    quarantine_weather_lines(lines).write.parquet(f"{output_dir}/malformed")
    write_station_days(station_day_table(parse_weather_lines(lines, "drop"), LINE_ORDER), f"{output_dir}/days", buckets)
    return read_station_days(spark, f"{output_dir}/days")


def daily_mean_comparison_job(
    spark: SparkSession, old_dir: str, new_dir: str, tolerance: float = 1e-9, out: TextIO = sys.stdout
) -> DataFrame:
    """Print and return the dates on which two saved results, folders of ``yyyyMMdd<TAB>mean`` lines, disagree."""
    def means(path: str) -> DataFrame:
        date, mean = split_kv_line()
        return read_kv_lines(spark, path).select(date.alias("obs_date"), mean.cast("double").alias("mean"))

    different = differing_values(means(old_dir), means(new_dir), ["obs_date"], "mean", tolerance).checkpoint()
    line = F.concat_ws("\t", "obs_date", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("old_mean", "new_mean")])
    _print_lines(different.orderBy("obs_date").select(line), out)
    return different
