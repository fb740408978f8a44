"""Command line for the batch jobs: ``python -m loomstat.plans <job> ...``.

Exit code 0 means the job finished and its output is complete; 1 means it
refused to start or failed, with the reason on standard error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loomstat.operators.concordance import find_word
from loomstat.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m loomstat.plans")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word_count", "vocabulary_by_length", "vocabulary_by_length_trace", "letter_count"):
        s = sub.add_parser(name)
        s.add_argument("input_dir")
        s.add_argument("output_dir")
    s = sub.add_parser("station_daily_range")
    s.add_argument("input_dir")
    s.add_argument("output_dir")
    s.add_argument("--station", default="USW00094728")
    s.add_argument("--on-malformed", choices=("fail", "drop"), default="fail")
    for name in ("worldwide_daily_mean_range", "worldwide_daily_mean_range_records"):
        s = sub.add_parser(name)
        s.add_argument("input_dir")
        s.add_argument("output_dir")
        s.add_argument("--on-malformed", choices=("fail", "drop"), default="fail")
    s = sub.add_parser("continent_daily_mean_range")
    s.add_argument("input_dir")
    s.add_argument("stations")
    s.add_argument("output_dir")
    s.add_argument("--on-malformed", choices=("fail", "drop"), default="fail")
    s = sub.add_parser("observation_ingest")
    s.add_argument("input_dir")
    s.add_argument("typed_dir")
    s.add_argument("quarantine_dir")
    s = sub.add_parser("euler_estimate")
    s.add_argument("draws")
    s.add_argument("scratch_dir")
    for name in ("monthly_climate", "complete_daily_series", "save_daily_means"):
        s = sub.add_parser(name)
        s.add_argument("observations")
        s.add_argument("output_dir")
    s = sub.add_parser("withdraw_delivery")
    s.add_argument("observations")
    s.add_argument("saved_dir")
    s.add_argument("file", help="the delivery, as named in the table's column `file`")
    s = sub.add_parser("collocations")
    s.add_argument("text_lines")
    s.add_argument("output_dir")
    s = sub.add_parser("reading_history")
    s.add_argument("observations")
    s.add_argument("output_dir")
    s.add_argument("--history", help="folder of the history to add to")
    s = sub.add_parser("concordance")
    s.add_argument("input_dir")
    s.add_argument("output_dir")
    s.add_argument("--numbered", action="store_true", help="the input is a Parquet table (file, line_no, text)")
    s = sub.add_parser("find_word")
    s.add_argument("concordance_dir")
    s.add_argument("word")
    s = sub.add_parser("station_day_table")
    s.add_argument("input_dir")
    s.add_argument("output_dir")
    s.add_argument("--buckets", type=int, default=64)
    s = sub.add_parser("daily_mean_comparison")
    s.add_argument("old_dir")
    s.add_argument("new_dir")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    j = args.job
    if j == "word_count":
        jobs.word_count_job(spark, args.input_dir, args.output_dir)
    elif j == "vocabulary_by_length":
        jobs.vocabulary_by_length_job(spark, args.input_dir, args.output_dir)
    elif j == "vocabulary_by_length_trace":
        jobs.vocabulary_by_length_trace_job(spark, args.input_dir, args.output_dir)
    elif j == "letter_count":
        jobs.letter_count_job(spark, args.input_dir, args.output_dir)
    elif j == "station_daily_range":
        jobs.station_daily_range_job(spark, args.input_dir, args.output_dir, args.station, args.on_malformed)
    elif j == "worldwide_daily_mean_range":
        jobs.worldwide_daily_mean_range_job(spark, args.input_dir, args.output_dir, args.on_malformed)
    elif j == "worldwide_daily_mean_range_records":
        jobs.worldwide_daily_mean_range_records_job(spark, args.input_dir, args.output_dir, args.on_malformed)
    elif j == "continent_daily_mean_range":
        jobs.continent_daily_mean_range_job(spark, args.input_dir, args.stations, args.output_dir, args.on_malformed)
    elif j == "observation_ingest":
        jobs.observation_ingest_job(spark, args.input_dir, args.typed_dir, args.quarantine_dir)
    elif j == "euler_estimate":
        jobs.euler_estimate_job(spark, args.draws, args.scratch_dir)
    elif j == "monthly_climate":
        jobs.monthly_climate_job(spark, args.observations, args.output_dir)
    elif j == "complete_daily_series":
        jobs.complete_daily_series_job(spark, args.observations, args.output_dir)
    elif j == "save_daily_means":
        jobs.save_daily_means_job(spark, args.observations, args.output_dir)
    elif j == "withdraw_delivery":
        jobs.withdraw_delivery_job(spark, args.observations, args.saved_dir, args.file)
    elif j == "collocations":
        jobs.collocations_job(spark, args.text_lines, args.output_dir)
    elif j == "reading_history":
        jobs.reading_history_job(spark, args.observations, args.output_dir, args.history)
    elif j == "concordance":
        jobs.concordance_job(spark, args.input_dir, args.output_dir, args.numbered)
    elif j == "find_word":
        for row in find_word(spark, args.concordance_dir, args.word).orderBy("file").toLocalIterator():
            print(row["file"], *row["lines"], sep="\t")
    elif j == "station_day_table":
        jobs.station_day_table_job(spark, args.input_dir, args.output_dir, args.buckets)
    elif j == "daily_mean_comparison":
        jobs.daily_mean_comparison_job(spark, args.old_dir, args.new_dir)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"loomstat-{args.job}").getOrCreate()
    try:
        run(args, spark)
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
