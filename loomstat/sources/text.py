"""Reading text files as tables of lines.

``read_text_lines`` gives one row per line of every file under a folder,
read in parallel with input splits.  Lines end at LF, CR or CRLF, and the
terminator is not kept.

``read_numbered_lines`` also recovers each line's 1-based number within its
file.  Spark's text source keeps no line numbers, but every input split is
read in order by one task: a row's position within its split follows from
``monotonically_increasing_id``, and a small table of per-split line counts
(one row per split) gives each split its offset in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file under ``path``.

    Spark lists sub-folders with one task each, up to ``LISTING_TASKS``.  With many
    small folders, starting those tasks takes far longer than the listing itself,
    so a few tasks per core share the folders.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("recursiveFileLookup", "true").text(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_text_lines(spark: SparkSession, path: str, text: str = "text") -> DataFrame:
    """One row per line of every file under ``path``: (file, text)."""
    raw = _scan(spark, path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias(text))


def read_numbered_lines(spark: SparkSession, path: str, text: str = "line") -> DataFrame:
    """One row per line with its position: (file, line_no, text)."""
    raw = _scan(spark, path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias(text),
    )
    splits = raw.groupBy("file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(splits, ["file", "_split"])
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return numbered.select("file", line_no.cast("bigint").alias("line_no"), text)
