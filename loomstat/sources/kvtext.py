"""Key-tab-value text output, the format of the classic MapReduce text sink.

Each row becomes one line: the key parts joined by commas, a tab, then the
value as decimal text.  Lines are written in ascending key order, by bytes:
a range-partitioned sort, so part files follow each other in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.order import sort_by_key
from loomstat.sources.fs import path_exists
from loomstat.sources.text import read_numbered_lines


def kv_line(keys: Sequence[str], value: str) -> Column:
    """``k1,k2<TAB>value`` as one string column."""
    key = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return F.concat(key, F.lit("\t"), F.col(value).cast("string"))


def write_kv_text(
    df: DataFrame, path: str, keys: Sequence[str], value: str, order: Sequence[str] | None = None
) -> None:
    """Write ``df`` as key-tab-value lines sorted by ``order`` (default: the keys).

    Refuses an existing ``path``.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    lines = df.orderBy(*(order or keys)).select(kv_line(keys, value).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_kv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines, one row each: (line)."""
    return spark.read.text(path).toDF("line")


def read_ordered_kv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines in file order, with their global position: (pos, line)."""
    numbered = read_numbered_lines(spark, path, "line")
    return sort_by_key(numbered, ["file", "line_no"]).select("pos", "line")


def split_kv_line(line: str | Column = "line") -> tuple[Column, Column]:
    """The key text and the value text of a key-tab-value line."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(col, r"^(.*)\t([^\t]*)$", 1), F.regexp_extract(col, r"^(.*)\t([^\t]*)$", 2)
