"""Total order with positions: a distributed sort that also numbers the rows.

``orderBy`` range-partitions and sorts in parallel.  Numbering the sorted
rows needs each partition's offset: a table of per-partition row counts (one
row per partition, so its size is bounded by the partition count) gives the
offsets, and each row adds its index within the partition.  Counts and rows
must come from the very same sort, which two scans of one plan do not promise,
so the sorted rows are stored once with ``checkpoint()`` and both read that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, keys: Sequence[str], pos: str = "pos") -> DataFrame:
    """All rows in ascending ``keys`` order with a 1-based position column.

    Needs a checkpoint folder, whatever the size of ``df``.
    Duplicates are kept; rows with equal keys take consecutive positions in
    an unspecified order.  Strings compare by their UTF-8 bytes.
    """
    keys = list(keys)
    # A row id as the last sort key lets the range partitioner cut a group of
    # equal keys (say, many copies of one row) over several partitions.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = (
        tied.orderBy(*keys, "_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ranked.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("bigint")
    out = numbered.select(position.alias(pos), *df.columns)
    return out.orderBy(pos)


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY station) AS pos, station, name, continent FROM stations
"""
