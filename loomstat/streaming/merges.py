"""Keyed merges of arriving files into a target table, by default one file per micro-batch.

A file stream with ``maxFilesPerTrigger`` hands over so many deliveries per
micro-batch and records in its checkpoint which files are done, so a
restarted merge continues with the first unmerged file.

* Station-day ranges: a new key is inserted, an existing key keeps the
  largest TMAX and the smallest TMIN seen.  A batch writes only the keys of its
  delivery; they are merged when read (``MergedTable``).
* Station list: a new station is inserted, a known one is left as it is.
  Each batch publishes the merged list as a new version (``VersionedTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomstat.operators.weather import TEMPERATURE_ELEMENTS
from loomstat.streaming.merged import MergedTable
from loomstat.streaming.queries import _start, read_stream
from loomstat.streaming.snapshots import VersionedTable

STATION_DAY_RANGES = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("tmax", T.DoubleType()),
        T.StructField("tmin", T.DoubleType()),
    ]
)
STATION_LIST = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)


def station_day_extremes(observations: DataFrame) -> DataFrame:
    """The largest TMAX and smallest TMIN per station-day of one delivery: (station, obs_date, tmax, tmin)."""
    temps = observations.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & F.col("value").isNotNull())
    return temps.groupBy("station", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )


def _range_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, STATION_DAY_RANGES, {"tmax": F.max, "tmin": F.min})


def start_station_day_range_upsert(
    spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int = 1,
) -> StreamingQuery:
    """Merge each arriving observation file into the station-day range target."""
    target = _range_table(spark, target_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target.add(station_day_extremes(batch), batch_id)

    return _start(read_stream(spark, source_dir, schema, files_per_batch), checkpoint, "append", on_batch, available_now, None)


def read_station_day_ranges(spark: SparkSession, target_dir: str) -> DataFrame:
    """Keys that have both a TMAX and a TMIN: (station, obs_date, tmax, tmin, temp_range)."""
    t = _range_table(spark, target_dir).read()
    both = t.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.withColumn("temp_range", (F.col("tmax") - F.col("tmin")) / F.lit(10.0))


def merge_station_list(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Target after inserting the delivery's unknown stations; known ones stay."""
    rows = delivery.select(*STATION_LIST.fieldNames()).dropDuplicates(["station"])
    new = rows.join(current.select("station"), "station", "left_anti")
    return current.unionByName(new)


def start_station_list_upsert(
    spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int = 1,
) -> StreamingQuery:
    """Merge each arriving station-list delivery into the station dimension."""
    target = VersionedTable(spark, target_dir, STATION_LIST)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target.publish(merge_station_list(target.read(before=batch_id), batch), batch_id)

    return _start(read_stream(spark, source_dir, schema, files_per_batch), checkpoint, "append", on_batch, available_now, None)


def read_station_list(spark: SparkSession, target_dir: str) -> DataFrame:
    return VersionedTable(spark, target_dir, STATION_LIST).read()
