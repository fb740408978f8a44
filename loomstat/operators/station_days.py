"""A daily table with one row per station and day, and one column per measurement.

The table is stored bucketed and sorted by station.  Grouping it by station, or joining it
with itself or another table bucketed alike, then needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.sources.fs import list_dirs
from loomstat.sources.observations import READ_OBSERVATIONS_SQL

#: Measurements by column, with what a stored value is divided by to give degrees or mm.
MEASUREMENTS = {"tmax": 10.0, "tmin": 10.0, "tavg": 10.0, "prcp": 10.0, "snow": 1.0, "snwd": 1.0}
BUCKETS = "buckets="


def station_day_table(observations: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """(station, obs_date, tmax, tmin, tavg, prcp, snow, snwd), with the latest reading of each in ``order``.

    Only exact element names count.  Readings without a value are ignored, a measurement without
    a reading is null, and station-days without any have no row.
    """
    known = observations.where(F.col("element").isin(*[c.upper() for c in MEASUREMENTS]) & F.col("value").isNotNull())
    latest = [
        F.max_by(F.col("value") / scale, F.when(F.col("element") == name.upper(), F.struct(*order))).alias(name)
        for name, scale in MEASUREMENTS.items()
    ]
    return known.groupBy("station", "obs_date").agg(*latest)


def _register(spark: SparkSession, path: str, buckets: int) -> str:
    """The name under which the session knows the table stored at ``path``."""
    name = f"station_days_{hashlib.md5(path.encode()).hexdigest()[:16]}"
    columns, quoted = ", ".join(f"{c} DOUBLE" for c in MEASUREMENTS), path.replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (station STRING, obs_date STRING, {columns}) USING parquet "
        f"CLUSTERED BY (station) SORTED BY (station, obs_date) INTO {buckets} BUCKETS LOCATION '{quoted}'"
    )
    return name


def write_station_days(days: DataFrame, folder: str, buckets: int = 64) -> None:
    """Store a station-day table in ``folder``, in as many buckets as the later jobs should have tasks."""
    name = _register(days.sparkSession, f"{folder.rstrip('/')}/{BUCKETS}{buckets}", buckets)
    days.repartition(buckets, "station").select("station", "obs_date", *MEASUREMENTS).write.insertInto(name)


def read_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """The table stored in ``folder``, as a table that Spark knows to be bucketed by station."""
    stored = [d for d in list_dirs(spark, folder) if d.startswith(BUCKETS)]
    if not stored:
        raise FileNotFoundError(f"no station-day table in {folder}")
    return spark.table(_register(spark, f"{folder.rstrip('/')}/{stored[0]}", int(stored[0][len(BUCKETS):])))


STATION_DAY_TABLE_SQL = f"""
WITH o AS (SELECT * FROM ({READ_OBSERVATIONS_SQL}) WHERE value IS NOT NULL AND element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')),
latest AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY station, obs_date, element ORDER BY file DESC, line_no DESC) = 1)
SELECT station, obs_date, max(value / 10.0) FILTER (element = 'TMAX') AS tmax, max(value / 10.0) FILTER (element = 'TMIN') AS tmin,
       max(value / 10.0) FILTER (element = 'TAVG') AS tavg, max(value / 10.0) FILTER (element = 'PRCP') AS prcp,
       max(value) FILTER (element = 'SNOW') AS snow, max(value) FILTER (element = 'SNWD') AS snwd
FROM latest GROUP BY station, obs_date
"""
