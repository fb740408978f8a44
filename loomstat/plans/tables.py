"""Access to a folder of Parquet tables stored as ``<folder>/<name>.parquet``.

Reads are lazy; Catalyst prunes the columns a query does not use and pushes
its filters into the Parquet scan.

Text tables feed CPU-heavy expressions (regular expressions per line).  A
table stored as few large row groups scans as few tasks, so ``spread``
redistributes such a scan over the cluster's cores before that work; a scan
that already has enough partitions, as any large table does, is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "observations")


def weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "weather_lines"))


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stations")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "text_lines"))


def uniform_draws(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "uniform_draws")
