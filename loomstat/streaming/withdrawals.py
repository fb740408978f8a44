"""Saved daily means from which a faulty delivery can be taken back.

The means are stored as versions per date.  Withdrawing a file notes its name and then adds
a newer version of the dates that it holds, so what is computed and written depends on
that file and not on the history.  If a run fails in between, running it again completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators.weather import daily_mean_range
from loomstat.streaming.merged import MergedTable
from loomstat.streaming.snapshots import BATCH, BatchLog, published

_LATEST = T.StructType().add("version", "long").add("mean_range", "double").add("n_pairs", "long")
_MEANS = T.StructType().add("obs_date", "string").add("latest", _LATEST)
_FILES = T.StructType().add("file", "string")


class SavedDailyMeans:
    """The mean daily temperature range over all deliveries but those withdrawn, stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.means_path = spark, f"{path.rstrip('/')}/means"
        self.means = MergedTable(spark, self.means_path, _MEANS, {"latest": F.max})
        self.withdrawn = BatchLog(spark, f"{path.rstrip('/')}/withdrawn", _FILES)

    def _next(self, folder: str) -> int:
        return max(published(self.spark, folder, BATCH), default=-1) + 1

    def _add(self, means: DataFrame) -> None:
        version = self._next(self.means_path)
        self.means.add(means.select("obs_date", F.struct(F.lit(version).cast("long").alias("version"), "mean_range", "n_pairs").alias("latest")), version)

    def save(self, observations: DataFrame) -> None:
        """Store the means of all deliveries; only for a new folder."""
        if published(self.spark, self.means_path, BATCH):
            raise ValueError(f"daily means are already saved in {self.means_path}")
        self._add(daily_mean_range(observations))

    def withdraw(self, observations: DataFrame, file: str) -> None:
        """Repair the means of all dates in the delivery ``file`` of ``observations``, which may still hold withdrawn ones."""
        self.withdrawn.append(self.spark.createDataFrame([(file,)], _FILES), self._next(self.withdrawn.path))
        dates = observations.where(F.col("file") == file).select("obs_date").distinct()
        staying = observations.join(self.withdrawn.read().distinct(), "file", "left_anti").join(dates, "obs_date", "left_semi")
        means = dates.join(daily_mean_range(staying), "obs_date", "left")
        self._add(means.withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0))))

    def read(self) -> DataFrame:
        """(obs_date, mean_range, n_pairs) of every date that has a pair."""
        return self.means.read().select("obs_date", "latest.mean_range", "latest.n_pairs").where("n_pairs > 0")
