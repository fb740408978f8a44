"""Intermediate tables that are written once, read several times and deleted when they are no longer needed."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from loomstat.sources.fs import checkpoint_folder
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so when the driver's JVM collects their plans, which may be long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Tables in a new folder inside the checkpoint folder, which all executors share.

    Unlike checkpoints they are compressed, and `clear` frees their space.  Whatever
    is computed from them must be written or checkpointed before that.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_folder(spark)}/scratch-{uuid.uuid4()}"
        self.tables = 0

    def store(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        rows.write.parquet(path)
        free_shuffles(self.spark)
        return self.spark.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
