"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage: a lost executor costs only the tasks it was
running.  Tables are Parquet folders below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.storage import delete_own, scratch_dir


class Scratch:
    """A new folder for one operator call; :meth:`drop` removes tables it wrote."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_dir(spark, label)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables written by this object that no result reads any more."""
        for name in names:
            delete_own(self.spark, f"{self.root}/{name}")


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a thousand rows, unless the session sets a number.

    Spark's own default of ten thousand whole texts would fill an executor's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")
