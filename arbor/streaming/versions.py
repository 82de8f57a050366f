"""Tables that change by writing a new version beside the old ones.

A version counts once its ``_SUCCESS`` file is there, which Spark writes last.
A writer that is stopped at any step leaves the version before it in force,
and what it had written is passed over from then on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def subfolders(spark: SparkSession, folder: str, holding: str = "") -> list[str]:
    """Names of the sub-folders of ``folder``, in order; only those with a file named ``holding``, if given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.isDirectory() and (not holding or fs.exists(path(s.getPath(), holding))))


def finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of the versions under ``folder`` that were written to the end, in order."""
    return subfolders(spark, folder, "_SUCCESS")


def next_folder(spark: SparkSession, folder: str) -> str:
    """A new folder for the version after the newest whole one."""
    names = finished(spark, folder)
    number = int(names[-1].split("-")[1]) + 1 if names else 0
    return f"{folder}/version-{number:08d}-{uuid.uuid4().hex[:8]}"


class Versions:
    """The versions of one table, as Parquet folders under ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark, self.location, self.schema = spark, location, schema

    def read(self) -> DataFrame:
        """The newest whole version; an empty table before the first one."""
        names = finished(self.spark, self.location)
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/{names[-1]}")

    def write(self, rows: DataFrame) -> None:
        """Make ``rows``, which may be worked out from the version in force, the next version."""
        rows.write.parquet(next_folder(self.spark, self.location))
