"""Intermediate results as Parquet tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import work_dir

# Rows of a few numbers that may be sent to every task: some 25 MB.
BROADCAST_ROWS = 1_000_000
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that `saved` made for the innermost `result_only`.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def saved(df: DataFrame, name: str, hashes: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read of the table, not
    the work that made it.  ``hashes`` is for large tables of hashes, which
    hardly repeat: no dictionary is tried, and the shuffle files behind the
    table are released once it is written.
    """
    spark = df.sparkSession
    folder = work_dir(spark, name)
    if (passing := _PASSING.get()) is not None:
        passing.append(folder)
    path = f"{folder}/table"
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, str(hashes or before == "true").lower())
    try:
        df.write.option("parquet.enable.dictionary", str(not hashes).lower()).parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_only(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that ``build`` stored on the way are removed.

    So a long job does not hold the tables of its finished steps.
    """
    passing: list[str] = []
    outer = _PASSING.set(passing)
    try:
        rows = build()
    finally:
        _PASSING.reset(outer)
    result = saved(rows, name)
    sc = rows.sparkSession.sparkContext
    for folder in passing:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    return result


def small(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table of a few numbers each, marked for broadcast if there are few enough.

    A join with a longer table shuffles both sides.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
