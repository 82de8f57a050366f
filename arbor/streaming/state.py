"""Keyed state tables for incremental jobs.

A state table holds one row per key as Parquet, divided into hash buckets of
the key.  Merging a batch of updates reads only the buckets the batch touches,
keeps the best row per key (smallest or largest in a given order) and writes
those buckets to a new folder.  The folder counts once its ``_SUCCESS`` file is
there, which Spark writes last, so a merge that is stopped at any step leaves
the table as it was.  Because "best of" is associative and idempotent, the
merged state does not depend on how rows were grouped into batches, and
replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.partitioning import materialise
from arbor.operators.reduce import keep_first, keep_last
from arbor.streaming.versions import finished, next_folder, subfolders


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


class KeyedState:
    """One best row per key, stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str],
                 order: Sequence[str], payload: Sequence[str], schema: str,
                 buckets: int = 64, latest: bool = False):
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.order = list(order)
        self.payload = list(payload)
        self.schema = schema
        self.buckets = buckets
        self.latest = latest

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket that was written last and to the end."""
        newest: dict[int, str] = {}
        for merge in reversed(finished(self.spark, self.location)):
            for name in subfolders(self.spark, f"{self.location}/{merge}"):
                newest.setdefault(int(name.split("=")[1]), f"{self.location}/{merge}/{name}")
            if len(newest) == self.buckets:
                break
        return newest

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Current rows (keys, order columns, payload), of all buckets or the given ones."""
        columns = list(dict.fromkeys(self.keys + self.order + self.payload))
        folders = [path for bucket, path in self._folders().items() if buckets is None or bucket in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        return self.spark.read.schema(self.schema).parquet(*folders).select(*columns)

    def _best(self, df: DataFrame) -> DataFrame:
        payload = [c for c in dict.fromkeys(self.order + self.payload) if c not in self.keys]
        pick = keep_last if self.latest else keep_first
        return pick(df, self.keys, self.order, payload)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Current rows of the given keys (NULL keys match NULL keys)."""
        probe = keys.select(*self.keys).distinct().withColumn("bucket", self._bucket())
        touched = [r["bucket"] for r in probe.select("bucket").distinct().collect()]
        current = self.read(touched).withColumn("bucket", self._bucket())
        cond = [current[k].eqNullSafe(probe[k]) for k in self.keys] + [current["bucket"] == probe["bucket"]]
        return current.join(probe, cond, "left_semi").drop("bucket")

    def merge(self, updates: DataFrame) -> None:
        """Fold a batch of rows into the state."""
        columns = list(dict.fromkeys(self.keys + self.order + self.payload))
        best_new = self._best(updates.select(*columns)).withColumn("bucket", self._bucket())
        touched = [r["bucket"] for r in best_new.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = self._best(self.read(touched).unionByName(best_new.select(*columns)))
        (merged.withColumn("bucket", self._bucket()).repartition("bucket")
         .write.partitionBy("bucket").parquet(next_folder(self.spark, self.location)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _latest_version(spark: SparkSession, folder: str, before: int) -> str | None:
    """Path of the newest ``batch=<id>`` sub-folder with id < ``before``, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if i < before]
    return f"{folder}/batch={max(ids)}" if ids else None


class DeltaResult:
    """A small aggregate result kept up to date from the rows a batch replaces.

    For every batch the job stores the state rows of the keys the batch
    touches as they were before the merge (reused if the batch is replayed),
    merges the state, and writes a new result version: the previous version
    plus the contributions of the new rows minus those of the old ones.  Each
    batch costs work in proportion to the keys it touches and the size of the
    result, not of the state, and a replayed batch rewrites its own version
    identically.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], measures: Sequence[str],
                 contributions, schema: str):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.measures = list(measures)
        self.contributions = contributions
        self.schema = schema

    def update(self, state: KeyedState, updates: DataFrame, batch_id: int) -> None:
        updates = materialise(updates)
        old_dir = f"{self.folder}/old/batch={batch_id}"
        if not _exists(self.spark, f"{old_dir}/_SUCCESS"):
            state.lookup(updates).write.mode("overwrite").parquet(old_dir)
        old = self.spark.read.parquet(old_dir)
        state.merge(updates)
        new = state.lookup(updates)
        previous = _latest_version(self.spark, f"{self.folder}/result", batch_id)
        parts = [self._signed(self.contributions(new), 1), self._signed(self.contributions(old), -1)]
        if previous is not None:
            parts.append(self.spark.read.parquet(previous).select(*self.keys, *self.measures))
        total = union_all(parts).groupBy(*self.keys).agg(
            *[F.sum(m).cast("long").alias(m) for m in self.measures])
        result = total.where(F.col(self.measures[0]) > 0)
        result.write.mode("overwrite").parquet(f"{self.folder}/result/batch={batch_id}")

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(*self.keys, *[(F.col(m) * F.lit(sign)).alias(m) for m in self.measures])

    def read(self) -> DataFrame:
        latest = _latest_version(self.spark, f"{self.folder}/result", 1 << 62)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(latest)
