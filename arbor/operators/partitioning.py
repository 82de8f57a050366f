"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A few large Parquet row groups become a few input splits; per-row work on
    them (such as walking JSON trees) would then run on a few cores only.  When
    the scan already has enough splits, as at scale, it is left alone and no
    shuffle is added.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder (``spark.checkpoint.dir``), computing it once.

    A reliable checkpoint recomputes an unpersisted input while writing it,
    so the rows stay cached during the write and are released after.  The
    result reads from the checkpoint files: its lineage is cut, and a lost
    executor costs a re-read, not a recomputation.
    """
    df.persist()
    out = df.checkpoint()
    df.unpersist()
    return out
