"""A table of the latest crawled state of every post and comment, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.partitioning import materialise
from arbor.plans.context import Inputs
from arbor.session import work_dir
from arbor.streaming.state import KeyedState

SNAPSHOT_SCHEMA = (
    "post_id STRING, comment_id STRING, landed_at TIMESTAMP_NTZ, src_file STRING, line_no BIGINT, "
    "ord INT, created_time TIMESTAMP_NTZ, like_count INT, comment_count INT"
)


def snapshot_state(spark: SparkSession, location: str) -> KeyedState:
    """Latest node per (post_id, comment_id); a NULL comment_id is the post itself."""
    return KeyedState(spark, location, keys=["post_id", "comment_id"],
                      order=["landed_at", "src_file", "line_no", "ord"],
                      payload=["created_time", "like_count", "comment_count"],
                      schema=SNAPSHOT_SCHEMA, latest=True)


def merge_snapshots(spark: SparkSession, location: str, nodes: DataFrame) -> None:
    """Merge one batch of crawled nodes: unseen keys are inserted, later nodes replace earlier ones."""
    snapshot_state(spark, location).merge(nodes)


def snapshot_table(spark: SparkSession, location: str) -> DataFrame:
    return snapshot_state(spark, location).read().select(
        "post_id", "comment_id", "created_time", "like_count", "comment_count",
        F.col("landed_at").alias("last_landed_at"))


def upsert_comment_snapshots(spark: SparkSession, data_dir: str, batch_unit: str = "month") -> DataFrame:
    """Merge the crawled nodes into the snapshot table one landing month at a time."""
    s = Inputs(spark, data_dir)
    location = work_dir(spark, "snapshots")
    nodes = s.nodes.withColumn("batch", F.date_trunc(batch_unit, F.col("landed_at").cast("timestamp")))
    nodes = materialise(nodes)
    batches = sorted(r["batch"] for r in nodes.select("batch").distinct().collect())
    for batch in batches:
        merge_snapshots(spark, location, nodes.where(F.col("batch") == F.lit(batch)))
    return snapshot_table(spark, location)


# Reference SQL (DuckDB, appended to arbor/plans/loaded_tables.sql).
UPSERT_COMMENT_SNAPSHOTS_SQL = """
SELECT post_id, comment_id, created_time, like_count, comment_count, landed_at AS last_landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, comment_id
                               ORDER BY landed_at DESC, src_file DESC, line_no DESC, ord DESC) AS rn
  FROM flat_nodes)
WHERE rn = 1
"""
