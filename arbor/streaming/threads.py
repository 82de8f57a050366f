"""Streaming jobs over landed thread lines.

Raw thread lines land as Parquet files of (src_file, line_no, line,
landed_at) rows in a landing folder; each job reads that folder with
``readStream`` and keeps its progress in a checkpoint, so a stopped job
resumes where it left off.  Micro-batches are folded into keyed state
tables (:mod:`arbor.streaming.state`) whose merge is idempotent, so
neither the grouping of files into batches nor a replayed batch changes
the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbor.functions.columns import is_default_time
from arbor.operators.flatten import nodes_of, rejects_of, walk_threads
from arbor.operators.partitioning import materialise
from arbor.plans.activity import daily_comment_counts_of
from arbor.plans.clean_reports import comment_engagement_by_type_of
from arbor.schemas import DEFAULT_TIME_SQL, THREAD_LINES
from arbor.streaming.state import DeltaResult, KeyedState
from arbor.streaming.versions import Versions, finished

INFO_STATE_SCHEMA = (
    "post_id STRING, raw_time STRING, like_count INT, comment_count INT, landed_at TIMESTAMP_NTZ, "
    "src_file STRING, line_no BIGINT, ord INT, comment_id STRING, created_time TIMESTAMP_NTZ"
)
TREE_STATE_SCHEMA = (
    "post_id STRING, comment_id STRING, neg_likes BIGINT, neg_replies BIGINT, src_file STRING, "
    "line_no BIGINT, ord INT, parent_id STRING, depth INT, created_time TIMESTAMP_NTZ, "
    "like_count INT, comment_count INT"
)


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """A stream of raw thread-line rows from Parquet files landing under ``landing_dir``."""
    reader = spark.readStream.schema(THREAD_LINES).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _info_state(spark: SparkSession, state_dir: str) -> KeyedState:
    return KeyedState(
        spark, f"{state_dir}/comment_info",
        keys=["post_id", "raw_time", "like_count", "comment_count"],
        order=["landed_at", "src_file", "line_no", "ord"],
        payload=["comment_id", "created_time"], schema=INFO_STATE_SCHEMA)


def _tree_state(spark: SparkSession, state_dir: str) -> KeyedState:
    return KeyedState(
        spark, f"{state_dir}/comment_tree", keys=["post_id", "comment_id"],
        order=["neg_likes", "neg_replies", "src_file", "line_no", "ord"],
        payload=["parent_id", "depth", "created_time", "like_count", "comment_count"],
        schema=TREE_STATE_SCHEMA)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_thread_ingest(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Load landed thread lines into comment_info continuously.

    The kept row among equal (post_id, raw time, like_count, comment_count)
    is the first in order of landed_at, file, line and pre-order, over all
    batches.  Skipped lines and nodes are recorded per batch.
    """
    state = _info_state(spark, state_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        walked = materialise(walk_threads(batch))
        rows = walked.where(F.col("kind").isin("post", "comment", "placeholder")).withColumn(
            "created_time", F.coalesce("created_time", F.expr(DEFAULT_TIME_SQL)))
        state.merge(rows)
        (rejects_of(walked).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{state_dir}/rejects"))

    return _run(read_landed_lines(spark, landing_dir, max_files), fold, checkpoint, available_now)


def comment_info_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """comment_info as maintained by :func:`start_thread_ingest`."""
    return _info_state(spark, state_dir).read().select(
        "post_id", "comment_id", "created_time", "like_count", "comment_count")


def thread_rejects_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/rejects")


def _tree_updates(batch: DataFrame) -> DataFrame:
    nodes = nodes_of(walk_threads(batch)).where(F.col("comment_id").isNotNull())
    return (nodes.withColumn("neg_likes", -F.col("like_count").cast("long"))
            .withColumn("neg_replies", -F.col("comment_count").cast("long")))


def comment_tree_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return _tree_state(spark, state_dir).read().select(
        "post_id", "comment_id", "parent_id", "depth", "created_time", "like_count", "comment_count")


DAILY_SCHEMA = "comment_date DATE, n_comments BIGINT, n_top_level BIGINT, likes BIGINT"
ENGAGEMENT_SCHEMA = "post_type STRING, comment_count BIGINT, comment_up_likes BIGINT"


def _daily_result(spark: SparkSession, state_dir: str) -> DeltaResult:
    return DeltaResult(spark, f"{state_dir}/daily_comment_counts", ["comment_date"],
                       ["n_comments", "n_top_level", "likes"], daily_comment_counts_of, DAILY_SCHEMA)


def _engagement_result(spark: SparkSession, state_dir: str, meta: Versions,
                       cutoff: dt.date | str) -> DeltaResult:
    def contributions(rows: DataFrame) -> DataFrame:
        return comment_engagement_by_type_of(rows, meta.read(), cutoff)

    return DeltaResult(spark, f"{state_dir}/engagement_by_type", ["post_type"],
                       ["comment_count", "comment_up_likes"], contributions, ENGAGEMENT_SCHEMA)


def start_daily_comment_counts(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                               available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the clean comment tree and the daily comment counts over it up to date.

    Late lines update the tree state like any other; the stored counts move
    by the difference between the replaced and the new best snapshots, so a
    batch costs work in proportion to the comments it touches.
    """
    state = _tree_state(spark, state_dir)
    result = _daily_result(spark, state_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        result.update(state, _tree_updates(batch), batch_id)

    return _run(read_landed_lines(spark, landing_dir, max_files), fold, checkpoint, available_now)


def start_engagement_by_type(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                             meta: DataFrame, cutoff: dt.date | str = dt.date(2018, 1, 10),
                             available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep per-type comment engagement up to date, joined with post metadata.

    The metadata is stored in full before the stream first starts; later starts use what was stored.
    """
    state = _tree_state(spark, state_dir)
    stored = Versions(spark, f"{state_dir}/post_meta", meta.schema)
    if not finished(spark, stored.location):
        stored.write(meta)
    result = _engagement_result(spark, state_dir, stored, cutoff)

    def fold(batch: DataFrame, batch_id: int) -> None:
        result.update(state, _tree_updates(batch), batch_id)

    return _run(read_landed_lines(spark, landing_dir, max_files), fold, checkpoint, available_now)


def read_result(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The current stored result of a streaming aggregate ("daily_comment_counts" or
    "engagement_by_type")."""
    schema = DAILY_SCHEMA if name == "daily_comment_counts" else ENGAGEMENT_SCHEMA
    keys = ["comment_date"] if name == "daily_comment_counts" else ["post_type"]
    return DeltaResult(spark, f"{state_dir}/{name}", keys, [], None, schema).read()


def start_windowed_comment_counts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                                  lateness: str = "3 days", window: str = "1 hour",
                                  available_now: bool = True) -> StreamingQuery:
    """Hourly event-time comment counts; nodes later than the lateness bound are dropped.

    A comment seen again in a later crawl is counted once.  Each batch adds
    its counts to the table, so windows that later comments may still reach
    are in the result as well.
    """
    nodes = nodes_of(walk_threads(read_landed_lines(spark, landing_dir)))
    comments = (nodes.where(F.col("comment_id").isNotNull() & ~is_default_time(F.col("created_time")))
                .select("post_id", "comment_id", F.col("created_time").cast("timestamp").alias("event_time"))
                .withWatermark("event_time", lateness)
                .dropDuplicatesWithinWatermark(["post_id", "comment_id"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("event_time", window).alias("w")).agg(F.count(F.lit(1)).alias("n_comments"))
        (counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n_comments",
                       F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink_dir))

    return _run(comments, add, checkpoint, available_now)


def windowed_comment_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(window_start, window_end, n_comments) as maintained by :func:`start_windowed_comment_counts`."""
    added = spark.read.schema("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n_comments BIGINT").parquet(sink_dir)
    return added.groupBy("window_start", "window_end").agg(F.sum("n_comments").alias("n_comments"))
