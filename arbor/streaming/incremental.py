"""Incremental loads: each run loads only files that landed since the previous run.

Progress lives in a table of loaded files.  A run writes its table rows into
folders of its own and records its files in the progress table last.  Only
rows of recorded runs count, so what a stopped run had written is passed over
and its files are loaded by the next one: no file is loaded twice and none is
lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.flatten import walk_threads
from arbor.operators.partitioning import materialise
from arbor.operators.reduce import keep_first
from arbor.plans.loads import comment_text_rows, post_meta_rows
from arbor.schemas import DEFAULT_TIME_SQL, TABLE_DDL
from arbor.session import configure, work_dir
from arbor.sources import raw
from arbor.streaming.versions import finished

PROGRESS_SCHEMA = "src_file STRING, run_cutoff TIMESTAMP_NTZ, rows_loaded BIGINT"


def _info_rows_with_files(walked: DataFrame) -> DataFrame:
    rows = walked.where(F.col("kind").isin("post", "comment", "placeholder")).withColumn(
        "created_time", F.coalesce("created_time", F.expr(DEFAULT_TIME_SQL)))
    return keep_first(rows, ["post_id", "raw_time", "like_count", "comment_count"],
                      ["src_file", "line_no", "ord"], ["comment_id", "created_time", "src_file"])


def progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """The files of all finished runs."""
    runs = finished(spark, f"{state_dir}/progress")
    if not runs:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(*[f"{state_dir}/progress/{run}" for run in runs])


def month_cutoffs(files: DataFrame) -> list[dt.datetime]:
    """The first month start at or after each file's landing, so that every file falls into a run."""
    month = F.date_trunc("month", F.expr("landed_at - INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 MONTH")
    return sorted(r[0] for r in files.select(month.cast("timestamp_ntz")).distinct().collect() if r[0])


def run_incremental(spark: SparkSession, data_dir: str, state_dir: str,
                    cutoffs: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Run the incremental loads for ascending ``cutoffs`` (default: by month) and return the progress table.

    A run loads every file that landed by its cutoff and that no finished run
    has loaded, also where an earlier run had the same cutoff.
    """
    configure(spark)
    texts = raw.comment_texts(spark, data_dir)
    lines = raw.thread_lines(spark, data_dir)
    records = raw.post_records(spark, data_dir)
    files = (texts.select("src_file", "landed_at")
             .unionByName(lines.select("src_file", "landed_at"))
             .unionByName(records.select("src_file", "landed_at"))
             .groupBy("src_file").agg(F.min("landed_at").alias("landed_at")))
    for cutoff in sorted(month_cutoffs(files) if cutoffs is None else cutoffs):
        earlier = progress(spark, state_dir).select("src_file")
        run = f"run-{uuid.uuid4().hex}"
        eligible = materialise(files.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
                               .join(earlier, "src_file", "left_anti").select("src_file"))
        if eligible.isEmpty():
            continue

        text_rows = comment_text_rows(texts.join(eligible, "src_file", "left_semi"))
        info = materialise(_info_rows_with_files(walk_threads(lines.join(eligible, "src_file", "left_semi"))))
        meta_in = records.join(eligible, "src_file", "left_semi")
        meta_rows, _ = post_meta_rows(meta_in)

        text_rows.write.parquet(f"{state_dir}/comment_text/{run}")
        info.drop("src_file", "raw_time").write.parquet(f"{state_dir}/comment_info/{run}")
        meta_rows.write.parquet(f"{state_dir}/post_meta/{run}")

        text_counts = (texts.join(eligible, "src_file", "left_semi").where(F.col("src_file").endswith(".csv"))
                       .groupBy("src_file").agg(F.count(F.lit(1)).alias("n")))
        info_counts = info.groupBy("src_file").agg(F.count(F.lit(1)).alias("n"))
        meta_counts = (meta_in.where(F.col("src_file").endswith(".parquet"))
                       .where(F.coalesce(F.char_length("type") <= 5, F.lit(True)))
                       .groupBy("src_file").agg(F.count(F.lit(1)).alias("n")))
        counts = text_counts.unionByName(info_counts).unionByName(meta_counts)
        run_progress = (eligible.join(counts, "src_file", "left")
                        .select("src_file", F.lit(cutoff).cast("timestamp_ntz").alias("run_cutoff"),
                                F.coalesce("n", F.lit(0)).cast("long").alias("rows_loaded")))
        run_progress.write.parquet(f"{state_dir}/progress/{run}")
    return progress(spark, state_dir)


def loaded_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A table as loaded by all finished runs."""
    runs = finished(spark, f"{state_dir}/progress")
    return spark.read.schema(TABLE_DDL[name]).parquet(*[f"{state_dir}/{name}/{run}" for run in runs])


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded by successive incremental runs, with their run cutoff and rows appended."""
    configure(spark)
    return run_incremental(spark, data_dir, work_dir(spark, "incremental"))


INGEST_INCREMENTAL_SQL = """
, landed_files AS (
  SELECT src_file, min(landed_at) AS landed_at FROM (
    SELECT src_file, landed_at FROM thread_lines
    UNION ALL SELECT src_file, landed_at FROM comment_texts
    UNION ALL SELECT src_file, landed_at FROM post_records) GROUP BY 1
), file_runs AS (
  SELECT src_file, date_trunc('month', landed_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH AS run_cutoff FROM landed_files
), run_info AS (
  SELECT src_file FROM (
    SELECT i.src_file, row_number() OVER (PARTITION BY r.run_cutoff, i.post_id, i.raw_time, i.like_count,
                                                       i.comment_count
                                          ORDER BY i.src_file, i.line_no, i.ord) AS rn
    FROM info_rows i JOIN file_runs r ON i.src_file = r.src_file)
  WHERE rn = 1
), file_counts AS (
  SELECT src_file, count(*) AS n FROM run_info GROUP BY 1
  UNION ALL SELECT src_file, count(*) FROM comment_texts WHERE suffix(src_file, '.csv') GROUP BY 1
  UNION ALL SELECT src_file, count(*) FROM meta_rows WHERE type IS NULL OR length(type) <= 5 GROUP BY 1
)
SELECT r.src_file, r.run_cutoff, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows_loaded
FROM file_runs r LEFT JOIN file_counts c ON r.src_file = c.src_file
WHERE r.run_cutoff IS NOT NULL
GROUP BY 1, 2
"""
