"""Raw landed rows: one row per line or data row of a landed file.

Each raw table records the file a row came from (``src_file``), the row's
1-based position in it and the time the file landed.  The loaders select
files by name ending, exactly as a directory reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbor.schemas import COMMENT_TEXTS, POST_RECORDS, THREAD_LINES

RAW_TABLES = {
    "thread_lines": THREAD_LINES,
    "comment_texts": COMMENT_TEXTS,
    "post_records": POST_RECORDS,
    "season_lines": THREAD_LINES,
    "season_texts": COMMENT_TEXTS,
    "season_posts": POST_RECORDS,
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    schema = RAW_TABLES[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def thread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "thread_lines")


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "comment_texts")


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "post_records")
