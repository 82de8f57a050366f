"""Readers for directories of landed files, giving the raw-row tables' shape.

Each reader returns one row per line or data row with the file's path
(``src_file``), the row's 1-based position in its file and the file's
modification time as ``landed_at``.  Files of every name are read; the
loaders select theirs by suffix, so audits can still see the others.

Positions come from ``_metadata.file_block_start`` and
``monotonically_increasing_id()`` taken at the scan: within a block of a file
the ids count up row by row.  Only the number of rows of each block is brought
together, so a huge file is numbered by as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.session import configure
from arbor.sinks.convert import CSV_READ_OPTIONS


def _positioned(df: DataFrame, position: str) -> DataFrame:
    """Add the 1-based row position within each file and the file's landing time."""
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (df.groupBy("src_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("src_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (df.join(blocks, ["src_file", "_block"]).withColumn(position, F.col("_id") + F.col("_shift"))
            .drop("_block", "_id", "_shift"))


def _with_file(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_thread_files(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines files as (src_file, line_no, line, landed_at) rows."""
    lines = _with_file(spark.read.option("recursiveFileLookup", "true").text(folder))
    return _positioned(lines.withColumnRenamed("value", "line"), "line_no").select(
        "src_file", "line_no", "line", "landed_at")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with an ``h_id,message`` header as (h_id, message, src_file, row_no, landed_at).

    Fields are read as text, never typed, so an id such as ``007`` stays
    intact; quoted fields may span lines.  A file whose header names other
    columns is an error rather than a silent positional misread.
    """
    rows = (spark.read.schema("h_id STRING, message STRING").options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "false").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv").csv(folder))
    return _positioned(_with_file(rows), "row_no").select("h_id", "message", "src_file", "row_no", "landed_at")


def read_meta_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files of post metadata as post_records rows; files may differ in columns.

    Times may be text or timestamps of any precision.
    """
    configure(spark)
    rows = (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(folder))
    for name in ["created_time", "type", "post_h_id", "page_h_id", "name_h_id"]:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("string"))
    if rows.schema["created_time"].dataType == LongType():  # nanoseconds
        rows = rows.withColumn("created_time", F.timestamp_micros(F.expr("created_time div 1000")))
    rows = rows.withColumn("created_time", F.col("created_time").cast("string"))
    return _positioned(_with_file(rows), "row_no").select(
        "created_time", "type", "post_h_id", "page_h_id", "name_h_id", "src_file", "row_no", "landed_at")
