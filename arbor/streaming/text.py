"""Streaming ingestion of comment text rows, each landed file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arbor.plans.loads import comment_text_rows
from arbor.schemas import COMMENT_TEXTS, TEXT_SUFFIX
from arbor.sinks.convert import CSV_READ_OPTIONS


def read_landed_texts(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """A stream of raw comment-text rows from Parquet files landing under ``landing_dir``."""
    reader = spark.readStream.schema(COMMENT_TEXTS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def read_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """A stream of (h_id, message) rows from CSV files landing in ``csv_dir``.

    Only names ending in ``.csv`` are read; quoted fields may span lines.
    """
    return (spark.readStream.schema("h_id STRING, message STRING").options(**CSV_READ_OPTIONS)
            .option("pathGlobFilter", f"*{TEXT_SUFFIX}").csv(csv_dir))


def start_text_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append comment_text rows of newly landed files to the Parquet table at ``table_dir``.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in the checkpoint, so a restarted job neither loses
    nor repeats a file.
    """
    rows = comment_text_rows(read_landed_texts(spark, landing_dir, max_files))
    writer = (rows.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def comment_text_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
