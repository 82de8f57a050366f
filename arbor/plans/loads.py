"""The three loads: comment text CSV rows, crawled thread lines, post metadata rows.

Each load selects its files by name ending, turns raw rows into typed table
rows and appends them to a Parquet table, creating it when absent.  A rerun
appends again, as the loads keep no memory of earlier runs; incremental
loading lives in :mod:`arbor.streaming.incremental`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import null_tokens, post_time
from arbor.operators.flatten import rejects_of, walk_threads
from arbor.operators.reduce import keep_first
from arbor.schemas import MAX_TYPE_LENGTH, META_SUFFIX, TEXT_SUFFIX, THREAD_SUFFIX
from arbor.session import configure, work_dir
from arbor.sinks.tables import append_table, create_table, stored
from arbor.sources import files, mixed, raw

LOG = logging.getLogger(__name__)


def comment_text_rows(comment_texts: DataFrame, suffix: str = TEXT_SUFFIX) -> DataFrame:
    """comment_text rows: one per data row of a ``.csv`` file, null tokens as NULL."""
    rows = comment_texts.where(F.col("src_file").endswith(suffix))
    return rows.select(null_tokens(F.col("h_id")).alias("h_id"),
                       null_tokens(F.col("message")).alias("message"))


def comment_info_rows(walked: DataFrame) -> DataFrame:
    """comment_info rows from walked thread lines.

    Posts, comments at any depth and placeholders, deduplicated on (post_id,
    raw time text, like_count, comment_count): the first row in order of file,
    line and pre-order position survives.  The key leaves out comment_id, so
    different comments of one post with equal time and counts collapse, and
    the same comment seen with different counts survives once per snapshot.
    """
    rows = walked.where(F.col("kind").isin("post", "comment", "placeholder"))
    rows = rows.withColumn(
        "created_time", F.coalesce("created_time", F.expr("TIMESTAMP_NTZ'1970-01-16 00:51:52'")))
    kept = keep_first(
        rows, ["post_id", "raw_time", "like_count", "comment_count"],
        ["src_file", "line_no", "ord"], ["comment_id", "created_time"],
    )
    return kept.select("post_id", "comment_id", "created_time", "like_count", "comment_count")


def post_meta_rows(post_records: DataFrame, suffix: str = META_SUFFIX, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(post_meta rows, rejected rows) from rows of ``.parquet`` files.

    Times are parsed to wall-clock TIMESTAMP_NTZ; a type longer than five
    characters does not fit the table and its row is rejected.  No
    deduplication: repeats are kept.  ``keep`` names further columns to pass on.
    """
    rows = post_records.where(F.col("src_file").endswith(suffix))
    typed = rows.select(
        post_time(F.col("created_time")).alias("created_time"),
        "type", "post_h_id", "page_h_id", "name_h_id", "src_file", "row_no", *keep,
    )
    too_long = F.coalesce(F.char_length("type") > MAX_TYPE_LENGTH, F.lit(False))
    loaded = typed.where(~too_long).select("created_time", "type", "post_h_id", "page_h_id", "name_h_id", *keep)
    rejected = typed.where(too_long).select(
        "src_file", "row_no", "type", "post_h_id", F.lit("type_too_long").alias("reason"))
    return loaded, rejected


def _load(spark: SparkSession, rows: DataFrame, table: str, location: str | None) -> DataFrame:
    """Create ``table`` if absent, append ``rows`` and return the appended rows."""
    location = location or work_dir(spark, table)
    create_table(spark, table, location)
    append_table(rows, table)
    return rows


def _load_info(spark: SparkSession, thread_lines: DataFrame, location: str | None) -> DataFrame:
    """Load thread lines into ``comment_info`` and what was skipped into ``comment_info_rejects``; they are parsed once."""
    location = location or work_dir(spark, "comment_info")
    walked = stored(walk_threads(thread_lines, THREAD_SUFFIX), "walked-threads")
    _load(spark, rejects_of(walked), "comment_info_rejects", f"{location}_rejects")
    return _load(spark, comment_info_rows(walked), "comment_info", location)


def _load_meta(spark: SparkSession, post_records: DataFrame, location: str | None) -> DataFrame:
    """Load post metadata into ``post_meta`` and rejected rows into ``post_meta_rejects``."""
    location = location or work_dir(spark, "post_meta")
    loaded, rejected = post_meta_rows(post_records)
    _load(spark, rejected, "post_meta_rejects", f"{location}_rejects")
    return _load(spark, loaded, "post_meta", location)


def load_comment_text(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load comment text rows into table ``comment_text``; returns the appended rows."""
    configure(spark)
    return _load(spark, comment_text_rows(raw.comment_texts(spark, data_dir)), "comment_text", location)


def load_comment_info(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load thread lines into table ``comment_info``; returns the appended rows.

    Skipped lines and subtrees go to table ``comment_info_rejects`` with their file.
    """
    return _load_info(configure(spark), raw.thread_lines(spark, data_dir), location)


def load_post_meta(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load post metadata rows into table ``post_meta``; returns the appended rows.

    Rows whose type is too long go to table ``post_meta_rejects`` with their file.
    """
    return _load_meta(configure(spark), raw.post_records(spark, data_dir), location)


def load_text_folder(spark: SparkSession, folder: str, subfolders: bool = False, location: str | None = None) -> DataFrame:
    """Load a folder of CSV files, whose columns may differ in order and number, into table ``comment_text``."""
    rows = comment_text_rows(mixed.read_texts(configure(spark), folder, TEXT_SUFFIX, subfolders))
    return _load(spark, rows, "comment_text", location)


def load_meta_folder(spark: SparkSession, folder: str, subfolders: bool = False, location: str | None = None) -> DataFrame:
    """Load a folder of Parquet files, whose columns and time types may differ, into table ``post_meta``.

    Rows whose type is too long go to table ``post_meta_rejects`` with their file.
    """
    rows = mixed.read_records(configure(spark), folder, META_SUFFIX, subfolders).withColumn("row_no", F.lit(None).cast("long"))
    return _load_meta(spark, rows, location)


def post_meta_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the post_meta load rejects, with file, row and reason."""
    configure(spark)
    return post_meta_rows(raw.post_records(spark, data_dir))[1]


def load_all(spark: SparkSession, text_dir: str, info_dir: str | None = None,
             meta_dir: str | None = None, location: str | None = None,
             from_files: bool = False) -> DataFrame:
    """Run the three independent loads and report rows appended per table.

    Each load commits on its own; a failure in one does not undo the others.
    The error of a failed load is logged and its count is NULL; if all fail,
    the first error is raised.
    With ``from_files`` the three directories hold landed CSV, JSON-lines and
    Parquet files; otherwise each holds the raw-row tables.  The thread and
    metadata directories default to ``text_dir``.
    """
    configure(spark)
    base = location or work_dir(spark, "tables")
    info_dir, meta_dir = info_dir or text_dir, meta_dir or text_dir
    if from_files:
        readers = (files.read_text_files, files.read_thread_files, files.read_meta_files)
    else:
        readers = (raw.comment_texts, raw.thread_lines, raw.post_records)

    jobs = {
        "comment_text": lambda to: _load(spark, comment_text_rows(readers[0](spark, text_dir)), "comment_text", to),
        "comment_info": lambda to: _load_info(spark, readers[1](spark, info_dir), to),
        "post_meta": lambda to: _load_meta(spark, readers[2](spark, meta_dir), to),
    }
    counts = []
    errors = []
    for table, load in jobs.items():
        try:
            before = spark.table(table).count() if spark.catalog.tableExists(table) else 0
            load(f"{base}/{table}")
            counts.append((table, spark.table(table).count() - before))
        except Exception as error:  # one failed load must not stop the others
            LOG.error("the load of %s failed", table, exc_info=error)
            errors.append(error)
            counts.append((table, None))
    result = spark.createDataFrame(counts, "table_name STRING, rows_loaded BIGINT")
    if errors and len(errors) == len(jobs):
        raise errors[0]
    return result


# Reference SQL (DuckDB, appended to loaded_tables.sql).
LOAD_COMMENT_TEXT_SQL = "SELECT h_id, message FROM comment_text"
LOAD_COMMENT_INFO_SQL = "SELECT post_id, comment_id, created_time, like_count, comment_count FROM comment_info"
LOAD_POST_META_SQL = "SELECT created_time, type, post_h_id, page_h_id, name_h_id FROM post_meta"
LOAD_ALL_SQL = """
SELECT 'comment_text' AS table_name, count(*) AS rows_loaded FROM comment_text
UNION ALL SELECT 'comment_info', count(*) FROM comment_info
UNION ALL SELECT 'post_meta', count(*) FROM post_meta
"""
POST_META_REJECTS_SQL = """
SELECT src_file, row_no, type, post_h_id, 'type_too_long' AS reason FROM meta_rows WHERE length(type) > 5
"""
