"""Read folders whose files differ in columns, order of columns or column types.

Files are grouped by their layout, each group is read with a schema of its
own, and the groups are united by column name.  Only the names of the files
and their distinct layouts reach Spark's driver, which lists them for any
folder that it reads.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.sinks.convert import CSV_READ_OPTIONS

TEXT_COLUMNS = ["h_id", "message"]
META_COLUMNS = ["created_time", "type", "post_h_id", "page_h_id", "name_h_id"]


def _exact(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _headers(spark: SparkSession, folder: str, suffix: str, subfolders: bool) -> dict[str, list[str]]:
    """The files of each distinct first line."""
    lines = spark.read.option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", str(subfolders).lower()).text(folder)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("at"))
    firsts = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r.header: [unquote(f) for f in r.files] for r in firsts.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_texts(spark: SparkSession, folder: str, suffix: str = ".csv", subfolders: bool = False) -> DataFrame:
    """(h_id, message, src_file) from CSV files that name these columns in their headers, among others and in any order.

    Fields are text, never typed; quoted ones may hold line ends.  A file
    without one of the two columns raises an error.  Empty files have no rows.
    """
    groups = []
    for header, files in _headers(spark, folder, suffix, subfolders).items():
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        missing = [c for c in TEXT_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        schema = ", ".join(f"c{i} STRING" for i in range(len(names)))
        rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv([_exact(f) for f in files])
        groups.append(rows.select(*[F.col(f"c{names.index(c)}").alias(c) for c in TEXT_COLUMNS], F.col("_metadata.file_path").alias("src_file")))
    if not groups:
        return spark.createDataFrame([], "h_id STRING, message STRING, src_file STRING")
    return reduce(DataFrame.unionByName, groups)


def _footers(spark: SparkSession, folder: str, suffix: str, subfolders: bool) -> dict[str, list[str]]:
    """The files of each distinct Parquet schema, from the files' last bytes."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", str(subfolders).lower())
              .load(folder).select("path").collect())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    statuses = jvm.java.util.ArrayList()
    for row in listed:
        path = jvm.org.apache.hadoop.fs.Path(row.path)
        statuses.add(path.getFileSystem(conf).getFileStatus(path))
    schemas = defaultdict(list)
    for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, statuses, True):
        schemas[footer.getParquetMetadata().getFileMetaData().getSchema().toString()].append(footer.getFile().toString())
    return schemas


def read_records(spark: SparkSession, folder: str, suffix: str = ".parquet", subfolders: bool = False) -> DataFrame:
    """Post metadata as text columns and src_file, from Parquet files of any mix of columns and time types.

    A column that a file lacks is null.  Times may be text or timestamps in
    milli-, micro- or nanoseconds; they come back as text.
    """
    groups = []
    for files in _footers(spark, folder, suffix, subfolders).values():
        rows = spark.read.parquet(*[_exact(f) for f in files])
        time = F.col("created_time") if "created_time" in rows.columns else F.lit(None)
        if "created_time" in rows.columns and rows.schema["created_time"].dataType == LongType():  # nanoseconds
            time = F.timestamp_micros(F.expr("(created_time - pmod(created_time, 1000)) div 1000"))
        others = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in META_COLUMNS[1:]]
        groups.append(rows.select(time.cast("string").alias("created_time"), *others, F.col("_metadata.file_path").alias("src_file")))
    if not groups:
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in [*META_COLUMNS, "src_file"]))
    return reduce(DataFrame.unionByName, groups)
