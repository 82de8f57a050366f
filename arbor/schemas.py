"""Table schemas, input schemas and the constants the loaders share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Time given to nodes without a creation time: 1970-01-16 00:51:52, epoch
# second 1,299,112.  Reports that want real times leave it out.
DEFAULT_TIME = dt.datetime(1970, 1, 16, 0, 51, 52)
DEFAULT_TIME_SQL = "TIMESTAMP_NTZ'1970-01-16 00:51:52'"

# Field values a CSV reader treats as missing (the pandas 1.3 defaults).
# Matching is exact and case-sensitive; ' NA' stays text.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
]

# Post type codes: video, photo, status, link.
POST_TYPES = ["v", "p", "s", "l"]
MAX_TYPE_LENGTH = 5

# File name endings each loader takes (case-sensitive).
TEXT_SUFFIX = ".csv"
THREAD_SUFFIX = ".json"
META_SUFFIX = ".parquet"

# Raw landed rows: one row per line / data row of a landed file.
THREAD_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
COMMENT_TEXTS = T.StructType([
    T.StructField("h_id", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
POST_RECORDS = T.StructType([
    T.StructField("created_time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("post_h_id", T.StringType()),
    T.StructField("page_h_id", T.StringType()),
    T.StructField("name_h_id", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Loaded tables.
COMMENT_TEXT = T.StructType([
    T.StructField("h_id", T.StringType()),
    T.StructField("message", T.StringType()),
])
COMMENT_INFO = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("comment_count", T.IntegerType()),
])
POST_META = T.StructType([
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("type", T.StringType()),
    T.StructField("post_h_id", T.StringType()),
    T.StructField("page_h_id", T.StringType()),
    T.StructField("name_h_id", T.StringType()),
])

# One row per post or comment node of an accepted thread line.
NODES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("comment_count", T.IntegerType()),
])

TABLE_DDL = {
    "comment_text": "h_id STRING, message STRING",
    "comment_info": (
        "post_id STRING, comment_id STRING, created_time TIMESTAMP_NTZ, "
        "like_count INT, comment_count INT"
    ),
    "post_meta": (
        "created_time TIMESTAMP_NTZ, type STRING, post_h_id STRING, "
        "page_h_id STRING, name_h_id STRING"
    ),
    # What the loads skipped, with where it came from.
    "comment_info_rejects": "src_file STRING, line_no BIGINT, reason STRING, node_h_id STRING",
    "post_meta_rejects": "src_file STRING, row_no BIGINT, type STRING, post_h_id STRING, reason STRING",
}
