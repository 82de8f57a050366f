"""Small hand-made inputs with known answers.

Every id, text and number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arbor.schemas import COMMENT_TEXTS, POST_RECORDS, THREAD_LINES

LANDED = dt.datetime(2018, 1, 20)

# Seven crawl lines: two snapshots of post P1, post P2 with a reply chain,
# a root without posts, an empty posts array, a truncated line and a line
# with trailing text.
GOLDEN_LINES = [
    '{"h_id":"pg1","posts":{"data":[{"h_id":"P1","created_time":"2018-01-10T08:00:00+0000","like_count":100,'
    '"comment_count":4,"comments":{"data":[{"h_id":"c1","created_time":"2018-01-10T09:00:00+0000","up_likes":5,'
    '"like_count":2,"comment_count":1,"comments":{"data":[{"h_id":"c2","created_time":"2018-01-10T10:00:00+0000",'
    '"like_count":1,"comment_count":1,"comments":{"data":[{"h_id":"c3","created_time":"2018-01-11T01:00:00+0000"}]}}]}},'
    '{"h_id":"c5","created_time":"2018-01-10T11:00:00+0000"},{"h_id":"c4","created_time":"2018-01-10T11:00:00+0000"},'
    '{"h_id":"c6","up_likes":-3}]}}]}}',
    '{"h_id":"pg1","posts":{"data":[{"h_id":"P1","created_time":"2018-01-10T08:00:00+0000","like_count":100,'
    '"comment_count":4,"comments":{"data":[{"h_id":"c1","created_time":"2018-01-10T09:00:00+0000","up_likes":7,'
    '"comment_count":1}]}}]}}',
    '{"h_id":"pg1","posts":{"data":[{"h_id":"P2","created_time":"2018-01-09T12:00:00+0000","up_likes":50,'
    '"comment_count":2,"comments":{"data":[{"h_id":"c7","created_time":"2018-01-10T00:00:00.9+0000","up_likes":9},'
    '{"h_id":"C1","created_time":"2018-01-10T23:30:00-0500","up_likes":2,"comment_count":2,"comments":{"data":['
    '{"h_id":"c8","created_time":"2018-01-12T01:00:00+0000","like_count":1},'
    '{"h_id":"c9","created_time":"2018-01-13T01:00:00+0000"}]}}]}}]}}',
    '{"h_id":"pg3","comments":{"data":[{"h_id":"ignored"}]}}',
    '{"h_id":"pg4","posts":{"data":[]}}',
    '{"h_id":"pg5","posts":',
    '{"h_id":"pg6"} trailing',
]

# (h_id, message); the message of c6 is a null token.
GOLDEN_TEXTS = [
    ("c1", "hello"), ("c1", "hello"), ("c2", 'a, "b"'), ("c3", "two\nlines"), ("c4", "dropped"),
    ("c5", "é🦒"), ("c6", "NA"), ("c7", "midnight"), ("C1", "upper"), ("c8", "ok"), ("zz", "orphan"),
]

# (created_time, type, post_h_id, page_h_id, name_h_id)
GOLDEN_META = [
    ("2018-01-10 08:00:00", "v", "P1", "pg1", "N1"),
    ("2018-01-09 12:00:00", "p", "P2", "pg1", "N1"),
    ("2018-01-08 12:00:00", "l", "P3", "pg2", "N2"),
]


def thread_lines(spark: SparkSession, lines: list[str], src_file: str = "comment_info/a.json",
                 landed: dt.datetime = LANDED) -> DataFrame:
    rows = [(src_file, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, THREAD_LINES)


def comment_texts(spark: SparkSession, texts: list[tuple], src_file: str = "comment_text/a.csv",
                  landed: dt.datetime = LANDED) -> DataFrame:
    rows = [(h, m, src_file, i + 1, landed) for i, (h, m) in enumerate(texts)]
    return spark.createDataFrame(rows, COMMENT_TEXTS)


def post_records(spark: SparkSession, meta: list[tuple], src_file: str = "post_meta/a.parquet",
                 landed: dt.datetime = LANDED) -> DataFrame:
    rows = [(*m, src_file, i + 1, landed) for i, m in enumerate(meta)]
    return spark.createDataFrame(rows, POST_RECORDS)


def write_raw(spark: SparkSession, folder: str, lines=None, texts=None, meta=None) -> str:
    """Write the three raw tables as ``<folder>/<name>.parquet`` and return ``folder``."""
    thread_lines(spark, lines if lines is not None else GOLDEN_LINES).write.parquet(f"{folder}/thread_lines.parquet")
    comment_texts(spark, texts if texts is not None else GOLDEN_TEXTS).write.parquet(f"{folder}/comment_texts.parquet")
    post_records(spark, meta if meta is not None else GOLDEN_META).write.parquet(f"{folder}/post_records.parquet")
    return folder
