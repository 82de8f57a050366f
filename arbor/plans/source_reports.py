"""The four engagement reports over the loaded tables, duplicates included.

They are defined as joins of the loaded tables with all their duplicates:
ids are not unique, and every join multiplies repeats on both sides.  Rather than
materialise those products, each report pre-aggregates every input on its
join key and multiplies counts, which gives the same numbers with one small
row per key in each shuffle.  Hot keys (a viral post holding a tenth of all
comments) are combined map-side before they reach an exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import byte_length, exact_avg4
from arbor.plans.context import Inputs

DEFAULT_CUTOFF = dt.date(2018, 1, 10)


def _cutoff_ts(cutoff: dt.date | str):
    return F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")


def busiest_comment_day_of(comment_info: DataFrame, comment_text: DataFrame) -> DataFrame:
    """Day with the most (comment row with no declared replies, text row) pairs.

    Ties go to the earliest date; empty input gives no row.
    """
    info = (comment_info.where((F.col("comment_count") == 0) & F.col("comment_id").isNotNull())
            .groupBy("comment_id", F.to_date("created_time").alias("comment_date"))
            .agg(F.count(F.lit(1)).alias("a")))
    text = (comment_text.where(F.col("h_id").isNotNull())
            .groupBy("h_id").agg(F.count(F.lit(1)).alias("t")))
    pairs = info.join(text, info.comment_id == text.h_id)
    per_day = pairs.groupBy("comment_date").agg(
        F.sum(F.col("a") * F.col("t")).alias("top_level_comments_count"))
    return per_day.orderBy(F.desc("top_level_comments_count"), F.asc("comment_date")).limit(1)


def engagement_by_post_type_of(comment_info: DataFrame, post_meta: DataFrame,
                               cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per type: comment rows and likes of all rows after the cutoff, post rows included."""
    info = (comment_info.where(F.col("created_time") > _cutoff_ts(cutoff))
            .where(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(F.count("comment_id").alias("n"), F.sum("like_count").alias("likes"),
                 F.count(F.lit(1)).alias("rows")))
    meta = (post_meta.where(F.col("post_h_id").isNotNull())
            .groupBy("post_h_id", "type").agg(F.count(F.lit(1)).alias("m")))
    joined = info.join(meta, info.post_id == meta.post_h_id)
    out = joined.groupBy(F.col("type").alias("post_type")).agg(
        F.sum(F.col("n") * F.col("m")).alias("comment_count"),
        F.sum(F.col("likes") * F.col("m")).alias("comment_up_likes"),
    )
    return out.orderBy(F.asc_nulls_first("post_type"))


def top_avg_comment_length_of(comment_text: DataFrame, comment_info: DataFrame,
                              post_meta: DataFrame, k: int = 5) -> DataFrame:
    """Top k (post, page name) groups by mean message byte length over joined rows."""
    text = (comment_text.where(F.col("h_id").isNotNull())
            .groupBy("h_id")
            .agg(F.count("message").alias("t_msgs"),
                 F.sum(byte_length(F.col("message"))).alias("t_bytes"),
                 F.count(F.lit(1)).alias("t_rows")))
    info = (comment_info.where(F.col("comment_id").isNotNull() & F.col("post_id").isNotNull())
            .groupBy("comment_id", "post_id").agg(F.count(F.lit(1)).alias("c")))
    per_post = (info.join(text, info.comment_id == text.h_id)
                .groupBy("post_id")
                .agg(F.sum(F.col("c") * F.col("t_msgs")).alias("msgs"),
                     F.sum(F.col("c") * F.coalesce("t_bytes", F.lit(0))).alias("bytes")))
    meta = (post_meta.where(F.col("post_h_id").isNotNull())
            .groupBy("post_h_id", "name_h_id").agg(F.count(F.lit(1)).alias("m")))
    groups = (per_post.join(meta, per_post.post_id == meta.post_h_id)
              .groupBy("post_h_id", "name_h_id")
              .agg(F.sum(F.col("bytes") * F.col("m")).alias("total"),
                   F.sum(F.col("msgs") * F.col("m")).alias("n")))
    out = groups.select(
        F.col("post_h_id").alias("page_id"), F.col("name_h_id").alias("page_name"),
        exact_avg4(F.col("total"), F.col("n")).alias("avg_comment_length"))
    return out.orderBy(F.desc_nulls_last("avg_comment_length"),
                       F.asc_nulls_first("page_id"), F.asc_nulls_first("page_name")).limit(k)


def top_replied_comments_of(comment_info: DataFrame, post_meta: DataFrame,
                            comment_text: DataFrame, k: int = 5) -> DataFrame:
    """Top k comments with declared replies, ranked by the self-join row count.

    The report joins comment_info rows that have replies with post_meta,
    comment_text and every comment_info row of the same comment id.  Each
    group (page name, post, comment, message) therefore holds a * m * t * n
    rows: a replied rows of the (post, comment), m meta rows of the (post,
    page name), t text rows of the (comment, message) and n comment_info rows
    of the comment id.
    """
    a = (comment_info.where((F.col("comment_count") > 0) & F.col("comment_id").isNotNull()
                            & F.col("post_id").isNotNull())
         .groupBy("post_id", "comment_id").agg(F.count(F.lit(1)).alias("a")))
    m = (post_meta.where(F.col("post_h_id").isNotNull())
         .groupBy("post_h_id", "name_h_id").agg(F.count(F.lit(1)).alias("m")))
    t = (comment_text.where(F.col("h_id").isNotNull())
         .groupBy("h_id", "message").agg(F.count(F.lit(1)).alias("t")))
    n = (comment_info.where(F.col("comment_id").isNotNull())
         .groupBy(F.col("comment_id").alias("n_id")).agg(F.count(F.lit(1)).alias("n")))
    rows = (a.join(m, a.post_id == m.post_h_id)
            .join(t, a.comment_id == t.h_id)
            .join(n, a.comment_id == n.n_id))
    out = rows.select(
        F.col("name_h_id").alias("page_name"), "post_id", "comment_id",
        (F.col("a") * F.col("m") * F.col("t") * F.col("n")).alias("num_replies"),
        F.col("message").alias("top_comment_text"))
    return out.orderBy(F.desc("num_replies"), F.asc_nulls_first("page_name"),
                       F.asc_nulls_first("post_id"), F.asc_nulls_first("comment_id"),
                       F.asc_nulls_first("top_comment_text")).limit(k)


def busiest_comment_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day with the most text-bearing comment rows that declare no replies."""
    s = Inputs(spark, data_dir)
    return busiest_comment_day_of(s.comment_info, s.comment_text)


def engagement_by_post_type(spark: SparkSession, data_dir: str,
                            cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Comment rows and likes per post type after the cutoff day."""
    s = Inputs(spark, data_dir)
    return engagement_by_post_type_of(s.comment_info, s.post_meta, cutoff)


def top_avg_comment_length(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(post, page name) groups with the longest mean message in bytes."""
    s = Inputs(spark, data_dir)
    return top_avg_comment_length_of(s.comment_text, s.comment_info, s.post_meta, k)


def top_replied_comments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Comments with replies ranked by the self-join row count, with page name and text."""
    s = Inputs(spark, data_dir)
    return top_replied_comments_of(s.comment_info, s.post_meta, s.comment_text, k)
