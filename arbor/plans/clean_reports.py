"""Engagement reports over the clean comment tree: each comment counted once.

They answer what the four duplicate-counting reports' column labels promise: top-level
comments are depth-1 replies, comment likes exclude post likes, lengths are
in characters, and reply counts are real direct children.  Text and post
metadata are first reduced to one row per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import char_length, exact_avg4, is_default_time
from arbor.plans.context import Inputs

DEFAULT_CUTOFF = dt.date(2018, 1, 10)


def comment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post, comment) with parent, depth and the best snapshot."""
    return Inputs(spark, data_dir).tree


def busiest_top_level_day_of(tree: DataFrame) -> DataFrame:
    days = (tree.where((F.col("depth") == 1) & ~is_default_time(F.col("created_time")))
            .groupBy(F.to_date("created_time").alias("comment_date"))
            .agg(F.count(F.lit(1)).alias("top_level_comments_count")))
    return days.orderBy(F.desc("top_level_comments_count"), F.asc("comment_date")).limit(1)


def comment_engagement_by_type_of(tree: DataFrame, meta: DataFrame,
                                  cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    cut = F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")
    per_post = (tree.where(F.col("created_time") > cut)
                .groupBy("post_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("like_count").alias("likes")))
    joined = per_post.join(meta, per_post.post_id == meta.post_h_id)
    return (joined.groupBy(F.col("type").alias("post_type"))
            .agg(F.sum("n").alias("comment_count"), F.sum("likes").alias("comment_up_likes"))
            .orderBy(F.asc_nulls_first("post_type")))


def top_pages_by_comment_length_of(tree: DataFrame, texts: DataFrame, meta: DataFrame,
                                   k: int = 5) -> DataFrame:
    lengths = texts.select("h_id", char_length(F.col("message")).alias("chars"))
    per_post = (tree.join(lengths, tree.comment_id == lengths.h_id)
                .groupBy("post_id")
                .agg(F.count("chars").alias("n"), F.sum("chars").alias("total")))
    groups = (per_post.join(meta, per_post.post_id == meta.post_h_id)
              .groupBy("page_h_id", "name_h_id")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    out = groups.select(F.col("page_h_id").alias("page_id"), F.col("name_h_id").alias("page_name"),
                        exact_avg4(F.coalesce("total", F.lit(0)), F.col("n")).alias("avg_comment_length"))
    return out.orderBy(F.desc_nulls_last("avg_comment_length"), F.asc_nulls_first("page_id"),
                       F.asc_nulls_first("page_name")).limit(k)


def direct_reply_counts(tree: DataFrame) -> DataFrame:
    """(post_id, parent_id, replies): number of tree rows under each parent comment."""
    return (tree.where(F.col("parent_id").isNotNull())
            .groupBy("post_id", "parent_id").agg(F.count(F.lit(1)).alias("replies")))


def top_threads_by_replies_of(tree: DataFrame, texts: DataFrame, meta: DataFrame,
                              k: int = 5) -> DataFrame:
    replies = direct_reply_counts(tree).withColumnRenamed("post_id", "r_post")
    top = tree.where(F.col("depth") == 1).select("post_id", "comment_id")
    counted = top.join(replies, (top.post_id == replies.r_post) & (top.comment_id == replies.parent_id))
    with_meta = counted.join(meta, counted.post_id == meta.post_h_id)
    with_text = with_meta.join(texts, with_meta.comment_id == texts.h_id, "left")
    out = with_text.select(F.col("name_h_id").alias("page_name"), "post_id", "comment_id",
                           F.col("replies").alias("num_replies"),
                           F.col("message").alias("top_comment_text"))
    return out.orderBy(F.desc("num_replies"), F.asc_nulls_first("page_name"),
                       F.asc_nulls_first("post_id"), F.asc_nulls_first("comment_id")).limit(k)


def busiest_top_level_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day with the most top-level comments, each counted once, default times ignored."""
    return busiest_top_level_day_of(Inputs(spark, data_dir).tree)


def comment_engagement_by_type(spark: SparkSession, data_dir: str,
                               cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Comments after the cutoff and their likes per post type, post likes excluded."""
    s = Inputs(spark, data_dir)
    return comment_engagement_by_type_of(s.tree, s.meta, cutoff)


def top_pages_by_comment_length(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Pages with the longest mean comment in characters, each comment once."""
    s = Inputs(spark, data_dir)
    return top_pages_by_comment_length_of(s.tree, s.texts, s.meta, k)


def top_threads_by_replies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-level comments with the most direct replies, with page name and text."""
    s = Inputs(spark, data_dir)
    return top_threads_by_replies_of(s.tree, s.texts, s.meta, k)


# Reference SQL (DuckDB, appended to loaded_tables.sql).
COMMENT_TREE_SQL = """
SELECT post_id, comment_id, parent_id, depth, created_time, like_count, comment_count FROM tree
"""
BUSIEST_TOP_LEVEL_DAY_SQL = """
SELECT CAST(created_time AS DATE) AS comment_date, count(*) AS top_level_comments_count
FROM tree WHERE depth = 1 AND created_time <> TIMESTAMP '1970-01-16 00:51:52'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 1
"""
COMMENT_ENGAGEMENT_BY_TYPE_SQL = """
SELECT m.type AS post_type, count(*) AS comment_count, CAST(sum(t.like_count) AS BIGINT) AS comment_up_likes
FROM tree t JOIN meta m ON t.post_id = m.post_h_id
WHERE t.created_time > TIMESTAMP '2018-01-10 00:00:00'
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""
TOP_PAGES_BY_COMMENT_LENGTH_SQL = """
SELECT page_id, page_name,
       CAST(CASE WHEN n > 0 THEN ((20000 * total + n) // (2 * n)) / 10000.0 END AS DECIMAL(24, 4)) AS avg_comment_length
FROM (SELECT m.page_h_id AS page_id, m.name_h_id AS page_name,
             CAST(sum(length(x.message)) AS HUGEINT) AS total, count(x.message) AS n
      FROM tree t JOIN texts x ON t.comment_id = x.h_id JOIN meta m ON t.post_id = m.post_h_id
      GROUP BY 1, 2)
ORDER BY avg_comment_length DESC NULLS LAST, page_id ASC NULLS FIRST, page_name ASC NULLS FIRST
LIMIT 5
"""
TOP_THREADS_BY_REPLIES_SQL = """
SELECT m.name_h_id AS page_name, t.post_id, t.comment_id, r.n AS num_replies, x.message AS top_comment_text
FROM tree t
JOIN (SELECT post_id, parent_id, count(*) AS n FROM tree WHERE parent_id IS NOT NULL GROUP BY 1, 2) r
  ON t.post_id = r.post_id AND t.comment_id = r.parent_id
JOIN meta m ON t.post_id = m.post_h_id
LEFT JOIN texts x ON t.comment_id = x.h_id
WHERE t.depth = 1
ORDER BY 4 DESC, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST, 3 ASC NULLS FIRST
LIMIT 5
"""
