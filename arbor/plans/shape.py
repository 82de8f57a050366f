"""The shape of reply trees: sizes, depths, chains, latencies, declared counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.operators import links
from arbor.operators.reduce import keep_first
from arbor.plans.context import Inputs


def post_thread_stats_of(tree: DataFrame) -> DataFrame:
    per_level = tree.groupBy("post_id", "depth").agg(F.count(F.lit(1)).alias("n"))
    return per_level.groupBy("post_id").agg(
        F.sum("n").cast("long").alias("n_comments"),
        F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("n"))), F.lit(0)).cast("long").alias("n_top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.max("n").cast("long").alias("widest_level"),
    )


def comments_per_depth_of(tree: DataFrame) -> DataFrame:
    return tree.groupBy("depth").agg(F.count(F.lit(1)).alias("n_comments"),
                                     F.avg("like_count").alias("avg_likes"))


def reply_latency_by_depth_of(tree: DataFrame, posts: DataFrame) -> DataFrame:
    comment_parents = tree.select(F.col("post_id").alias("q_post"), F.col("comment_id").alias("q_id"),
                                  F.col("created_time").alias("parent_time"))
    deep = tree.where(F.col("parent_id").isNotNull())
    deep_pairs = deep.join(comment_parents, (deep.post_id == comment_parents.q_post)
                           & (deep.parent_id == comment_parents.q_id))
    post_parents = posts.select(F.col("post_id").alias("q_post"), F.col("created_time").alias("parent_time"))
    top = tree.where(F.col("parent_id").isNull())
    top_pairs = top.join(post_parents, top.post_id == post_parents.q_post)
    cols = ["depth", "created_time", "parent_time"]
    both = deep_pairs.select(*cols).unionByName(top_pairs.select(*cols))
    timed = both.where(~is_default_time(F.col("created_time")) & ~is_default_time(F.col("parent_time")))
    secs = (F.unix_timestamp(F.col("created_time").cast("timestamp"))
            - F.unix_timestamp(F.col("parent_time").cast("timestamp")))
    return timed.groupBy("depth").agg(F.count(F.lit(1)).alias("n_pairs"),
                                      F.avg(secs).alias("avg_seconds"),
                                      F.max(secs).alias("max_seconds"))


def declared_vs_actual_replies_of(tree: DataFrame, posts: DataFrame) -> DataFrame:
    top_counts = (tree.where(F.col("parent_id").isNull()).groupBy(F.col("post_id").alias("c_post"))
                  .agg(F.count(F.lit(1)).alias("actual")))
    post_rows = posts.join(top_counts, posts.post_id == top_counts.c_post, "left").select(
        "post_id", F.lit(None).cast("string").alias("comment_id"),
        F.col("comment_count").alias("declared_replies"),
        F.coalesce("actual", F.lit(0)).alias("actual_replies"))
    child_counts = (tree.where(F.col("parent_id").isNotNull())
                    .groupBy(F.col("post_id").alias("c_post"), F.col("parent_id").alias("c_parent"))
                    .agg(F.count(F.lit(1)).alias("actual")))
    comment_rows = tree.join(child_counts, (tree.post_id == child_counts.c_post)
                             & (tree.comment_id == child_counts.c_parent), "left").select(
        "post_id", "comment_id", F.col("comment_count").alias("declared_replies"),
        F.coalesce("actual", F.lit(0)).alias("actual_replies"))
    both = post_rows.unionByName(comment_rows)
    return both.where(F.col("declared_replies").cast("long") != F.col("actual_replies")).select(
        "post_id", "comment_id", F.col("declared_replies").cast("int"),
        F.col("actual_replies").cast("long"))


def longest_reply_chain_of(tree: DataFrame) -> DataFrame:
    levelled = links.levels(tree)
    best = keep_first(levelled, ["post_id"], [-F.col("level"), F.col("comment_id")],
                      ["level", "comment_id"])
    return best.select("post_id", F.col("level").cast("int").alias("chain_length"),
                       F.col("comment_id").alias("deepest_comment"))


def reply_subtree_sizes_of(tree: DataFrame) -> DataFrame:
    pairs = links.ancestor_pairs(tree)
    below = pairs.groupBy(F.col("post_id").alias("d_post"), F.col("a").alias("d_id")).agg(
        F.count(F.lit(1)).alias("descendants"))
    direct = (tree.where(F.col("parent_id").isNotNull())
              .groupBy(F.col("post_id").alias("c_post"), F.col("parent_id").alias("c_id"))
              .agg(F.count(F.lit(1)).alias("direct_replies")))
    out = (tree.select("post_id", "comment_id")
           .join(direct, (F.col("post_id") == F.col("c_post")) & (F.col("comment_id") == F.col("c_id")), "left")
           .join(below, (F.col("post_id") == F.col("d_post")) & (F.col("comment_id") == F.col("d_id")), "left"))
    return out.select("post_id", "comment_id",
                      F.coalesce("direct_replies", F.lit(0)).cast("long").alias("direct_replies"),
                      F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"))


def post_thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: comments, top-level comments, deepest level and widest level."""
    return post_thread_stats_of(Inputs(spark, data_dir).tree)


def comments_per_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and their mean likes at each reply depth."""
    return comments_per_depth_of(Inputs(spark, data_dir).tree)


def reply_latency_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest seconds between a comment and its parent, by depth."""
    s = Inputs(spark, data_dir)
    return reply_latency_by_depth_of(s.tree, s.posts)


def declared_vs_actual_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and comments whose declared reply count differs from their direct replies."""
    s = Inputs(spark, data_dir)
    return declared_vs_actual_replies_of(s.tree, s.posts)


def longest_reply_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the longest chain of replies resolved through parent links."""
    return longest_reply_chain_of(Inputs(spark, data_dir).tree)


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every comment, its direct replies and all replies beneath it."""
    return reply_subtree_sizes_of(Inputs(spark, data_dir).tree)


# Reference SQL (DuckDB, appended to loaded_tables.sql).
POST_THREAD_STATS_SQL = """
SELECT post_id, CAST(sum(n) AS BIGINT) AS n_comments,
       CAST(coalesce(sum(n) FILTER (WHERE depth = 1), 0) AS BIGINT) AS n_top_level,
       CAST(max(depth) AS INTEGER) AS max_depth, max(n) AS widest_level
FROM (SELECT post_id, depth, count(*) AS n FROM tree GROUP BY 1, 2) GROUP BY 1
"""
COMMENTS_PER_DEPTH_SQL = "SELECT depth, count(*) AS n_comments, avg(like_count) AS avg_likes FROM tree GROUP BY 1"
REPLY_LATENCY_BY_DEPTH_SQL = """
SELECT depth, count(*) AS n_pairs, avg(secs) AS avg_seconds, max(secs) AS max_seconds FROM (
  SELECT c.depth, date_diff('second', p.created_time, c.created_time) AS secs
  FROM tree c JOIN tree p ON c.post_id = p.post_id AND c.parent_id = p.comment_id
  WHERE c.created_time <> TIMESTAMP '1970-01-16 00:51:52' AND p.created_time <> TIMESTAMP '1970-01-16 00:51:52'
  UNION ALL
  SELECT c.depth, date_diff('second', p.created_time, c.created_time)
  FROM tree c JOIN posts p ON c.post_id = p.post_id
  WHERE c.parent_id IS NULL
    AND c.created_time <> TIMESTAMP '1970-01-16 00:51:52' AND p.created_time <> TIMESTAMP '1970-01-16 00:51:52')
GROUP BY 1
"""
DECLARED_VS_ACTUAL_REPLIES_SQL = """
SELECT * FROM (
  SELECT p.post_id, NULL::VARCHAR AS comment_id, p.comment_count AS declared_replies,
         (SELECT count(*) FROM tree t WHERE t.post_id = p.post_id AND t.parent_id IS NULL) AS actual_replies
  FROM posts p
  UNION ALL
  SELECT c.post_id, c.comment_id, c.comment_count,
         (SELECT count(*) FROM tree t WHERE t.post_id = c.post_id AND t.parent_id = c.comment_id)
  FROM tree c)
WHERE declared_replies <> actual_replies
"""
LONGEST_REPLY_CHAIN_SQL = """
, levelled(post_id, comment_id, level) AS (
  SELECT post_id, comment_id, 1 FROM tree WHERE parent_id IS NULL
  UNION ALL
  SELECT t.post_id, t.comment_id, l.level + 1
  FROM tree t JOIN levelled l ON t.post_id = l.post_id AND t.parent_id = l.comment_id
)
SELECT post_id, CAST(level AS INTEGER) AS chain_length, comment_id AS deepest_comment FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY level DESC, comment_id ASC) AS rn FROM levelled)
WHERE rn = 1
"""
REPLY_SUBTREE_SIZES_SQL = """
, up(post_id, v, a) AS (
  SELECT c.post_id, c.comment_id, c.parent_id
  FROM tree c JOIN tree p ON c.post_id = p.post_id AND c.parent_id = p.comment_id
  UNION
  SELECT u.post_id, u.v, p.parent_id
  FROM up u JOIN tree p ON u.post_id = p.post_id AND u.a = p.comment_id
  JOIN tree g ON p.post_id = g.post_id AND p.parent_id = g.comment_id
)
SELECT t.post_id, t.comment_id,
       (SELECT count(*) FROM tree c WHERE c.post_id = t.post_id AND c.parent_id = t.comment_id) AS direct_replies,
       (SELECT count(*) FROM up u WHERE u.post_id = t.post_id AND u.a = t.comment_id AND u.v <> t.comment_id)
         AS descendants
FROM tree t
"""
