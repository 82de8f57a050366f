"""Clean, one-row-per-key views of the crawled nodes and the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.reduce import keep_first, nulls_last

def _best_snapshot():
    """Best snapshot first: most likes, then most replies, then earliest in input order."""
    return [
        -F.col("like_count").cast("long"),
        -F.col("comment_count").cast("long"),
        F.col("src_file"), F.col("line_no"), F.col("ord"),
    ]


def comment_tree(nodes: DataFrame) -> DataFrame:
    """One row per (post_id, comment_id) with parent, depth and the best snapshot.

    Posts, placeholders and skipped nodes are absent.  Depth has no limit.
    """
    comments = nodes.where(F.col("comment_id").isNotNull())
    return keep_first(
        comments, ["post_id", "comment_id"], _best_snapshot(),
        ["parent_id", "depth", "created_time", "like_count", "comment_count"],
    )


def post_snapshots(nodes: DataFrame) -> DataFrame:
    """One row per post_id: the best snapshot of the post node itself."""
    posts = nodes.where(F.col("comment_id").isNull())
    return keep_first(posts, ["post_id"], _best_snapshot(),
                      ["created_time", "like_count", "comment_count"])


def meta_per_post(post_meta: DataFrame) -> DataFrame:
    """One post_meta row per non-null post_h_id: the smallest, NULLs last."""
    order = (nulls_last("created_time") + nulls_last("type")
             + nulls_last("page_h_id") + nulls_last("name_h_id"))
    return keep_first(post_meta.where(F.col("post_h_id").isNotNull()), ["post_h_id"], order,
                      ["created_time", "type", "page_h_id", "name_h_id"])


def text_per_comment(comment_text: DataFrame) -> DataFrame:
    """One comment_text row per non-null h_id: the smallest message, NULLs last."""
    return (comment_text.where(F.col("h_id").isNotNull())
            .groupBy("h_id").agg(F.min("message").alias("message")))
