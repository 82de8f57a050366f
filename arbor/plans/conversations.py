"""Whole conversations: nested documents, and a wide table of comments with their thread."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.operators.links import chains
from arbor.operators.partitioning import materialise
from arbor.plans.context import Inputs
from arbor.session import work_dir

DOCUMENTS = "post_id string, comment_id string, n_replies long, conversation string"


def _document(top: str, openings: dict[str, str], replies: dict[str, list[str]]) -> str:
    """The nested JSON of one top-level comment, put together without recursion."""
    parts: list[str] = []
    stack: list[tuple[str, bool]] = [(top, True)]
    while stack:
        item, is_comment = stack.pop()
        if not is_comment:
            parts.append(item)
            continue
        parts.append(openings[item])
        stack.append(("]}", False))
        children = replies.get(item, [])
        for i in range(len(children) - 1, -1, -1):
            stack.append((children[i], True))
            if i:
                stack.append((",", False))
    return "".join(parts)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from comments that come conversation by conversation."""
    key, openings, replies = None, {}, {}

    def finished() -> pa.RecordBatch:
        row = [key[0], key[1], len(openings) - 1, _document(key[1], openings, replies)]
        types = [pa.string(), pa.string(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["post_id", "comment_id", "n_replies", "conversation"])

    for batch in batches:
        for post, top, comment, parent, time, likes, message in zip(*(c.to_pylist() for c in batch.columns)):
            if (post, top) != key:
                if key is not None:
                    yield finished()
                key, openings, replies = (post, top), {}, {}
            fields = {"h_id": comment, "created_time": time, "like_count": likes, "message": message}
            openings[comment] = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))[:-1] + ',"comments":['
            if parent is not None:
                replies.setdefault(parent, []).append(comment)
    if key is not None:
        yield finished()


def export_conversations_of(tree: DataFrame, texts: DataFrame) -> DataFrame:
    """One JSON document per top-level comment with all replies beneath it, to any depth.

    Comments that parent links do not connect to a top-level comment are absent.
    The tree is stored first, as it is read for the links and for the documents.
    """
    tree = materialise(tree)
    placed = chains(tree).select("post_id", "comment_id", "top")
    rows = tree.join(placed, ["post_id", "comment_id"]).join(texts, F.col("comment_id") == F.col("h_id"), "left")
    time = F.when(~is_default_time(F.col("created_time")), F.date_format("created_time", "yyyy-MM-dd'T'HH:mm:ss"))
    ordered = rows.repartition("post_id", "top").sortWithinPartitions("post_id", "top", "created_time", "comment_id")
    return ordered.select("post_id", "top", "comment_id", "parent_id", time.alias("time"), "like_count", "message").mapInArrow(_documents, DOCUMENTS)


def export_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawls and texts merged into one nested document per top-level comment."""
    s = Inputs(spark, data_dir)
    return export_conversations_of(s.tree, s.texts)


def comment_facts_of(tree: DataFrame, texts: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per comment with its thread, replies, page, post type and message.

    Lost parents and circles leave ``thread_id`` null; the default time becomes null.
    """
    replies = tree.where(F.col("parent_id").isNotNull()).groupBy("post_id", F.col("parent_id").alias("comment_id")).agg(F.count(F.lit(1)).alias("n"))
    threads = chains(tree).select("post_id", "comment_id", F.col("top").alias("thread_id"))
    rows = (tree.join(threads, ["post_id", "comment_id"], "left").join(replies, ["post_id", "comment_id"], "left")
            .join(texts, F.col("comment_id") == F.col("h_id"), "left")
            .join(meta.select("post_h_id", "type", "page_h_id", "name_h_id"), F.col("post_id") == F.col("post_h_id"), "left"))
    time = F.when(~is_default_time(F.col("created_time")), F.col("created_time"))
    return rows.select("post_id", "comment_id", "thread_id", F.col("page_h_id").alias("page_id"), F.col("name_h_id").alias("page_name"),
                       F.col("type").alias("post_type"), time.cast("date").alias("comment_date"), time.alias("created_time"), "like_count",
                       F.coalesce("n", F.lit(0)).cast("long").alias("n_replies"), "message")


def publish_comment_facts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the wide table of all comments, stored by day, and return it as stored.

    Rows are dealt out by day and post, so a busy day is written by many tasks
    and a quiet one ends in one file.
    """
    s = Inputs(spark, data_dir)
    facts = comment_facts_of(s.tree, s.texts, s.meta)
    path = location or f"{work_dir(spark, 'comment-facts')}/table"
    facts.repartitionByRange("comment_date", "post_id").write.partitionBy("comment_date").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


# Reference SQL (DuckDB, appended to loaded_tables.sql).
PUBLISH_COMMENT_FACTS_SQL = """
, reached(post_id, comment_id, thread_id) AS (
  SELECT post_id, comment_id, comment_id FROM tree WHERE parent_id IS NULL
  UNION ALL
  SELECT t.post_id, t.comment_id, r.thread_id FROM tree t JOIN reached r ON t.post_id = r.post_id AND t.parent_id = r.comment_id
), reply_counts AS (
  SELECT post_id, parent_id, count(*) AS n FROM tree WHERE parent_id IS NOT NULL GROUP BY 1, 2
)
SELECT t.post_id, t.comment_id, r.thread_id, m.page_h_id AS page_id, m.name_h_id AS page_name, m.type AS post_type,
       CAST(nullif(t.created_time, TIMESTAMP '1970-01-16 00:51:52') AS DATE) AS comment_date,
       nullif(t.created_time, TIMESTAMP '1970-01-16 00:51:52') AS created_time, t.like_count, coalesce(c.n, 0) AS n_replies, x.message
FROM tree t
LEFT JOIN reached r ON r.post_id = t.post_id AND r.comment_id = t.comment_id
LEFT JOIN reply_counts c ON c.post_id = t.post_id AND c.parent_id = t.comment_id
LEFT JOIN texts x ON x.h_id = t.comment_id
LEFT JOIN meta m ON m.post_h_id = t.post_id
"""
