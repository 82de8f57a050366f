"""Data-quality audits: missing links between tables, conflicts, repeats and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.plans.context import Inputs
from arbor.schemas import META_SUFFIX, POST_TYPES, TEXT_SUFFIX, THREAD_SUFFIX

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def comments_missing_text_of(tree: DataFrame, comment_text: DataFrame) -> DataFrame:
    ids = comment_text.where(F.col("h_id").isNotNull()).select("h_id").distinct()
    return (tree.select("post_id", "comment_id")
            .join(ids, F.col("comment_id") == F.col("h_id"), "left_anti"))


def orphan_comment_texts_of(comment_text: DataFrame, tree: DataFrame) -> DataFrame:
    per_id = (comment_text.where(F.col("h_id").isNotNull())
              .groupBy("h_id").agg(F.count(F.lit(1)).alias("text_rows")))
    ids = tree.select("comment_id").distinct()
    return per_id.join(ids, per_id.h_id == ids.comment_id, "left_anti")


def posts_missing_meta_of(nodes: DataFrame, post_meta: DataFrame, tree: DataFrame) -> DataFrame:
    posts = nodes.select("post_id").distinct()
    meta_ids = post_meta.where(F.col("post_h_id").isNotNull()).select("post_h_id").distinct()
    missing = posts.join(meta_ids, posts.post_id == meta_ids.post_h_id, "left_anti")
    counts = tree.groupBy(F.col("post_id").alias("c_post")).agg(F.count(F.lit(1)).alias("n"))
    out = missing.join(counts, missing.post_id == counts.c_post, "left")
    return out.select("post_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_comments"))


def meta_without_threads_of(post_meta: DataFrame, nodes: DataFrame) -> DataFrame:
    per_post = (post_meta.where(F.col("post_h_id").isNotNull())
                .groupBy("post_h_id").agg(F.count(F.lit(1)).alias("meta_rows")))
    posts = nodes.select("post_id").distinct()
    return per_post.join(posts, per_post.post_h_id == posts.post_id, "left_anti")


def conflicting_post_meta_of(post_meta: DataFrame) -> DataFrame:
    variants = (post_meta.where(F.col("post_h_id").isNotNull())
                .groupBy("post_h_id", "type", "page_h_id", "name_h_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_post = variants.groupBy("post_h_id").agg(F.sum("n").cast("long").alias("n_rows"),
                                                 F.count(F.lit(1)).alias("n_variants"))
    return per_post.where(F.col("n_variants") > 1)


def duplicate_text_rows_of(comment_text: DataFrame) -> DataFrame:
    variants = (comment_text.where(F.col("h_id").isNotNull())
                .groupBy("h_id", "message").agg(F.count(F.lit(1)).alias("n")))
    per_id = variants.groupBy("h_id").agg(F.sum("n").cast("long").alias("n_rows"),
                                          F.count(F.lit(1)).alias("n_messages"))
    return per_id.where(F.col("n_rows") > 1)


def invalid_post_types_of(post_records: DataFrame) -> DataFrame:
    rows = post_records.where(F.col("src_file").endswith(META_SUFFIX))
    valid = F.coalesce(F.col("type").isin(*POST_TYPES), F.lit(False))
    return rows.where(~valid).groupBy("type").agg(F.count(F.lit(1)).alias("n_rows"))


def file_load_audit_of(thread_lines: DataFrame, comment_texts: DataFrame, post_records: DataFrame,
                       thread_rejects: DataFrame, meta_rejects: DataFrame) -> DataFrame:
    def files(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("input_rows"), F.min("landed_at").alias("landed_at")
        ).withColumn("taken", F.col("src_file").endswith(suffix))

    rejected = (thread_rejects.select("src_file").unionByName(meta_rejects.select("src_file"))
                .groupBy(F.col("src_file").alias("r_file")).agg(F.count(F.lit(1)).alias("n_rejected")))
    all_files = (files(thread_lines, THREAD_SUFFIX)
                 .unionByName(files(comment_texts, TEXT_SUFFIX))
                 .unionByName(files(post_records, META_SUFFIX)))
    out = all_files.join(rejected, all_files.src_file == rejected.r_file, "left")
    return out.select(
        "src_file", "taken", "input_rows",
        F.when(F.col("taken"), F.coalesce("n_rejected", F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("rejected"),
        "landed_at")


def late_arrivals_of(nodes: DataFrame, days: int = 7) -> DataFrame:
    timed = nodes.where(~is_default_time(F.col("created_time")))
    lag = (F.unix_timestamp(F.col("landed_at").cast("timestamp"))
           - F.unix_timestamp(F.col("created_time").cast("timestamp")))
    late = timed.withColumn("lag", lag).where(F.col("lag") > days * 86400)
    return late.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("late_nodes"),
        F.max(F.floor(F.col("lag") / 86400)).cast("long").alias("max_lag_days"))


def case_variant_ids_of(tree: DataFrame, comment_text: DataFrame) -> DataFrame:
    ids = (tree.select(F.col("comment_id").alias("id"))
           .unionByName(comment_text.select(F.col("h_id").alias("id")))
           .where(F.col("id").isNotNull()).distinct())
    folded = ids.select(F.translate("id", _UPPER, _LOWER).alias("folded_id"), "id")
    return (folded.groupBy("folded_id").agg(F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2))


def snapshot_like_growth_of(nodes: DataFrame) -> DataFrame:
    order = [F.col("landed_at"), F.col("src_file"), F.col("line_no"), F.col("ord")]
    snap = F.struct(*order, F.col("like_count").alias("likes"), F.col("comment_count").alias("replies"))
    per_node = nodes.groupBy("post_id", "comment_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min(snap).alias("first"), F.max(snap).alias("last"),
        F.count_distinct("like_count", "comment_count").alias("n_states"))
    return per_node.where(F.col("n_states") > 1).select(
        "post_id", "comment_id", "n_snapshots",
        (F.col("last.likes") - F.col("first.likes")).cast("int").alias("like_delta"),
        (F.col("last.replies") - F.col("first.replies")).cast("int").alias("reply_delta"))


def comments_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments in the threads without any comment-text row."""
    s = Inputs(spark, data_dir)
    return comments_missing_text_of(s.tree, s.comment_text)


def orphan_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-text ids that match no comment in any thread, with their row counts."""
    s = Inputs(spark, data_dir)
    return orphan_comment_texts_of(s.comment_text, s.tree)


def posts_missing_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in the threads without post metadata, with their comment totals."""
    s = Inputs(spark, data_dir)
    return posts_missing_meta_of(s.nodes, s.post_meta, s.tree)


def meta_without_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts described by metadata that appear in no thread line."""
    s = Inputs(spark, data_dir)
    return meta_without_threads_of(s.post_meta, s.nodes)


def conflicting_post_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose metadata rows disagree on type, page or page name."""
    return conflicting_post_meta_of(Inputs(spark, data_dir).post_meta)


def duplicate_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment ids with several text rows: repeats versus conflicting messages."""
    return duplicate_text_rows_of(Inputs(spark, data_dir).comment_text)


def invalid_post_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata rows per type value outside the four known codes."""
    return invalid_post_types_of(Inputs(spark, data_dir).post_records)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: taken or skipped, rows in, rows rejected."""
    s = Inputs(spark, data_dir)
    return file_load_audit_of(s.thread_lines, s.comment_texts, s.post_records,
                              s.thread_rejects, s.post_meta_rejects)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, nodes that landed more than seven days after creation."""
    return late_arrivals_of(Inputs(spark, data_dir).nodes)


def case_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment ids that differ only in ASCII letter case."""
    s = Inputs(spark, data_dir)
    return case_variant_ids_of(s.tree, s.comment_text)


def snapshot_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like and reply changes of nodes crawled more than once."""
    return snapshot_like_growth_of(Inputs(spark, data_dir).nodes)


# Reference SQL (DuckDB, appended to loaded_tables.sql).
COMMENTS_MISSING_TEXT_SQL = """
SELECT post_id, comment_id FROM tree t
WHERE NOT EXISTS (SELECT 1 FROM comment_text c WHERE c.h_id = t.comment_id)
"""
ORPHAN_COMMENT_TEXTS_SQL = """
SELECT h_id, count(*) AS text_rows FROM comment_text c
WHERE h_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tree t WHERE t.comment_id = c.h_id)
GROUP BY 1
"""
POSTS_MISSING_META_SQL = """
SELECT f.post_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_comments
FROM (SELECT DISTINCT post_id FROM flat_nodes) f
LEFT JOIN (SELECT post_id, count(*) AS n FROM tree GROUP BY 1) c ON f.post_id = c.post_id
WHERE NOT EXISTS (SELECT 1 FROM post_meta p WHERE p.post_h_id = f.post_id)
"""
META_WITHOUT_THREADS_SQL = """
SELECT post_h_id, count(*) AS meta_rows FROM post_meta p
WHERE post_h_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flat_nodes f WHERE f.post_id = p.post_h_id)
GROUP BY 1
"""
CONFLICTING_POST_META_SQL = """
SELECT post_h_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM (SELECT post_h_id, type, page_h_id, name_h_id, count(*) AS n FROM post_meta
      WHERE post_h_id IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY 1 HAVING count(*) > 1
"""
DUPLICATE_TEXT_ROWS_SQL = """
SELECT h_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_messages
FROM (SELECT h_id, message, count(*) AS n FROM comment_text WHERE h_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1 HAVING sum(n) > 1
"""
INVALID_POST_TYPES_SQL = """
SELECT type, count(*) AS n_rows FROM post_records
WHERE suffix(src_file, '.parquet') AND (type IS NULL OR type NOT IN ('v', 'p', 's', 'l'))
GROUP BY 1
"""
FILE_LOAD_AUDIT_SQL = """
SELECT f.src_file, f.taken, f.input_rows,
       CAST(CASE WHEN f.taken THEN coalesce(r.n, 0) ELSE 0 END AS BIGINT) AS rejected, f.landed_at
FROM (SELECT src_file, suffix(src_file, '.json') AS taken, count(*) AS input_rows, min(landed_at) AS landed_at
      FROM thread_lines GROUP BY 1
      UNION ALL
      SELECT src_file, suffix(src_file, '.csv'), count(*), min(landed_at) FROM comment_texts GROUP BY 1
      UNION ALL
      SELECT src_file, suffix(src_file, '.parquet'), count(*), min(landed_at) FROM post_records GROUP BY 1) f
LEFT JOIN (SELECT src_file, count(*) AS n FROM (
             SELECT src_file FROM thread_rejects
             UNION ALL
             SELECT src_file FROM meta_rows WHERE length(type) > 5) GROUP BY 1) r
  ON f.src_file = r.src_file
"""
LATE_ARRIVALS_SQL = """
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS late_nodes,
       CAST(max(floor(date_diff('second', created_time, landed_at) / 86400)) AS BIGINT) AS max_lag_days
FROM flat_nodes
WHERE created_time <> TIMESTAMP '1970-01-16 00:51:52'
  AND date_diff('second', created_time, landed_at) > 7 * 86400
GROUP BY 1
"""
CASE_VARIANT_IDS_SQL = """
SELECT folded_id, count(*) AS n_variants FROM (
  SELECT DISTINCT id, translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_id
  FROM (SELECT comment_id AS id FROM tree UNION ALL SELECT h_id FROM comment_text) WHERE id IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""
SNAPSHOT_LIKE_GROWTH_SQL = """
SELECT post_id, comment_id, count(*) AS n_snapshots,
       CAST(max(like_count) FILTER (WHERE rl = 1) - max(like_count) FILTER (WHERE rf = 1) AS INTEGER) AS like_delta,
       CAST(max(comment_count) FILTER (WHERE rl = 1) - max(comment_count) FILTER (WHERE rf = 1) AS INTEGER) AS reply_delta
FROM (SELECT *,
        row_number() OVER (PARTITION BY post_id, comment_id ORDER BY landed_at, src_file, line_no, ord) AS rf,
        row_number() OVER (PARTITION BY post_id, comment_id
                           ORDER BY landed_at DESC, src_file DESC, line_no DESC, ord DESC) AS rl
      FROM flat_nodes)
GROUP BY 1, 2 HAVING count(DISTINCT (like_count, comment_count)) > 1
"""
