"""When and where the community is active: per day, hour, page and post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.operators.reduce import keep_first
from arbor.plans.context import Inputs


def _timed(tree: DataFrame) -> DataFrame:
    """Tree rows with a real creation time."""
    return tree.where(~is_default_time(F.col("created_time")))


def _with_page(tree: DataFrame, meta: DataFrame) -> DataFrame:
    return tree.join(meta.select("post_h_id", "type", "page_h_id", "name_h_id"),
                     tree.post_id == meta.post_h_id)


def daily_comment_counts_of(tree: DataFrame) -> DataFrame:
    return (_timed(tree).groupBy(F.to_date("created_time").alias("comment_date"))
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.count(F.when(F.col("depth") == 1, 1)).alias("n_top_level"),
                 F.sum("like_count").cast("long").alias("likes")))


def hourly_activity_profile_of(tree: DataFrame) -> DataFrame:
    return (_timed(tree)
            .groupBy((F.weekday("created_time") + 1).alias("day_of_week"),
                     F.hour("created_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def engagement_by_type_daily_of(tree: DataFrame, meta: DataFrame) -> DataFrame:
    per_post_day = (_timed(tree)
                    .groupBy("post_id", F.to_date("created_time").alias("comment_date"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("like_count").alias("l")))
    joined = per_post_day.join(meta, per_post_day.post_id == meta.post_h_id)
    return (joined.groupBy("comment_date", F.col("type").alias("post_type"))
            .agg(F.sum("n").alias("n_comments"), F.sum("l").cast("long").alias("likes")))


def page_engagement_summary_of(meta: DataFrame, tree: DataFrame, posts: DataFrame) -> DataFrame:
    per_post = tree.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("like_count").alias("likes"))
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    joined = (pages.join(per_post, pages.post_h_id == per_post.post_id, "left")
              .join(posts.select(F.col("post_id").alias("p_id"), F.col("like_count").alias("p_likes")),
                    F.col("post_h_id") == F.col("p_id"), "left"))
    return joined.groupBy("page_h_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_comments"),
        F.coalesce(F.sum("p_likes"), F.lit(0)).cast("long").alias("post_likes"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("comment_likes"),
    )


def page_name_rollup_of(meta: DataFrame, tree: DataFrame) -> DataFrame:
    per_post = tree.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    named = meta.where(F.col("name_h_id").isNotNull())
    joined = named.join(per_post, named.post_h_id == per_post.post_id, "left")
    return joined.groupBy("name_h_id").agg(
        F.count_distinct("page_h_id").alias("n_pages"),
        F.count_distinct("post_h_id").alias("n_posts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_comments"),
    )


def new_posts_per_day_by_type_of(meta: DataFrame) -> DataFrame:
    return (meta.where(F.col("created_time").isNotNull())
            .groupBy(F.to_date("created_time").alias("post_date"), F.col("type").alias("post_type"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def _seconds(later, earlier):
    return (F.unix_timestamp(later.cast("timestamp")) - F.unix_timestamp(earlier.cast("timestamp")))


def post_lifetime_of(tree: DataFrame) -> DataFrame:
    spans = (_timed(tree).groupBy("post_id")
             .agg(F.min("created_time").alias("first_comment"),
                  F.max("created_time").alias("last_comment"),
                  F.count(F.lit(1)).alias("n_comments")))
    return spans.select("post_id", "first_comment", "last_comment",
                        _seconds(F.col("last_comment"), F.col("first_comment")).alias("active_seconds"),
                        "n_comments")


def first_reply_latency_of(tree: DataFrame, posts: DataFrame) -> DataFrame:
    first = _timed(tree).groupBy("post_id").agg(F.min("created_time").alias("first_comment"))
    timed_posts = posts.where(~is_default_time(F.col("created_time"))).select(
        F.col("post_id").alias("p_id"), F.col("created_time").alias("post_time"))
    joined = first.join(timed_posts, first.post_id == timed_posts.p_id)
    return joined.select("post_id", _seconds(F.col("first_comment"), F.col("post_time"))
                         .alias("latency_seconds"))


def peak_hour_per_page_of(tree: DataFrame, meta: DataFrame) -> DataFrame:
    per_post_hour = (_timed(tree).groupBy("post_id", F.hour("created_time").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("n")))
    pages = meta.where(F.col("page_h_id").isNotNull())
    per_page_hour = (per_post_hour.join(pages, per_post_hour.post_id == pages.post_h_id)
                     .groupBy("page_h_id", "hour").agg(F.sum("n").alias("n_comments")))
    best = keep_first(per_page_hour, ["page_h_id"], [-F.col("n_comments"), F.col("hour")],
                      ["hour", "n_comments"])
    return best.select("page_h_id", F.col("hour").cast("int").alias("peak_hour"), "n_comments")


def _comments_per_page_day(tree: DataFrame, meta: DataFrame) -> DataFrame:
    """(page_h_id, comment_date, n_day), counted per post before the pages are joined."""
    per_post_day = (_timed(tree).groupBy("post_id", F.to_date("created_time").alias("comment_date"))
                    .agg(F.count(F.lit(1)).alias("n")))
    pages = meta.where(F.col("page_h_id").isNotNull())
    return (per_post_day.join(pages, per_post_day.post_id == pages.post_h_id)
            .groupBy("page_h_id", "comment_date").agg(F.sum("n").alias("n_day")))


def rolling_7day_comments_per_page_of(tree: DataFrame, meta: DataFrame) -> DataFrame:
    daily = _comments_per_page_day(tree, meta)
    day_no = F.unix_date("comment_date")
    trailing = Window.partitionBy("page_h_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("page_h_id", "comment_date", "n_day",
                        F.sum("n_day").over(trailing).alias("n_7d"))


def unusual_page_days_of(tree: DataFrame, meta: DataFrame, days: int = 28, least: int = 10) -> DataFrame:
    """Days with more comments than the mean of the ``days`` before plus three standard deviations.

    Days without comments have no rows and add nothing to the sums.  With n
    comments on the day and the sum S and sum of squares Q of the days before,
    the test is days*n - S > 0 and (days*n - S)^2 > 9 (days*Q - S^2), in whole
    numbers, so that rounding never decides.
    """
    day_no = F.unix_date("comment_date")
    page = Window.partitionBy("page_h_id")
    before = page.orderBy(day_no).rangeBetween(-days, -1)
    n = F.col("n_day").cast("decimal(18,0)")
    rows = _comments_per_page_day(tree, meta).select(
        "page_h_id", "comment_date", "n_day", F.min(day_no).over(page).alias("first"),
        F.coalesce(F.sum(n).over(before).cast("decimal(18,0)"), F.lit(0)).alias("s"),
        F.coalesce(F.sum(n * n).over(before).cast("decimal(36,0)"), F.lit(0)).alias("q"))
    above, varied = n * days - F.col("s"), F.col("q") * days - F.col("s") * F.col("s")
    unusual = (above > 0) & (above * above > varied * 9) & (F.col("n_day") >= least) & (day_no >= F.col("first") + days)
    return rows.where(unusual).select(
        "page_h_id", "comment_date", F.col("n_day").alias("n_comments"), (F.col("s").cast("double") / days).alias("expected"),
        (F.sqrt(varied.cast("double")) / days).alias("spread"))


def top_liked_comments_per_page_of(tree: DataFrame, meta: DataFrame, k: int = 3) -> DataFrame:
    """The k most liked comments per page, ties by post and comment id.

    A page's top k is among the union of its posts' top k, so each post is cut
    to k rows first (keyed by post, combined map-side), and only those rows
    meet the page join; a post holding a third of all comments sends k rows.
    row_number <= k plans as a WindowGroupLimit, which also limits each map
    task's rows per key before the shuffle.
    """
    order = [F.desc("like_count"), F.asc("post_id"), F.asc("comment_id")]
    per_post = (tree.select("post_id", "comment_id", "like_count")
                .withColumn("r", F.row_number().over(Window.partitionBy("post_id").orderBy(*order)))
                .where(F.col("r") <= k).drop("r"))
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    joined = per_post.join(pages, F.col("post_id") == F.col("post_h_id"))
    ranked = Window.partitionBy("page_h_id").orderBy(*order)
    return (joined.withColumn("rank_in_page", F.row_number().over(ranked))
            .where(F.col("rank_in_page") <= k)
            .select("page_h_id", F.col("rank_in_page").cast("int"), "post_id", "comment_id", "like_count"))


def comment_rank_within_post_of(tree: DataFrame) -> DataFrame:
    """Dense like rank within the post and share of the post's comment likes.

    The dense rank of a like value is one plus the number of distinct larger
    values in the post.  Ranking the few distinct (post, like) pairs instead
    of the rows keeps a post with a third of all comments out of a single
    window partition.
    """
    values = tree.select("post_id", "like_count").distinct()
    rank_w = Window.partitionBy("post_id").orderBy(F.desc("like_count"))
    ranks = values.select(F.col("post_id").alias("r_post"), F.col("like_count").alias("r_likes"),
                          F.dense_rank().over(rank_w).cast("int").alias("like_rank"))
    totals = tree.groupBy(F.col("post_id").alias("t_post")).agg(F.sum("like_count").alias("total"))
    out = (tree.join(ranks, (tree.post_id == ranks.r_post) & (tree.like_count == ranks.r_likes))
           .join(totals, F.col("post_id") == F.col("t_post")))
    return out.select("post_id", "comment_id", "like_rank",
                      F.when(F.col("total") != 0, F.col("like_count") / F.col("total")).alias("like_share"))


def cumulative_comments_per_post_of(tree: DataFrame) -> DataFrame:
    """Running comment count and likes per post in (created_time, comment_id) order.

    Rows are cut into (post, minute) blocks.  Block totals get prefix sums
    per post, and a window inside each block adds the running part, so no
    single window partition has to hold a whole hot post.
    """
    rows = _timed(tree).withColumn("block", F.date_trunc("minute", F.col("created_time").cast("timestamp")))
    blocks = rows.groupBy("post_id", "block").agg(F.count(F.lit(1)).alias("b_n"),
                                                  F.sum("like_count").alias("b_likes"))
    before = Window.partitionBy("post_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("post_id").alias("o_post"), F.col("block").alias("o_block"),
        F.coalesce(F.sum("b_n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("b_likes").over(before), F.lit(0)).alias("likes_before"))
    inner = Window.partitionBy("post_id", "block").orderBy("created_time", "comment_id").rowsBetween(
        Window.unboundedPreceding, 0)
    running = rows.select("post_id", "comment_id", "created_time", "block",
                          F.count(F.lit(1)).over(inner).alias("n_in"),
                          F.sum("like_count").over(inner).alias("likes_in"))
    out = running.join(offsets, (running.post_id == offsets.o_post) & (running.block == offsets.o_block))
    return out.select("post_id", "comment_id", "created_time",
                      (F.col("n_before") + F.col("n_in")).cast("long").alias("running_count"),
                      (F.col("likes_before") + F.col("likes_in")).cast("long").alias("running_likes"))


def daily_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, top-level comments and likes per calendar day."""
    return daily_comment_counts_of(Inputs(spark, data_dir).tree)


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments by ISO day of week (1 = Monday) and hour of day."""
    return hourly_activity_profile_of(Inputs(spark, data_dir).tree)


def engagement_by_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and likes per day and post type."""
    s = Inputs(spark, data_dir)
    return engagement_by_type_daily_of(s.tree, s.meta)


def page_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, comments and likes on each per page."""
    s = Inputs(spark, data_dir)
    return page_engagement_summary_of(s.meta, s.tree, s.posts)


def page_name_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, posts and comments per page name."""
    s = Inputs(spark, data_dir)
    return page_name_rollup_of(s.meta, s.tree)


def new_posts_per_day_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """New posts per creation day and type, each post once."""
    return new_posts_per_day_by_type_of(Inputs(spark, data_dir).meta)


def post_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last comment time per post and how long it stayed active."""
    return post_lifetime_of(Inputs(spark, data_dir).tree)


def first_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a post's creation to its first comment."""
    s = Inputs(spark, data_dir)
    return first_reply_latency_of(s.tree, s.posts)


def peak_hour_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day in which each page's posts get the most comments."""
    s = Inputs(spark, data_dir)
    return peak_hour_per_page_of(s.tree, s.meta)


def rolling_7day_comments_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per page and day, and over the trailing seven calendar days."""
    s = Inputs(spark, data_dir)
    return rolling_7day_comments_per_page_of(s.tree, s.meta)


def unusual_page_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a page received far more comments than in the four weeks before."""
    s = Inputs(spark, data_dir)
    return unusual_page_days_of(s.tree, s.meta)


def top_liked_comments_per_page(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most liked comments of each page."""
    s = Inputs(spark, data_dir)
    return top_liked_comments_per_page_of(s.tree, s.meta, k)


def comment_rank_within_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's dense like rank in its post and its share of the post's likes."""
    return comment_rank_within_post_of(Inputs(spark, data_dir).tree)


def cumulative_comments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment count and likes of each post, comment by comment."""
    return cumulative_comments_per_post_of(Inputs(spark, data_dir).tree)


# Reference SQL (DuckDB, appended to loaded_tables.sql).
_TIMED = "created_time <> TIMESTAMP '1970-01-16 00:51:52'"
DAILY_COMMENT_COUNTS_SQL = f"""
SELECT CAST(created_time AS DATE) AS comment_date, count(*) AS n_comments,
       count(*) FILTER (WHERE depth = 1) AS n_top_level, CAST(sum(like_count) AS BIGINT) AS likes
FROM tree WHERE {_TIMED} GROUP BY 1
"""
HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT CAST(isodow(created_time) AS INTEGER) AS day_of_week, CAST(hour(created_time) AS INTEGER) AS hour,
       count(*) AS n_comments
FROM tree WHERE {_TIMED} GROUP BY 1, 2
"""
ENGAGEMENT_BY_TYPE_DAILY_SQL = """
SELECT CAST(t.created_time AS DATE) AS comment_date, m.type AS post_type, count(*) AS n_comments,
       CAST(sum(t.like_count) AS BIGINT) AS likes
FROM tree t JOIN meta m ON t.post_id = m.post_h_id
WHERE t.created_time <> TIMESTAMP '1970-01-16 00:51:52' GROUP BY 1, 2
"""
PAGE_ENGAGEMENT_SUMMARY_SQL = """
SELECT m.page_h_id, count(*) AS n_posts, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_comments,
       CAST(coalesce(sum(p.like_count), 0) AS BIGINT) AS post_likes,
       CAST(coalesce(sum(c.likes), 0) AS BIGINT) AS comment_likes
FROM meta m
LEFT JOIN (SELECT post_id, count(*) AS n, sum(like_count) AS likes FROM tree GROUP BY 1) c ON m.post_h_id = c.post_id
LEFT JOIN posts p ON m.post_h_id = p.post_id
WHERE m.page_h_id IS NOT NULL GROUP BY 1
"""
PAGE_NAME_ROLLUP_SQL = """
SELECT m.name_h_id, count(DISTINCT m.page_h_id) AS n_pages, count(DISTINCT m.post_h_id) AS n_posts,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_comments
FROM meta m LEFT JOIN (SELECT post_id, count(*) AS n FROM tree GROUP BY 1) c ON m.post_h_id = c.post_id
WHERE m.name_h_id IS NOT NULL GROUP BY 1
"""
NEW_POSTS_PER_DAY_BY_TYPE_SQL = """
SELECT CAST(created_time AS DATE) AS post_date, type AS post_type, count(*) AS n_posts
FROM meta WHERE created_time IS NOT NULL GROUP BY 1, 2
"""
POST_LIFETIME_SQL = f"""
SELECT post_id, min(created_time) AS first_comment, max(created_time) AS last_comment,
       date_diff('second', min(created_time), max(created_time)) AS active_seconds, count(*) AS n_comments
FROM tree WHERE {_TIMED} GROUP BY 1
"""
FIRST_REPLY_LATENCY_SQL = """
SELECT t.post_id, date_diff('second', p.created_time, min(t.created_time)) AS latency_seconds
FROM tree t JOIN posts p ON t.post_id = p.post_id
WHERE t.created_time <> TIMESTAMP '1970-01-16 00:51:52' AND p.created_time <> TIMESTAMP '1970-01-16 00:51:52'
GROUP BY t.post_id, p.created_time
"""
PEAK_HOUR_PER_PAGE_SQL = """
SELECT page_h_id, peak_hour, n_comments FROM (
  SELECT page_h_id, peak_hour, n_comments,
         row_number() OVER (PARTITION BY page_h_id ORDER BY n_comments DESC, peak_hour ASC) AS rn
  FROM (SELECT m.page_h_id, CAST(hour(t.created_time) AS INTEGER) AS peak_hour, count(*) AS n_comments
        FROM tree t JOIN meta m ON t.post_id = m.post_h_id
        WHERE m.page_h_id IS NOT NULL AND t.created_time <> TIMESTAMP '1970-01-16 00:51:52'
        GROUP BY 1, 2))
WHERE rn = 1
"""
ROLLING_7DAY_COMMENTS_PER_PAGE_SQL = """
SELECT page_h_id, comment_date, n_day,
       CAST(sum(n_day) OVER (PARTITION BY page_h_id ORDER BY comment_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM (SELECT m.page_h_id, CAST(t.created_time AS DATE) AS comment_date, count(*) AS n_day
      FROM tree t JOIN meta m ON t.post_id = m.post_h_id
      WHERE m.page_h_id IS NOT NULL AND t.created_time <> TIMESTAMP '1970-01-16 00:51:52'
      GROUP BY 1, 2)
"""
TOP_LIKED_COMMENTS_PER_PAGE_SQL = """
SELECT page_h_id, CAST(rank_in_page AS INTEGER) AS rank_in_page, post_id, comment_id, like_count FROM (
  SELECT m.page_h_id, t.post_id, t.comment_id, t.like_count,
         row_number() OVER (PARTITION BY m.page_h_id ORDER BY t.like_count DESC, t.post_id, t.comment_id) AS rank_in_page
  FROM tree t JOIN meta m ON t.post_id = m.post_h_id WHERE m.page_h_id IS NOT NULL)
WHERE rank_in_page <= 3
"""
COMMENT_RANK_WITHIN_POST_SQL = """
SELECT post_id, comment_id,
       CAST(dense_rank() OVER (PARTITION BY post_id ORDER BY like_count DESC) AS INTEGER) AS like_rank,
       CASE WHEN sum(like_count) OVER (PARTITION BY post_id) <> 0
            THEN like_count / sum(like_count) OVER (PARTITION BY post_id) END AS like_share
FROM tree
"""
CUMULATIVE_COMMENTS_PER_POST_SQL = f"""
SELECT post_id, comment_id, created_time,
       row_number() OVER w AS running_count, CAST(sum(like_count) OVER w AS BIGINT) AS running_likes
FROM tree WHERE {_TIMED}
WINDOW w AS (PARTITION BY post_id ORDER BY created_time, comment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
UNUSUAL_PAGE_DAYS_SQL = f"""
, page_days AS (
  SELECT m.page_h_id, CAST(t.created_time AS DATE) AS d, count(*) AS n
  FROM tree t JOIN meta m ON t.post_id = m.post_h_id WHERE m.page_h_id IS NOT NULL AND t.{_TIMED} GROUP BY 1, 2
), sums AS (
  SELECT a.page_h_id, a.d, a.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
  FROM page_days a LEFT JOIN page_days b ON a.page_h_id = b.page_h_id AND b.d BETWEEN a.d - 28 AND a.d - 1
  GROUP BY 1, 2, 3
), starts AS (SELECT page_h_id, min(d) AS first FROM page_days GROUP BY 1)
SELECT s.page_h_id, d AS comment_date, n AS n_comments, s / 28 AS expected, sqrt(28 * q - s * s) / 28 AS spread
FROM sums s JOIN starts USING (page_h_id)
WHERE n >= 10 AND d >= first + 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
"""
