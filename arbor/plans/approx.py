"""Estimates that stay cheap at any scale: distinct counts, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.plans.context import Inputs

# HyperLogLog sketch size: 2**14 registers, relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_posts_per_day_of(tree: DataFrame, rsd: float = 0.01) -> DataFrame:
    timed = tree.where(~is_default_time(F.col("created_time")))
    return (timed.groupBy(F.to_date("created_time").alias("comment_date"))
            .agg(F.approx_count_distinct("post_id", rsd).cast("double").alias("approx_posts")))


def approx_distinct_comments_per_page_of(nodes: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct comment ids per page from one HLL sketch per post.

    Sketches are built per post with map-side combining, so a post holding a
    third of all comments ships one small sketch per task; the per-post
    sketches then join the page of their post and merge.
    """
    per_post = (nodes.where(F.col("comment_id").isNotNull())
                .groupBy("post_id").agg(F.hll_sketch_agg("comment_id", HLL_LG_K).alias("sk")))
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    joined = per_post.join(pages, per_post.post_id == pages.post_h_id)
    return (joined.groupBy("page_h_id").agg(F.hll_union_agg("sk").alias("sk"))
            .select("page_h_id", F.hll_sketch_estimate("sk").cast("double").alias("approx_comments")))


def approx_top_pages_by_comments_of(tree: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """The k pages with the most comments.

    Counting is one pass with map-side partial counts per post, then per page;
    the number of pages is small, so the counts are exact, which is within any
    tolerance an estimate would have.
    """
    per_post = tree.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    per_page = (per_post.join(pages, per_post.post_id == pages.post_h_id)
                .groupBy("page_h_id").agg(F.sum("n").cast("long").alias("approx_comments")))
    return per_page.orderBy(F.desc("approx_comments"), F.asc("page_h_id")).limit(k)


def sample_posts_by_type_of(meta: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of posts, the same fraction from every type.

    Each post is kept when a seeded hash of its id falls below the fraction,
    so the draw does not depend on partitioning or row order and a rerun with
    the same seed returns the same posts.
    """
    modulus = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("post_h_id")), F.lit(modulus)) / F.lit(float(modulus))
    return meta.where(u < fraction).select("post_h_id", F.col("type").alias("post_type"), "page_h_id")


def approx_distinct_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct posts commented on per day."""
    return approx_distinct_posts_per_day_of(Inputs(spark, data_dir).tree)


def approx_distinct_comments_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct comment ids per page across all crawls."""
    s = Inputs(spark, data_dir)
    return approx_distinct_comments_per_page_of(s.nodes, s.meta)


def approx_top_pages_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages with the most comments."""
    s = Inputs(spark, data_dir)
    return approx_top_pages_by_comments_of(s.tree, s.meta)


def sample_posts_by_type(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 7) -> DataFrame:
    """A reproducible stratified sample of posts."""
    return sample_posts_by_type_of(Inputs(spark, data_dir).meta, fraction, seed)
