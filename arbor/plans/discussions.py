"""How large a post's discussion will grow, told from its first hour."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.columns import is_default_time
from arbor.plans.context import SeasonInputs

HOUR = 3600
DEFAULT_CUT = dt.datetime(2018, 2, 1)
# A page's own mean counts as much as the mean of all posts once it has this many posts.
PAGE_WEIGHT = 5


def _seconds(time: Column) -> Column:
    return F.unix_timestamp(time.cast("timestamp"))


def first_hours(tree: DataFrame, posts: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per post with a known time: when it was made, its type and page, and its comments by age.

    Comments without a known time are left out.  A comment that is dated
    before its post belongs to the first hour.
    """
    made = posts.where(~is_default_time(F.col("created_time"))).select("post_id", _seconds(F.col("created_time")).alias("made"))
    comments = tree.where(~is_default_time(F.col("created_time"))).select("post_id", _seconds(F.col("created_time")).alias("at"))
    age = F.col("at") - F.col("made")
    counts = comments.join(made, "post_id").groupBy("post_id").agg(
        F.count_if(age <= HOUR).alias("n_first_hour"), F.count_if(age <= 48 * HOUR).alias("n_two_days"))
    about = meta.select(F.col("post_h_id").alias("post_id"), F.lower(F.trim("type")).alias("post_type"), F.col("page_h_id").alias("page"))
    return (made.join(counts, "post_id", "left").join(about, "post_id", "left")
            .fillna(0, ["n_first_hour", "n_two_days"]).fillna("unknown", ["post_type"]))


def _with_page_size(rows: DataFrame, pages: DataFrame, mean: float, own: Column) -> DataFrame:
    """Add ``page_size``: the mean discussion of the page's earlier posts, drawn towards the mean of all.

    ``own`` is 1 for posts that are among those earlier ones; they don't count for themselves.
    """
    total = F.coalesce("page_total", F.lit(0)) - own * F.col("n_two_days")
    n = F.coalesce("page_posts", F.lit(0)) - own * F.col("page").isNotNull().cast("int")
    total = F.when(F.col("page").isNotNull(), total).otherwise(0)
    return rows.join(pages, "page", "left").withColumn("page_size", (total + PAGE_WEIGHT * mean) / (n + PAGE_WEIGHT))


def discussion_size_prediction_of(tree: DataFrame, posts: DataFrame, meta: DataFrame, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """One row per post made from ``cut`` on whose first two days are over: predicted and real comments.

    A linear model learns from the posts whose two days were over at ``cut``.
    It knows a post's comments of the first hour, its type, and how large
    discussions on its page were before ``cut``.  A prediction is never below
    the comments already there; with nothing to learn from, it equals them.
    """
    rows = first_hours(tree, posts, meta)
    start = int(cut.replace(tzinfo=dt.timezone.utc).timestamp())
    latest = tree.where(~is_default_time(F.col("created_time"))).agg(F.max(_seconds(F.col("created_time")))).first()[0]
    known = rows.where(F.col("made") <= start - 48 * HOUR)
    new = rows.where((F.col("made") >= start) & (F.col("made") <= F.lit(latest) - 48 * HOUR))
    mean = known.agg(F.avg("n_two_days")).first()[0]
    if mean is None:
        predicted = new.withColumn("prediction", F.col("n_first_hour").cast("double"))
    else:
        pages = known.where("page is not null").groupBy("page").agg(
            F.sum("n_two_days").alias("page_total"), F.count(F.lit(1)).alias("page_posts"))
        stages = [
            StringIndexer(inputCol="post_type", outputCol="type_number", handleInvalid="keep"),
            OneHotEncoder(inputCol="type_number", outputCol="types"),
            VectorAssembler(inputCols=["n_first_hour", "page_size", "types"], outputCol="features"),
            LinearRegression(labelCol="n_two_days", regParam=0.01),
        ]
        model = Pipeline(stages=stages).fit(_with_page_size(known, pages, mean, F.lit(1)))
        predicted = model.transform(_with_page_size(new, pages, mean, F.lit(0)))
    return predicted.select("post_id", "n_first_hour", "n_two_days",
                            F.greatest("prediction", F.col("n_first_hour").cast("double")).alias("predicted_comments"))


def discussion_size_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments a post will have after two days, predicted after one hour, in the steadier community."""
    s = SeasonInputs(spark, data_dir)
    return discussion_size_prediction_of(s.tree, s.posts, s.meta)
