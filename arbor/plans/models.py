"""Learned views of the community, trained and scored with Spark ML.

All features come from the loaded tables with DataFrame operators; model
fitting is distributed by Spark ML.  The few numbers a model needs from the
driver (a time cut, metrics) are single aggregates, never row sets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions.columns import char_length, is_default_time
from arbor.functions.text import words
from arbor.operators.partitioning import materialise
from arbor.plans.context import Inputs

NUMERIC_FEATURES = ["depth", "hour", "day_of_week", "log_chars", "log_likes"]


def comment_features(tree: DataFrame, texts: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per timed comment: depth, timing, message length, post type, likes, reply label.

    ``first_reply`` is when the earliest timed reply was made.
    """
    reply_time = F.when(~is_default_time(F.col("created_time")), F.col("created_time"))
    replies = tree.where("parent_id is not null").groupBy(F.col("post_id").alias("r_post"), F.col("parent_id").alias("r_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.min(reply_time).alias("first_reply"))
    rows = (tree.where(~is_default_time(F.col("created_time")))
            .join(texts, F.col("comment_id") == F.col("h_id"), "left")
            .join(meta.select("post_h_id", "type"), F.col("post_id") == F.col("post_h_id"), "left")
            .join(replies, (F.col("post_id") == F.col("r_post")) & (F.col("comment_id") == F.col("r_id")),
                  "left"))
    return rows.select(
        "post_id", "comment_id", "created_time", "like_count",
        F.col("depth").cast("double").alias("depth"),
        F.hour("created_time").cast("double").alias("hour"),
        F.weekday("created_time").cast("double").alias("day_of_week"),
        F.log1p(F.coalesce(char_length(F.col("message")), F.lit(0))).alias("log_chars"),
        F.log1p(F.greatest(F.col("like_count"), F.lit(0))).alias("log_likes"),
        F.coalesce(F.lower(F.trim("type")), F.lit("unknown")).alias("post_type"),
        (F.coalesce("replies", F.lit(0)) > 0).cast("double").alias("has_reply"), "first_reply",
    )


def _type_stages(features: list[str]):
    index = StringIndexer(inputCol="post_type", outputCol="type_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=features + ["type_vec"], outputCol="features")
    return [index, onehot, assemble]


def known_by(features: DataFrame, cut: int) -> DataFrame:
    """Comments made up to ``cut``, in epoch seconds, labelled with the replies they had by then."""
    def made(time: str):
        return F.unix_timestamp(F.col(time).cast("timestamp")) <= cut

    return features.where(made("created_time")).withColumn(
        "has_reply", F.coalesce(made("first_reply"), F.lit(False)).cast("double"))


def reply_prediction_of(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Train on what was known of the earliest comments, score the newer ones with a reply probability.

    The features are stored first, as the time cut, the fit and the scores read them.
    """
    features = materialise(features)
    secs = F.unix_timestamp(F.col("created_time").cast("timestamp"))
    cut = features.select(F.percentile_approx(secs, train_share, 10000).alias("cut")).first()["cut"]
    train = known_by(features, cut)
    test = features.where(secs > cut)
    stages = _type_stages(["depth", "hour", "day_of_week", "log_chars", "log_likes"])
    model = Pipeline(stages=stages + [LogisticRegression(labelCol="has_reply", maxIter=50)]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "post_id", "comment_id", "created_time",
        vector_to_array("probability")[1].alias("reply_probability"),
        F.col("prediction").cast("boolean").alias("predicted_reply"),
        F.col("has_reply").cast("boolean").alias("has_reply"))


def like_count_regression_of(features: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Fit like counts on held-in comments; report held-out error against a mean baseline.

    The features are stored first, as the fit and every metric read them.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "post_id", "comment_id"), F.lit(1000)) / 1000.0
    labelled = materialise(features.withColumn("label", F.col("like_count").cast("double")))
    train, test = labelled.where(u >= test_share), labelled.where(u < test_share)
    stages = _type_stages(["depth", "hour", "day_of_week", "log_chars"])
    model = Pipeline(stages=stages + [GBTRegressor(maxIter=20, maxDepth=5, seed=seed)]).fit(train)
    predicted = model.transform(test)
    mean_label = train.agg(F.avg("label")).first()[0] or 0.0
    baseline = test.withColumn("prediction", F.lit(mean_label))
    rows = []
    for metric in ["rmse", "mae", "r2"]:
        ev = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        rows.append((metric, float(ev.evaluate(predicted)), float(ev.evaluate(baseline))))
    n_train, n_test = train.count(), test.count()
    rows += [("n_train", float(n_train), float(n_train)), ("n_test", float(n_test), float(n_test))]
    spark = features.sparkSession
    return spark.createDataFrame(rows, "metric STRING, model DOUBLE, mean_baseline DOUBLE")


def page_profiles(tree: DataFrame, posts: DataFrame, meta: DataFrame) -> DataFrame:
    """Per page: posts, comments, likes, mean depth and the share of comments per 6-hour block."""
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    timed = tree.where(~is_default_time(F.col("created_time")))
    block = (F.hour("created_time") / 6).cast("int")
    per_post = timed.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("like_count").alias("likes"), F.sum("depth").alias("depths"),
        *[F.count(F.when(block == b, 1)).alias(f"b{b}") for b in range(4)])
    post_likes = posts.select(F.col("post_id").alias("p_id"), F.col("like_count").alias("p_likes"))
    joined = (pages.join(per_post, pages.post_h_id == per_post.post_id, "left")
              .join(post_likes, F.col("post_h_id") == F.col("p_id"), "left"))
    agg = joined.groupBy("page_h_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_comments"),
        (F.coalesce(F.sum("likes"), F.lit(0)) + F.coalesce(F.sum("p_likes"), F.lit(0))).alias("likes"),
        F.coalesce(F.sum("depths"), F.lit(0)).alias("depths"),
        *[F.coalesce(F.sum(f"b{b}"), F.lit(0)).alias(f"b{b}") for b in range(4)])
    n = F.greatest(F.col("n_comments"), F.lit(1))
    return agg.select(
        "page_h_id", F.col("n_posts").cast("long"), F.col("n_comments").cast("long"),
        F.col("likes").cast("long"), (F.col("depths") / n).alias("avg_depth"),
        *[(F.col(f"b{b}") / n).alias(f"share_h{b * 6:02d}") for b in range(4)])


def page_engagement_clusters_of(profiles: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """k-means clusters of pages on scaled log volumes, depth and activity shares.

    The profiles are stored first, as scaling, clustering and the result read
    them, and dealt out by page, so that small parts are merged.
    """
    profiles = materialise(profiles).repartition("page_h_id")
    shares = [c for c in profiles.columns if c.startswith("share_h")]
    feats = profiles.select(
        "*", F.log1p("n_posts").alias("l_posts"), F.log1p("n_comments").alias("l_comments"),
        F.log1p(F.greatest("likes", F.lit(0))).alias("l_likes"))
    cols = ["l_posts", "l_comments", "l_likes", "avg_depth"] + shares
    assemble = VectorAssembler(inputCols=cols, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    n_pages = profiles.count()
    kmeans = KMeans(k=max(1, min(k, n_pages)), seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(feats)
    return model.transform(feats).select(
        "page_h_id", F.col("cluster").cast("int"), "n_posts", "n_comments", "likes", "avg_depth", *shares)


def message_topics_of(texts: DataFrame, k: int = 8, features: int = 1 << 18, seed: int = 3) -> DataFrame:
    """LDA topics over all comment words; each comment gets its most likely topic and the topic's top terms.

    Words are hashed into ``features``, so rare ones count too.  The top terms
    of a topic are the most frequent words of its comments.  A comment without
    words has weight 0.  Every comment's topic is inferred once and stored,
    as the top terms and the result read it.
    """
    docs = texts.where(F.col("message").isNotNull()).select("h_id", words(F.col("message")).alias("words"))
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=features)
    lda = LDA(k=k, maxIter=20, seed=seed, featuresCol="counts", optimizer="online")
    model = Pipeline(stages=[counts, lda]).fit(docs)
    dist = vector_to_array(F.col("topicDistribution"))
    scored = materialise(model.transform(docs).select("h_id", "words", dist.alias("d")).select(
        "h_id", "words", F.array_max("d").alias("topic_weight"),
        (F.array_position("d", F.array_max("d")) - 1).cast("int").alias("topic")))
    used = scored.select(F.col("topic").alias("t"), F.explode("words").alias("word")).groupBy("t", "word").count()
    place = F.row_number().over(Window.partitionBy("t").orderBy(F.desc("count"), "word"))
    top = used.withColumn("place", place).where("place <= 8").groupBy("t").agg(
        F.array_sort(F.collect_list(F.struct("place", "word"))).alias("top"))
    terms = top.select("t", F.array_join("top.word", " ").alias("top_terms"))
    return scored.join(terms, scored.topic == terms.t, "left").select("h_id", "topic", "topic_weight", "top_terms")


def comment_volume_forecast_of(tree: DataFrame, meta: DataFrame, horizon: int = 7,
                               window_days: int = 28) -> DataFrame:
    """Seven-day forecast of daily comments per page: recent level times day-of-week factor.

    Each page's daily series runs from its first comment day to the last day
    of the data, with missing days as zeros.  The level is the mean of the
    last ``window_days`` days; the factor of a weekday is that weekday's mean
    over the page's history divided by the overall mean.
    """
    pages = meta.where(F.col("page_h_id").isNotNull()).select("post_h_id", "page_h_id")
    timed = tree.where(~is_default_time(F.col("created_time")))
    per_post_day = timed.groupBy("post_id", F.to_date("created_time").alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    daily = (per_post_day.join(pages, per_post_day.post_id == pages.post_h_id)
             .groupBy("page_h_id", "d").agg(F.sum("n").alias("n")))
    last_day = daily.agg(F.max("d")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "page_h_id STRING, forecast_date DATE, forecast_comments DOUBLE")
    end = F.lit(last_day).cast("date")
    spans = daily.groupBy("page_h_id").agg(F.min("d").alias("first"))
    calendar = spans.select("page_h_id", F.explode(F.sequence("first", end)).alias("d"))
    series = calendar.join(daily, ["page_h_id", "d"], "left").select(
        "page_h_id", "d", F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    recent = series.where(F.col("d") > F.date_sub(end, window_days)).groupBy("page_h_id").agg(
        F.avg("n").alias("level"))
    overall = series.groupBy("page_h_id").agg(F.avg("n").alias("mean"))
    by_dow = series.groupBy("page_h_id", F.weekday("d").alias("dow")).agg(F.avg("n").alias("dow_mean"))
    factors = by_dow.join(overall, "page_h_id").select(
        "page_h_id", "dow", F.when(F.col("mean") > 0, F.col("dow_mean") / F.col("mean"))
        .otherwise(F.lit(1.0)).alias("factor"))
    days = recent.select("page_h_id", "level", F.explode(F.sequence(F.date_add(end, 1),
                                                                  F.date_add(end, horizon))).alias("forecast_date"))
    out = days.join(factors, (days.page_h_id == factors.page_h_id)
                    & (F.weekday("forecast_date") == factors.dow), "left")
    return out.select(days.page_h_id, "forecast_date",
                      (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_comments"))


def reply_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply probability of the newest comments from a model trained on older ones."""
    s = Inputs(spark, data_dir)
    return reply_prediction_of(comment_features(s.tree, s.texts, s.meta))


def like_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a like-count model against predicting the mean."""
    s = Inputs(spark, data_dir)
    return like_count_regression_of(comment_features(s.tree, s.texts, s.meta))


def page_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages grouped by their engagement profile."""
    s = Inputs(spark, data_dir)
    return page_engagement_clusters_of(page_profiles(s.tree, s.posts, s.meta))


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main LDA topic of every comment message."""
    return message_topics_of(Inputs(spark, data_dir).texts)


def comment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily comment forecast per page for the week after the data ends."""
    s = Inputs(spark, data_dir)
    return comment_volume_forecast_of(s.tree, s.meta)
