"""The learned views run end to end and give sane outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arbor.plans import models
from arbor.plans.context import Inputs


def test_models(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "sf0.01"))
    feats = models.comment_features(s.tree, s.texts, s.meta).cache()
    scored = models.reply_prediction_of(feats)
    assert scored.count() > 0
    assert scored.where((F.col("reply_probability") < 0) | (F.col("reply_probability") > 1)).count() == 0
    metrics = {r.metric: r for r in models.like_count_regression_of(feats).collect()}
    assert {"rmse", "mae", "r2", "n_train", "n_test"} <= metrics.keys()
    assert metrics["n_train"].model > metrics["n_test"].model > 0
    profiles = models.page_profiles(s.tree, s.posts, s.meta)
    clusters = models.page_engagement_clusters_of(profiles)
    assert clusters.count() == profiles.count()
    forecast = models.comment_volume_forecast_of(s.tree, s.meta)
    per_page = forecast.groupBy("page_h_id").count().collect()
    assert per_page and all(r["count"] == 7 for r in per_page)
    assert forecast.where(F.col("forecast_comments") < 0).count() == 0
    feats.unpersist()


def test_labels_ignore_replies_after_the_cut(spark):
    rows = [("a", 100, 200), ("b", 100, 400), ("c", 100, None), ("d", 500, 600)]
    frame = spark.createDataFrame(rows, "comment_id string, made long, reply long").select(
        "comment_id", F.timestamp_seconds("made").alias("created_time"), F.timestamp_seconds("reply").alias("first_reply"))
    assert {r.comment_id: r.has_reply for r in models.known_by(frame, 300).collect()} == {"a": 1.0, "b": 0.0, "c": 0.0}


def test_topics(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "sf0.001"))
    topics = models.message_topics_of(s.texts, k=4)
    rows = topics.collect()
    assert rows and all(0 <= r.topic < 4 for r in rows)


def test_topics_count_words_of_a_single_comment(spark):
    rows = [("a", "shared apple"), ("b", "shared pear"), ("c", "unique words only"), ("d", "another lonely text")]
    topics = models.message_topics_of(spark.createDataFrame(rows, "h_id string, message string"), k=2).collect()
    assert {r.h_id for r in topics} == set("abcd") and all(r.topic_weight > 0 for r in topics)
    assert all(set(message.split()) & set(r.top_terms.split()) for r in topics for h_id, message in rows if h_id == r.h_id)


def counted_reads(frame, column):
    """``frame`` and a counter of how often its rows are computed."""
    reads = frame.sparkSession.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    passed = F.udf(read, frame.schema[column].dataType).asNondeterministic()
    return frame.withColumn(column, passed(column)), reads


def test_topics_are_inferred_once(spark):
    rows = [(str(i), f"word{i % 3} word{i % 5}") for i in range(20)]
    texts, reads = counted_reads(spark.createDataFrame(rows, "h_id string, message string"), "message")
    topics = models.message_topics_of(texts, k=2)
    before = reads.value
    assert len(topics.collect()) == 20
    assert reads.value == before


@pytest.mark.parametrize("model", [models.like_count_regression_of, models.reply_prediction_of])
def test_comment_models_compute_the_features_once(spark, model):
    rows = [("p", str(i), i * 60, i % 7, float(i % 3), float(i % 24), float(i % 7), i % 5 + 0.5, i % 4 + 0.5, "photo", i % 2 + 0.0) for i in range(200)]
    frame = spark.createDataFrame(rows, "post_id string, comment_id string, made long, like_count int, depth double, hour double, day_of_week double, "
                                        "log_chars double, log_likes double, post_type string, has_reply double")
    frame = frame.withColumn("created_time", F.timestamp_seconds("made")).withColumn("first_reply", F.timestamp_seconds(F.col("made") + 60)).drop("made")
    features, reads = counted_reads(frame, "depth")
    assert model(features).count() > 0
    assert reads.value == 200


def test_clusters_compute_the_profiles_once(spark):
    rows = [(str(i), i, i * 3, i * 7, float(i % 3), 0.5, 0.5) for i in range(20)]
    names = "page_h_id string, n_posts long, n_comments long, likes long, avg_depth double, share_h00 double, share_h06 double"
    profiles, reads = counted_reads(spark.createDataFrame(rows, names), "avg_depth")
    assert models.page_engagement_clusters_of(profiles).count() == 20
    assert reads.value == 20
