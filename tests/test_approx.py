"""Estimates stay within their bounds; samples are reproducible."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from arbor.plans import approx
from arbor.plans.context import Inputs


def test_distinct_estimates_within_five_percent(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "sf0.01"))
    timed = s.tree.where(F.col("created_time") != F.lit("1970-01-16 00:51:52").cast("timestamp_ntz"))
    exact = {r[0]: r[1] for r in timed.groupBy(F.to_date("created_time")).agg(
        F.count_distinct("post_id")).collect()}
    est = {r.comment_date: r.approx_posts for r in approx.approx_distinct_posts_per_day_of(s.tree).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    pages = approx.approx_distinct_comments_per_page_of(s.nodes, s.meta).collect()
    joined = s.nodes.where(F.col("comment_id").isNotNull()).join(
        s.meta.where(F.col("page_h_id").isNotNull()), F.col("post_id") == F.col("post_h_id"))
    truth = {r[0]: r[1] for r in joined.groupBy("page_h_id").agg(F.count_distinct("comment_id")).collect()}
    assert {r.page_h_id for r in pages} == truth.keys()
    assert all(abs(r.approx_comments - truth[r.page_h_id]) <= 0.05 * truth[r.page_h_id] for r in pages)


def test_sample_is_reproducible_and_proportional(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "sf0.1"))
    f = 0.1
    a = {tuple(r) for r in approx.sample_posts_by_type_of(s.meta, f, seed=3).collect()}
    b = {tuple(r) for r in approx.sample_posts_by_type_of(s.meta, f, seed=3).collect()}
    assert a == b
    sizes = {r[0]: r[1] for r in s.meta.groupBy("type").count().collect()}
    got = {}
    for _, t, _ in a:
        got[t] = got.get(t, 0) + 1
    for t, n in sizes.items():
        spread_ = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert n * f - spread_ <= got.get(t, 0) <= n * f + spread_
