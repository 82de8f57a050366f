"""Properties: every node walked once in pre-order, reductions independent of
partitioning, and how duplicated loads scale the duplicate-counting reports."""

from __future__ import annotations

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arbor.operators.flatten import walk_line
from arbor.plans import source_reports
from arbor.plans.context import Inputs


@st.composite
def trees(draw, depth=0):
    n_children = draw(st.integers(0, 3 if depth < 6 else 0))
    node = {"h_id": draw(st.text("abcXYZ019", min_size=1, max_size=4)),
            "like_count": draw(st.integers(-5, 50))}
    if draw(st.booleans()):
        node["created_time"] = draw(st.sampled_from(
            ["2018-01-10T08:00:00+0000", "2018-01-10T08:00:00.5Z", "2018-02-01 00:00:00-0500"]))
    if n_children:
        node["comments"] = {"data": [draw(trees(depth + 1)) for _ in range(n_children)]}
    return node


def preorder(node, depth=0, post=None, parent=None):
    post = node["h_id"] if depth == 0 else post
    yield node["h_id"], depth, post, parent
    for child in node.get("comments", {}).get("data", []):
        yield from preorder(child, depth + 1, post, node["h_id"] if depth > 0 else None)


@settings(max_examples=60, deadline=None)
@given(st.lists(trees(), min_size=0, max_size=3))
def test_walk_emits_every_node_once_in_pre_order(posts):
    line = json.dumps({"h_id": "page", "posts": {"data": posts}})
    got = [(r[2], r[7], r[4], r[6]) for r in walk_line(line)]
    expected = [row for post in posts for row in preorder(post)]
    assert got == expected
    assert [r[3] for r in walk_line(line)] == list(range(len(expected)))


def test_comment_info_does_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("1", "7", "32"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, Inputs(spark, data_dir).comment_info.collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_loading_twice_scales_reports(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "sf0.001"))
    info, text, meta = s.comment_info, s.comment_text, s.post_meta
    info2, text2, meta2 = info.unionAll(info), text.unionAll(text), meta.unionAll(meta)

    q1 = source_reports.busiest_comment_day_of(info, text).first()
    q1b = source_reports.busiest_comment_day_of(info2, text2).first()
    assert q1b.top_level_comments_count == 4 * q1.top_level_comments_count

    q2 = {r.post_type: r for r in source_reports.engagement_by_post_type_of(info, meta).collect()}
    q2b = {r.post_type: r for r in source_reports.engagement_by_post_type_of(info2, meta2).collect()}
    assert {k: (4 * v.comment_count, 4 * v.comment_up_likes) for k, v in q2.items()} == {
        k: (v.comment_count, v.comment_up_likes) for k, v in q2b.items()}

    q3 = source_reports.top_avg_comment_length_of(text, info, meta).collect()
    q3b = source_reports.top_avg_comment_length_of(text2, info2, meta2).collect()
    assert q3 == q3b

    q4 = source_reports.top_replied_comments_of(info, meta, text).collect()
    q4b = source_reports.top_replied_comments_of(info2, meta2, text2).collect()
    assert [r.num_replies * 16 for r in q4] == [r.num_replies for r in q4b]


def test_top_replied_product_equals_the_self_join(spark, data_root):
    s = Inputs(spark, os.path.join(data_root, "odd"))
    ci, pm, ct = s.comment_info.alias("ci"), s.post_meta.alias("pm"), s.comment_text.alias("ct")
    cr = s.comment_info.alias("cr")
    joined = (ci.where(F.col("ci.comment_count") > 0)
              .join(pm, F.col("ci.post_id") == F.col("pm.post_h_id"))
              .join(ct, F.col("ci.comment_id") == F.col("ct.h_id"))
              .join(cr, F.col("ct.h_id") == F.col("cr.comment_id")))
    brute = (joined.groupBy(F.col("pm.name_h_id").alias("page_name"), F.col("ci.post_id").alias("post_id"),
                            F.col("ci.comment_id").alias("comment_id"), F.col("ct.message").alias("m"))
             .agg(F.count("cr.comment_id").alias("n")))
    full = source_reports.top_replied_comments_of(s.comment_info, s.post_meta, s.comment_text, k=100_000)
    assert sorted(map(tuple, brute.collect()), key=repr) == sorted(
        ((r.page_name, r.post_id, r.comment_id, r.top_comment_text, r.num_replies) for r in full.collect()), key=repr)
