"""End to end on the hand-made golden inputs: loads and the eight engagement reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from arbor.plans import clean_reports, loads, source_reports, threads
from arbor.schemas import DEFAULT_TIME


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_comment_info_load(spark, golden_dir, scratch):
    before = spark.table("comment_info").count() if spark.catalog.tableExists("comment_info") else 0
    rows = loads.load_comment_info(spark, golden_dir, location=f"{scratch}/ci")
    got = tuples(rows)
    assert len(got) == 13
    assert ("P1", "c1", dt.datetime(2018, 1, 10, 9), 5, 1) in got
    assert ("P1", "c1", dt.datetime(2018, 1, 10, 9), 7, 1) in got
    assert ("P1", "c6", DEFAULT_TIME, 0, 0) in got
    assert ("pg3", None, DEFAULT_TIME, 0, 0) in got
    assert not any(r[1] == "c4" for r in got)
    assert spark.table("comment_info").count() - before == 13
    loads.load_comment_info(spark, golden_dir, location=f"{scratch}/ci")
    assert spark.table("comment_info").count() - before == 26


def test_rejected_lines(spark, golden_dir):
    got = tuples(threads.reject_thread_lines(spark, golden_dir))
    assert got == [("comment_info/a.json", 6, "malformed_line", None),
                   ("comment_info/a.json", 7, "malformed_line", None)]


def test_source_reports(spark, golden_dir):
    assert tuples(source_reports.busiest_comment_day(spark, golden_dir)) == [(dt.date(2018, 1, 10), 2)]
    assert [tuple(r) for r in source_reports.engagement_by_post_type(spark, golden_dir).collect()] == [
        ("p", 3, 3), ("v", 5, 113)]
    assert [tuple(r) for r in source_reports.top_avg_comment_length(spark, golden_dir).collect()] == [
        ("P1", "N1", Decimal("5.8571")), ("P2", "N1", Decimal("5.0000"))]
    assert [tuple(r) for r in source_reports.top_replied_comments(spark, golden_dir).collect()] == [
        ("N1", "P1", "c1", 8, "hello"), ("N1", "P1", "c2", 1, 'a, "b"'), ("N1", "P2", "C1", 1, "upper")]


def test_clean_reports(spark, golden_dir):
    assert tuples(clean_reports.busiest_top_level_day(spark, golden_dir)) == [(dt.date(2018, 1, 10), 5)]
    assert [tuple(r) for r in clean_reports.comment_engagement_by_type(spark, golden_dir).collect()] == [
        ("p", 3, 3), ("v", 5, 8)]
    assert tuples(clean_reports.top_pages_by_comment_length(spark, golden_dir)) == [
        ("pg1", "N1", Decimal("5.5000"))]
    assert [tuple(r) for r in clean_reports.top_threads_by_replies(spark, golden_dir).collect()] == [
        ("N1", "P2", "C1", 2, "upper"), ("N1", "P1", "c1", 1, "hello")]


def test_comment_tree_keeps_best_snapshot(spark, golden_dir):
    tree = {(r.post_id, r.comment_id): r for r in clean_reports.comment_tree(spark, golden_dir).collect()}
    assert len(tree) == 10
    assert tree[("P1", "c1")].like_count == 7
    assert tree[("P1", "c3")].depth == 3 and tree[("P1", "c3")].parent_id == "c2"
    assert tree[("P2", "c8")].parent_id == "C1"


def test_text_and_meta_loads(spark, golden_dir, scratch):
    text = tuples(loads.load_comment_text(spark, golden_dir, location=f"{scratch}/ct"))
    assert len(text) == 11 and ("c6", None) in text and ("c3", "two\nlines") in text
    meta = loads.load_post_meta(spark, golden_dir, location=f"{scratch}/pm")
    assert meta.count() == 3
