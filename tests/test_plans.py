"""Plan shape: no Cartesian products, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from arbor.plans import activity, clean_reports, quality, source_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    source_reports.busiest_comment_day, source_reports.engagement_by_post_type,
    source_reports.top_avg_comment_length, source_reports.top_replied_comments,
    clean_reports.top_threads_by_replies, activity.top_liked_comments_per_page,
    activity.comment_rank_within_post, quality.comments_missing_text,
])
def test_no_cartesian_or_row_python(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_suffix_filter(spark, data_root):
    df = quality.invalid_post_types(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "StringEndsWith(src_file,.parquet)" in plan
    assert "ReadSchema: struct<type:string,src_file:string>" in plan


def test_top_k_per_page_limits_before_the_shuffle(spark, data_root):
    df = activity.top_liked_comments_per_page(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)
