"""Crawled thread lines as node rows with lineage, and the lines the load skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbor.plans.context import Inputs

FLATTEN_COLUMNS = ["src_file", "line_no", "ord", "post_id", "comment_id", "parent_id", "depth",
                   "created_time", "like_count", "comment_count"]


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted post and comment node with file, line, pre-order position,
    parent and depth, before any deduplication."""
    return Inputs(spark, data_dir).nodes.select(*FLATTEN_COLUMNS)


def reject_thread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every skipped line and every skipped node (with its subtree) and why."""
    return Inputs(spark, data_dir).thread_rejects


# Reference SQL (DuckDB, appended to loaded_tables.sql).
FLATTEN_THREADS_SQL = """
SELECT src_file, line_no, ord, post_id, comment_id, parent_id, depth, created_time, like_count, comment_count
FROM flat_nodes
"""
REJECT_THREAD_LINES_SQL = "SELECT src_file, line_no, reason, node_h_id FROM thread_rejects"
