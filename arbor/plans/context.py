"""Inputs of the jobs for one data folder, built lazily and shared within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arbor.operators import flatten, tree
from arbor.plans import loads
from arbor.session import configure
from arbor.sources import raw


class Inputs:
    """The raw tables of ``data_dir`` and everything the loaders derive from them.

    Attributes are lazy DataFrames; nothing runs until a job acts on them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    # Raw landed rows.
    @cached_property
    def thread_lines(self) -> DataFrame:
        return raw.thread_lines(self.spark, self.data_dir)

    @cached_property
    def comment_texts(self) -> DataFrame:
        return raw.comment_texts(self.spark, self.data_dir)

    @cached_property
    def post_records(self) -> DataFrame:
        return raw.post_records(self.spark, self.data_dir)

    # Walked thread lines.
    @cached_property
    def walked(self) -> DataFrame:
        return flatten.walk_threads(self.thread_lines)

    @cached_property
    def nodes(self) -> DataFrame:
        return flatten.nodes_of(self.walked)

    @cached_property
    def thread_rejects(self) -> DataFrame:
        return flatten.rejects_of(self.walked)

    # Loaded tables.
    @cached_property
    def comment_info(self) -> DataFrame:
        return loads.comment_info_rows(self.walked)

    @cached_property
    def comment_text(self) -> DataFrame:
        return loads.comment_text_rows(self.comment_texts)

    @cached_property
    def post_meta(self) -> DataFrame:
        return loads.post_meta_rows(self.post_records)[0]

    @cached_property
    def post_meta_rejects(self) -> DataFrame:
        return loads.post_meta_rows(self.post_records)[1]

    # Clean one-row-per-key views.
    @cached_property
    def tree(self) -> DataFrame:
        return tree.comment_tree(self.nodes)

    @cached_property
    def posts(self) -> DataFrame:
        return tree.post_snapshots(self.nodes)

    @cached_property
    def meta(self) -> DataFrame:
        return tree.meta_per_post(self.post_meta)

    @cached_property
    def texts(self) -> DataFrame:
        return tree.text_per_comment(self.comment_text)


class SeasonInputs(Inputs):
    """The same for the steadier community, whose raw tables are season_lines, season_texts and season_posts."""

    @cached_property
    def thread_lines(self) -> DataFrame:
        return raw.read_raw(self.spark, self.data_dir, "season_lines")

    @cached_property
    def comment_texts(self) -> DataFrame:
        return raw.read_raw(self.spark, self.data_dir, "season_texts")

    @cached_property
    def post_records(self) -> DataFrame:
        return raw.read_raw(self.spark, self.data_dir, "season_posts")
