"""Daily editions of the post-type engagement report, to show how late data revised its figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.reduce import nulls_last
from arbor.plans.clean_reports import DEFAULT_CUTOFF
from arbor.plans.context import Inputs
from arbor.plans.loads import post_meta_rows
from arbor.schemas import META_SUFFIX, THREAD_SUFFIX
from arbor.session import work_dir
from arbor.streaming.versions import finished, next_folder


def _count_changes(nodes: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """(post_id, day, n, likes): by how much each landing day changes a post's comments after the cutoff."""
    cut = F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")
    snapshot = F.struct((-F.col("like_count").cast("long")).alias("a"), (-F.col("comment_count").cast("long")).alias("b"),
                        "src_file", "line_no", "ord", "created_time", "like_count")
    best = (nodes.where(F.col("comment_id").isNotNull()).groupBy("post_id", "comment_id", F.to_date("landed_at").alias("day"))
            .agg(F.min(snapshot).alias("best")))
    comment = Window.partitionBy("post_id", "comment_id").orderBy("day")
    best = best.withColumn("best", F.min("best").over(comment))
    counted = F.coalesce(F.col("best.created_time") > cut, F.lit(False))
    states = best.select("post_id", "comment_id", "day", counted.cast("long").alias("n"),
                         F.when(counted, F.col("best.like_count").cast("long")).otherwise(0).alias("likes"))
    changes = states.select("post_id", "day", *[(F.col(c) - F.lag(c, 1, 0).over(comment)).alias(c) for c in ("n", "likes")])
    return changes.groupBy("post_id", "day").agg(F.sum("n").alias("n"), F.sum("likes").alias("likes"))


def _types(post_records: DataFrame) -> DataFrame:
    """(post_id, day, meta): the metadata row that landed on a day and comes first in the order that settles repeats."""
    rows = post_meta_rows(post_records, keep=("landed_at",))[0].where("post_h_id is not null")
    order = [c for name in ("created_time", "type", "page_h_id", "name_h_id") for c in nulls_last(name)]
    row = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    return rows.groupBy(F.col("post_h_id").alias("post_id"), F.to_date("landed_at").alias("day")).agg(F.min(row).alias("meta"))


def editions_of(nodes: DataFrame, post_records: DataFrame, days: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """One row per edition date in ``days`` and post type, as if the report had been run at the end of every day.

    Nothing is computed twice: each day moves the figures by what its rows
    change, in the counts of a post or in its type.
    """
    events = (_count_changes(nodes, cutoff).withColumn("meta", F.lit(None))
              .unionByName(_types(post_records).withColumns({"n": F.lit(0), "likes": F.lit(0)}))
              .groupBy("post_id", "day").agg(F.sum("n").alias("n"), F.sum("likes").alias("likes"), F.min("meta").alias("meta")))
    post = Window.partitionBy("post_id").orderBy("day")
    totals = events.select("post_id", "day", F.min("meta").over(post).alias("meta"),
                           F.sum("n").over(post).alias("n"), F.sum("likes").over(post).alias("likes"))
    now = F.struct("meta", "n", "likes")
    totals = totals.select("day", now.alias("now"), F.lag(now).over(post).alias("before"))
    moves = totals.select("day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of")))).alias("move"))
    moves = (moves.where("move.of.meta is not null").groupBy("day", F.col("move.of.meta.o3").alias("post_type"))
             .agg(F.sum(F.expr("move.sign * move.of.n")).alias("n"), F.sum(F.expr("move.sign * move.of.likes")).alias("likes")))
    by_type = Window.partitionBy("post_type").orderBy("day")
    figures = moves.select("day", "post_type", F.sum("n").over(by_type).alias("comment_count"),
                           F.sum("likes").over(by_type).alias("comment_up_likes"), F.lead("day").over(by_type).alias("next"))
    # Figures stand until the type's next change; of the dates between, those with landed files have an edition.
    last = F.coalesce(F.date_sub("next", 1), F.lit(days.agg(F.max("day")).first()[0]).cast("date"))
    dates = figures.where("comment_count > 0").withColumn("day", F.explode(F.sequence("day", last)))
    return dates.join(days, "day").select(F.col("day").alias("edition_date"), "post_type", "comment_count", "comment_up_likes")


def publish_editions(spark: SparkSession, location: str, editions: DataFrame) -> DataFrame:
    """Store the editions later than all stored ones and return every stored edition; those before stay as they are."""
    def read() -> DataFrame:
        runs = finished(spark, location)
        return spark.read.schema(editions.schema).parquet(*[f"{location}/{run}" for run in runs]) if runs else editions.limit(0)

    newest = read().agg(F.max("edition_date")).first()[0]
    (editions if newest is None else editions.where(F.col("edition_date") > F.lit(newest))).write.parquet(next_folder(spark, location))
    return read()


def report_editions(spark: SparkSession, data_dir: str, location: str | None = None, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """The engagement report by post type as it stood after every day on which files landed."""
    s = Inputs(spark, data_dir)
    landed = (s.thread_lines.where(F.col("src_file").endswith(THREAD_SUFFIX)).select("landed_at")
              .unionByName(s.post_records.where(F.col("src_file").endswith(META_SUFFIX)).select("landed_at")))
    days = landed.where("landed_at is not null").select(F.to_date("landed_at").alias("day")).distinct()
    nodes, records = s.nodes.where("landed_at is not null"), s.post_records.where("landed_at is not null")
    return publish_editions(spark, location or work_dir(spark, "report-editions"), editions_of(nodes, records, days, cutoff))


# Reference SQL (DuckDB, appended to loaded_tables.sql).
REPORT_EDITIONS_SQL = """
, edition_days AS (
  SELECT CAST(landed_at AS DATE) AS day FROM thread_lines WHERE suffix(src_file, '.json') AND landed_at IS NOT NULL
  UNION SELECT CAST(landed_at AS DATE) FROM meta_rows WHERE landed_at IS NOT NULL
), edition_comments AS (
  SELECT day, post_id, created_time, like_count FROM edition_days JOIN flat_nodes ON CAST(landed_at AS DATE) <= day
  WHERE comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, post_id, comment_id
                             ORDER BY like_count DESC, comment_count DESC, src_file, line_no, ord) = 1
), edition_types AS (
  SELECT day, post_h_id, type FROM edition_days JOIN meta_rows ON CAST(landed_at AS DATE) <= day
  WHERE post_h_id IS NOT NULL AND (type IS NULL OR length(type) <= 5)
  QUALIFY row_number() OVER (PARTITION BY day, post_h_id ORDER BY created_time ASC NULLS LAST, type ASC NULLS LAST,
                                                                  page_h_id ASC NULLS LAST, name_h_id ASC NULLS LAST) = 1
)
SELECT c.day AS edition_date, t.type AS post_type, count(*) AS comment_count, CAST(sum(like_count) AS BIGINT) AS comment_up_likes
FROM edition_comments c JOIN edition_types t ON c.day = t.day AND c.post_id = t.post_h_id
WHERE created_time > TIMESTAMP '2018-01-10 00:00:00' GROUP BY 1, 2
"""
