"""The history of likes and reply counts of every post and comment, as validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.reduce import keep_last
from arbor.plans.context import Inputs
from arbor.streaming.versions import Versions

PERIODS = "post_id string, comment_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, like_count int, comment_count int"
NODE = ["post_id", "comment_id"]


def states_of(nodes: DataFrame) -> DataFrame:
    """The counts of every node after each landing: those of its last row that landed then.

    A null comment_id is the post itself.
    """
    last = keep_last(nodes, [*NODE, "landed_at"], ["src_file", "line_no", "ord"], ["like_count", "comment_count"])
    return last.withColumnRenamed("landed_at", "valid_from")


def periods_of(states: DataFrame) -> DataFrame:
    """Periods without gaps or overlaps; neighbouring states with equal counts are one."""
    node = Window.partitionBy(*NODE).orderBy("valid_from")
    counts = F.struct("like_count", "comment_count")
    changes = states.withColumn("before", F.lag(counts).over(node)).where(F.col("before").isNull() | (F.col("before") != counts))
    return changes.select(*NODE, "valid_from", F.lead("valid_from").over(node).alias("valid_to"), "like_count", "comment_count")


def extend_history(spark: SparkSession, location: str, nodes: DataFrame) -> None:
    """Add the nodes of one or more whole landings, later than all before, to the history at ``location``.

    The starts of the stored periods stand for all earlier states, so the
    result is that of one run over everything.  A run that is repeated after a
    stop changes nothing.
    """
    store = Versions(spark, location, PERIODS)
    known = store.read().select(*NODE, "valid_from", "like_count", "comment_count")
    store.write(periods_of(known.unionByName(states_of(nodes)).distinct()))


def engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All periods of all posts and comments."""
    return periods_of(states_of(Inputs(spark, data_dir).nodes))


# Reference SQL (DuckDB, appended to loaded_tables.sql).
ENGAGEMENT_HISTORY_SQL = """
, node_states AS (
  SELECT post_id, comment_id, landed_at, like_count, comment_count FROM flat_nodes
  QUALIFY row_number() OVER (PARTITION BY post_id, comment_id, landed_at ORDER BY src_file DESC, line_no DESC, ord DESC) = 1
), changes AS (
  SELECT * FROM node_states
  WINDOW node AS (PARTITION BY post_id, comment_id ORDER BY landed_at)
  QUALIFY lag(like_count) OVER node IS DISTINCT FROM like_count OR lag(comment_count) OVER node IS DISTINCT FROM comment_count
)
SELECT post_id, comment_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY post_id, comment_id ORDER BY landed_at) AS valid_to, like_count, comment_count
FROM changes
"""
