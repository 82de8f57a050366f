"""Predicted discussion sizes: who is scored, what is counted, and how well it does."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from arbor.plans import discussions
from arbor.plans.context import SeasonInputs

CUT = dt.datetime(2018, 2, 1)
UNKNOWN = dt.datetime(1970, 1, 16, 0, 51, 52)


def _frames(spark, posts, comments):
    tree = spark.createDataFrame([(p, str(i), t) for i, (p, t) in enumerate(comments)], "post_id string, comment_id string, created_time timestamp_ntz")
    made = spark.createDataFrame(posts, "post_id string, created_time timestamp_ntz")
    return tree, made, spark.createDataFrame([("new", None, None)], "post_h_id string, type string, page_h_id string")


def test_rows_and_counts(spark):
    hours = lambda n: CUT + dt.timedelta(hours=n)
    posts = [("old", hours(-48)), ("between", hours(-1)), ("new", CUT), ("silent", hours(52)), ("late", hours(53)), ("undated", UNKNOWN)]
    comments = [("old", hours(-47)), ("old", hours(-2)), ("old", hours(1)),
                ("new", hours(-1)), ("new", hours(1)), ("new", hours(48)), ("new", hours(49)), ("new", UNKNOWN), ("late", hours(100))]
    rows = discussions.discussion_size_prediction_of(*_frames(spark, posts, comments)).collect()
    assert {r.post_id: (r.n_first_hour, r.n_two_days) for r in rows} == {"new": (2, 3), "silent": (0, 0)}
    assert all(r.predicted_comments >= r.n_first_hour for r in rows)


def test_nothing_to_learn_from(spark):
    frames = _frames(spark, [("new", CUT)], [("new", CUT), ("new", CUT + dt.timedelta(days=3))])
    assert [tuple(r) for r in discussions.discussion_size_prediction_of(*frames).collect()] == [("new", 1, 1, 1.0)]
    assert discussions.discussion_size_prediction_of(*_frames(spark, [], [])).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_beats_the_mean(spark, data_root, size):
    s = SeasonInputs(spark, os.path.join(data_root, size))
    rows = discussions.discussion_size_prediction_of(s.tree, s.posts, s.meta).toPandas()
    known = discussions.first_hours(s.tree, s.posts, s.meta).where(f"made <= {int(CUT.replace(tzinfo=dt.timezone.utc).timestamp()) - 172800}").toPandas()
    error = lambda guess: ((guess - rows.n_two_days) ** 2).mean() ** 0.5
    print(size, len(rows), error(rows.predicted_comments) / error(known.n_two_days.mean()))
    assert error(rows.predicted_comments) <= 0.8 * error(known.n_two_days.mean())
