"""Nested documents against a recursive build, campaigns against all pairs, and history run by run."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from arbor.operators.components import components
from arbor.operators.flatten import _loads_deep
from arbor.plans.context import Inputs
from arbor.plans.conversations import export_conversations_of
from arbor.plans.history import engagement_history, extend_history
from arbor.streaming.versions import Versions

TREE = "post_id string, comment_id string, parent_id string, depth int, created_time timestamp_ntz, like_count int, comment_count int"
NOON = dt.datetime(2018, 1, 10, 12)


def test_documents_equal_a_recursive_build(spark, small_dir):
    s = Inputs(spark, small_dir)
    rows, texts = s.tree.collect(), {r.h_id: r.message for r in s.texts.collect()}
    replies = {}
    for r in sorted(rows, key=lambda r: (r.created_time, r.comment_id)):
        replies.setdefault((r.post_id, r.parent_id), []).append(r)

    def build(r):
        time = None if r.created_time == dt.datetime(1970, 1, 16, 0, 51, 52) else r.created_time.isoformat()
        return {"h_id": r.comment_id, "created_time": time, "like_count": r.like_count, "message": texts.get(r.comment_id),
                "comments": [build(x) for x in replies.get((r.post_id, r.comment_id), [])]}

    def size(node):
        return sum(1 + size(x) for x in node["comments"])

    expected = {}
    for r in rows:
        if r.parent_id is None:
            node = build(r)
            expected[r.post_id, r.comment_id] = (size(node), json.dumps(node, ensure_ascii=False, separators=(",", ":")))
    found = {(r.post_id, r.comment_id): (r.n_replies, r.conversation) for r in export_conversations_of(s.tree, s.texts).collect()}
    assert found == expected


def test_deep_chain_odd_text_and_lost_comments(spark):
    message = 'a "quote" \\ \n\t\x01 é 🦒'  # made up for this test
    rows = [("p", f"c{i}", f"c{i - 1}" if i else None, i + 1, NOON, i, 0) for i in range(3000)]
    rows += [("p", "lost", "gone", 2, NOON, 0, 0), ("p", "x", "y", 2, NOON, 0, 0), ("p", "y", "x", 2, NOON, 0, 0), ("q", "c1", None, 1, NOON, 5, 0)]
    texts = spark.createDataFrame([("c2999", message)], "h_id string, message string")
    found = {(r.post_id, r.comment_id): r for r in export_conversations_of(spark.createDataFrame(rows, TREE), texts).collect()}
    assert set(found) == {("p", "c0"), ("q", "c1")} and found["p", "c0"].n_replies == 2999
    node = _loads_deep(found["p", "c0"].conversation)
    for i in range(2999):
        assert node["h_id"] == f"c{i}"
        node = node["comments"][0]
    assert node["message"] == message and node["comments"] == []
    assert '"message":"a \\"quote\\" \\\\ \\n\\t\\u0001 é 🦒"' in found["p", "c0"].conversation


def _groups(texts):
    """Groups from a comparison of all pairs."""
    sets = {}
    for key, message in texts.items():
        words = (message or "").lower().replace(",", " ").split()
        if len(words) >= 3:
            sets[key] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sets:
            if group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted([group[a], group[b]])
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = Counter(group.values())
    return {(k, g, sizes[g]) for k, g in group.items() if sizes[g] > 1}


def test_a_long_chain_is_one_component(spark):
    links = [(f"{i:04d}", f"{i + 1:04d}") for i in range(300)] + [("b", "a"), ("a", "b"), ("z", "z")]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {f"{i:04d}": "0000" for i in range(301)} | {"a": "a", "b": "a"}


def test_history_is_the_same_landing_by_landing(spark, small_dir, scratch):
    nodes = Inputs(spark, small_dir).nodes.checkpoint()
    months = [F.col("landed_at") < "2018-01-01", F.col("landed_at").between("2018-01-01", "2018-01-31"), F.col("landed_at") > "2018-01-31"]
    for month in months:
        extend_history(spark, f"{scratch}/history", nodes.where(month))
        extend_history(spark, f"{scratch}/history", nodes.where(month))
    schema = engagement_history(spark, small_dir)
    store = Versions(spark, f"{scratch}/history", "post_id string, comment_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, like_count int, comment_count int")
    assert Counter(map(tuple, store.read().collect())) == Counter(map(tuple, schema.collect()))


def test_an_unfinished_version_is_passed_over(spark, scratch):
    store = Versions(spark, f"{scratch}/table", "n int")
    store.write(spark.createDataFrame([(1,)], "n int"))
    spark.createDataFrame([(2,)], "n int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/version-00000001-stopped")
    assert [r.n for r in store.read().collect()] == [1]
    store.write(store.read().unionAll(spark.createDataFrame([(3,)], "n int")))
    assert sorted(r.n for r in store.read().collect()) == [1, 3]
