"""Runs of repeated words against a search at every distance."""

import random

import numpy as np
import pytest

from arbor.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    """(start, end, period) of all runs, from a scan at each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if end > start and len(run) >= max(6, 4 * period):
                if not any(run[:-q] == run[q:] for q in range(1, period)):
                    found.append((start, end + period, period))
            start = max(end, start + 1)
    return sorted(found)


@pytest.mark.parametrize("seed", range(60))
def test_finds_every_run(seed):
    pick = random.Random(seed)
    words, kinds = [], pick.choice([1, 2, 3, 50])
    while len(words) < 20 * (seed + 1):
        unit = [pick.randrange(kinds) for _ in range(pick.randint(1, 5 + 3 * seed))]
        words += (unit * pick.randint(1, 9))[:pick.randint(1, 800)]
    assert sorted(find_runs(np.array(words), len(words))) == every_run(words)


def test_rows_of_all_kinds(spark):
    chorus = " ".join(f"w{i}" for i in range(700))
    texts = ["la " * 7 + "end", "La la la la la la", "x la la la la la y", None, "", " \t\n", "a b\na\tb a  b a b c", chorus, " ".join([chorus] * 5), "la " * 6]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(0, texts[0], "twice", 1), (None, texts[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert found[:3] == [(0, [(0, 7, 1)], "la end"), (1, [], texts[1]), (2, [], texts[2])]
    assert [f[1:] for f in found[3:6]] == [([], "")] * 3
    assert found[6:10] == [(6, [(0, 8, 2)], "a b c"), (7, [], chorus), (8, [(0, 3500, 700)], chorus), (9, [(0, 6, 1)], "la")]
    assert [f[0] for f in found[10:]] == [0, None] and found[10][1:] == found[11][1:] == found[0][1:]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_runs_do_not_cross_texts(spark):
    docs = spark.createDataFrame([(i, "la la la") for i in range(50)], "doc_id long, text string").coalesce(1)
    assert all(r.runs == [] for r in periodic_runs(docs).collect())
