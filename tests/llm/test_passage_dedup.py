"""Repeated passages against a comparison of all strings of 100 bytes."""

import random

import numpy as np
import pytest

from arbor.llm.passage_dedup import PIECE_BYTES, sort_suffixes, without_repeated_passages


def remaining(texts):
    """(spans, kept bytes) of every text by id, from a set of all strings seen so far."""
    seen, found = set(), {}
    for key, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 2, int)
        for start in range(len(raw) - 99):
            string = raw[start:start + 100]
            if string in seen:
                gone[start + 1:start + 101] = 1
            seen.add(string)
        edges = np.flatnonzero(np.diff(gone)).tolist()
        found[key] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(raw, gone[1:]) if not g))
    return found


def result(docs, **options):
    return [(r.doc_id, ([tuple(s) for s in r.spans], bytes(r.kept))) for r in without_repeated_passages(docs, **options).collect()]


def test_sorts_suffixes():
    pick = random.Random(1)
    raw = b"".join(pick.choice([b"ab" * 60, b"abc" * 40, b"x" * 130, bytes(pick.choices(b"abcd", k=50))]) for _ in range(60))
    starts = np.random.default_rng(1).permutation(len(raw) - 100)
    order, group = sort_suffixes(np.frombuffer(raw, np.uint8), starts)
    strings = [raw[s:s + 100] for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (np.diff(group) == 0).tolist()


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_equals_comparing_all_strings(spark, crowded):
    pick = random.Random(7)  # texts invented for this test
    common = "".join(pick.choices("abcdé fgh", k=400))
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 350, 4: "ab" * 300}
    for i in range(5, 60):
        parts = ["".join(pick.choices("abcdé fgh", k=pick.randint(0, 300)))]
        for _ in range(pick.randint(0, 3)):
            start = pick.randrange(300)
            parts += [common[start:start + pick.randint(50, 400)], "".join(pick.choices("ab ", k=pick.randint(0, 9)))]
        texts[i] = pick.choice(["".join(parts), texts.get(i - 1) or ""])
    rows = [(i, t, "clash") for i, t in texts.items()]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    assert dict(result(docs, crowded=crowded)) == remaining(texts)


def test_repeated_rows_and_rows_without_id(spark):
    passage = "".join(random.Random(2).choices("abcdefgh ", k=250))
    rows = [(1, passage), (1, passage), (None, "new " + passage), (2, "z" + passage[:120]), (2, "other")]
    found = result(spark.createDataFrame(rows, "doc_id long, text string"))
    whole, late = ([], passage.encode()), ([(4, 254)], b"new ")
    assert sorted(found, key=str) == sorted([(1, whole), (1, whole), (None, late), (2, ([(1, 121)], b"z")), (2, ([], b"other"))], key=str)
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []


def test_text_longer_than_a_piece(spark):
    pick = random.Random(4)
    long = "".join(pick.choices("abcdefgh ", k=PIECE_BYTES + 5000))
    passage = long[PIECE_BYTES - 150:PIECE_BYTES + 150]
    docs = spark.createDataFrame([(1, long), (2, "start " + passage)], "doc_id long, text string")
    assert result(docs) == [(1, ([], long.encode())), (2, ([(6, 306)], b"start "))]
