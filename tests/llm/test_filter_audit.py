"""The audit of filters against running them in every order."""

import random
import re
from itertools import permutations

from arbor.llm.filter_audit import audit, failed_filters, shapley_weights, with_flags


def failures(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": earlier}


def test_equals_running_the_filters(spark):
    pick = random.Random(3)  # texts invented for this test
    texts = [" ".join(pick.choice(["la", "Mo", "é", "50%", "ti", "ru"][:k] + [str(pick.random())] * j) for _ in range(pick.choice([5, 199, 200, 260])))
             for k in range(1, 7) for j in (0, 1, 30) for _ in range(3)] + [None, "", "\n"]
    rows = [(i, pick.choice(texts), pick.choice(["en", "fr", None])) for i in range(160)] + [(3, texts[0], "en"), (3, texts[0], "en"), (None, texts[1], "fr"), (None, None, "")]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 160, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit(with_flags(failed_filters(docs), marks)).collect()}

    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None}
    expected = {}
    for part in ("en", "fr", ""):
        own = [(i, failures(i, t, rows)) for i, t, lang in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                total[letter] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(f[letter] for _, f in own) - len(gone), sum(f[letter] and sum(f.values()) == 1 for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        for (p, order, step), values in expected.items():
            if p == part:
                expected[p, order, step] = values + (total[order[step - 1]],)
    assert found == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(with_flags(failed_filters(docs), marks)).collect() == []


def test_weights_give_the_mean_gain():
    value = [0, 3, 5, 9, 4, 8, 8, 20]
    for player, weights in enumerate(shapley_weights(3)):
        gains = 0
        for order in permutations(range(3)):
            before = sum(1 << p for p in order[:order.index(player)])
            gains += value[before | 1 << player] - value[before]
        assert sum(w * v for w, v in zip(weights, value)) == gains
