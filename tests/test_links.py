"""Parent-link resolution against a brute-force walk, with cycles and missing parents."""

from __future__ import annotations

from arbor.operators import links
from arbor.plans.shape import longest_reply_chain_of, reply_subtree_sizes_of

# (post_id, comment_id, parent_id); made-up ids.  Post A: a chain and a
# branch; post B: a comment whose parent is missing, and a 3-cycle with a
# child hanging off it; post C: one lone comment.
EDGES = [
    ("A", "a1", None), ("A", "a2", "a1"), ("A", "a3", "a2"), ("A", "a4", "a3"), ("A", "a5", "a1"),
    ("A", "a6", None),
    ("B", "b1", "zz"), ("B", "b2", "b1"),
    ("B", "x1", "x3"), ("B", "x2", "x1"), ("B", "x3", "x2"), ("B", "x4", "x3"),
    ("C", "c1", None),
]


def brute_force():
    parent = {(p, c): par for p, c, par in EDGES}
    ancestors, levels = {}, {}
    for (p, c), _ in parent.items():
        seen, cur = [], c
        while True:
            par = parent.get((p, cur))
            if par is None or (p, par) not in parent or par in seen:
                break
            seen.append(par)
            cur = par
        ancestors[(p, c)] = {a for a in seen if a != c}
        top = seen[-1] if seen else c
        if parent.get((p, top)) is None and c not in seen:
            levels[(p, c)] = len(seen) + 1
    return ancestors, levels


def tree(spark):
    return spark.createDataFrame(EDGES, "post_id STRING, comment_id STRING, parent_id STRING")


def test_ancestor_pairs(spark):
    ancestors, _ = brute_force()
    got = {}
    for r in links.ancestor_pairs(tree(spark)).collect():
        got.setdefault((r.post_id, r.v), set()).add(r.a)
    assert {k: v for k, v in ancestors.items() if v} == got


def test_levels_skip_missing_parents_and_cycles(spark):
    _, expected = brute_force()
    got = {(r.post_id, r.comment_id): r.level for r in links.levels(tree(spark)).collect()}
    assert got == expected
    assert ("B", "x4") not in got and ("B", "b2") not in got


def test_longest_chain_and_subtree_sizes(spark):
    chains = {r.post_id: (r.chain_length, r.deepest_comment) for r in longest_reply_chain_of(tree(spark)).collect()}
    assert chains == {"A": (4, "a4"), "C": (1, "c1")}
    sizes = {(r.post_id, r.comment_id): (r.direct_replies, r.descendants)
             for r in reply_subtree_sizes_of(tree(spark)).collect()}
    assert sizes[("A", "a1")] == (2, 4)
    assert sizes[("B", "b1")] == (1, 1)
    assert sizes[("B", "x1")] == (1, 3)
    assert sizes[("B", "x4")] == (0, 0)
    assert len(sizes) == len(EDGES)
