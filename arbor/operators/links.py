"""Resolve parent links inside each post: ancestors, levels and subtree sizes.

Parent links are followed by pointer doubling.  Round k knows, for every
comment, all ancestors up to distance 2**k and a jump pointer to the
ancestor at exactly that distance; one join of the jump pointers with the
known ancestors doubles the reach.  A chain of depth D resolves in about
log2(D) rounds, each a pair of shuffled joins keyed by comment id.  Each
round is checkpointed to the shared folder, which cuts the lineage and lets
a lost executor recompute one round instead of all of them.

A comment whose parent is missing from its post ends its chain there; a
cycle saturates after a few rounds and is then stopped: no new pairs appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.partitioning import materialise
from arbor.session import shared_dir


def parent_edges(tree: DataFrame) -> DataFrame:
    """(post_id, v, p): comment v's parent p exists in the same post."""
    nodes = tree.select(F.col("post_id").alias("n_post"), F.col("comment_id").alias("n_id"))
    edges = tree.where(F.col("parent_id").isNotNull()).select(
        "post_id", F.col("comment_id").alias("v"), F.col("parent_id").alias("p"))
    return (edges.join(nodes, (edges.post_id == nodes.n_post) & (edges.p == nodes.n_id), "left_semi")
            .select("post_id", "v", "p"))


def ancestor_pairs(tree: DataFrame) -> DataFrame:
    """(post_id, v, a) for every comment v and every distinct ancestor a != v.

    Each round's state (known ancestor pairs, kind 0, and jump pointers,
    kind 1) is one checkpointed table, so a round costs one write and one
    small count job.
    """
    shared_dir(tree.sparkSession)
    edges = parent_edges(tree)
    state = (edges.select("post_id", "v", F.col("p").alias("x"), F.lit(0).alias("kind"))
             .unionByName(edges.select("post_id", "v", F.col("p").alias("x"), F.lit(1).alias("kind"))))
    state = materialise(state)
    known = None
    while True:
        pairs = state.where(F.col("kind") == 0).select("post_id", "v", F.col("x").alias("a"))
        jumps = state.where(F.col("kind") == 1).select("post_id", "v", F.col("x").alias("j"))
        reach = pairs.select("post_id", F.col("v").alias("j"), "a")
        onward = jumps.select("post_id", F.col("v").alias("j"), F.col("j").alias("j2"))
        grown = jumps.join(reach, ["post_id", "j"]).select("post_id", "v", "a")
        new_pairs = pairs.unionByName(grown).where(F.col("v") != F.col("a")).distinct()
        new_jumps = jumps.join(onward, ["post_id", "j"]).select("post_id", "v", F.col("j2").alias("j"))
        state = materialise(
            new_pairs.select("post_id", "v", F.col("a").alias("x"), F.lit(0).alias("kind"))
            .unionByName(new_jumps.select("post_id", "v", F.col("j").alias("x"), F.lit(1).alias("kind"))))
        counts = {r["kind"]: r["n"] for r in state.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_pairs, n_jumps = counts.get(0, 0), counts.get(1, 0)
        if n_jumps == 0 or n_pairs == known:
            break
        known = n_pairs
    return state.where(F.col("kind") == 0).select("post_id", "v", F.col("x").alias("a"))


def levels(tree: DataFrame) -> DataFrame:
    """(post_id, comment_id, level) for comments whose chain reaches a top-level comment."""
    return chains(tree).drop("top")


def chains(tree: DataFrame) -> DataFrame:
    """(post_id, comment_id, level, top) for comments whose chain reaches the top-level comment ``top``.

    Level 1 is a comment without parent, its own ``top``; otherwise its
    parent's level plus one.  Comments under a missing parent or on a cycle
    are absent.

    List ranking by pointer jumping: every comment keeps a pointer to an
    ancestor and its distance to it; each round replaces the pointer by the
    ancestor's pointer and adds the distances, so a chain of depth D resolves
    in about log2(D) rounds while the state stays one row per comment.  A
    pointer that reaches a missing parent marks the comment dead; comments
    still pointing after enough rounds for the largest post sit on or under a
    cycle.
    """
    nodes = tree.select("post_id", F.col("comment_id").alias("v"), F.col("parent_id").alias("p"))
    present = tree.select(F.col("post_id").alias("e_post"), F.col("comment_id").alias("e_id"))
    init = nodes.join(present, (F.col("post_id") == F.col("e_post")) & (F.col("p") == F.col("e_id")), "left")
    state = materialise(init.select(
        "post_id", "v",
        F.when(F.col("e_id").isNotNull(), F.col("p")).alias("ptr"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        (F.col("p").isNotNull() & F.col("e_id").isNull()).alias("dead"), F.coalesce("p", "v").alias("top")))
    largest = tree.groupBy("post_id").count().agg(F.max("count")).first()[0] or 1
    for _ in range(int(largest).bit_length() + 1):
        active = state.where(F.col("ptr").isNotNull() & ~F.col("dead"))
        if active.isEmpty():
            break
        target = state.select(F.col("post_id").alias("t_post"), F.col("v").alias("t"),
                              F.col("ptr").alias("t_ptr"), F.col("d").alias("t_d"), F.col("dead").alias("t_dead"), F.col("top").alias("t_top"))
        done = F.col("ptr").isNull() | F.col("dead")
        # One left join per round (settled rows find no target): the state
        # keeps a fixed number of partitions instead of growing by a union.
        state = materialise(
            state.join(target, (F.col("post_id") == F.col("t_post")) & (F.col("ptr") == F.col("t")), "left")
            .select("post_id", "v",
                    F.when(done, F.col("ptr")).otherwise(F.col("t_ptr")).alias("ptr"),
                    F.when(done, F.col("d")).otherwise(F.col("d") + F.col("t_d")).alias("d"),
                    F.when(done, F.col("dead")).otherwise(F.col("t_dead")).alias("dead"),
                    F.when(done, F.col("top")).otherwise(F.col("t_top")).alias("top")))
    resolved = state.where(F.col("ptr").isNull() & ~F.col("dead"))
    return resolved.select("post_id", F.col("v").alias("comment_id"), (F.col("d") + 1).cast("int").alias("level"), "top")
