"""Near-duplicate vectors by a dual traversal of cover trees.

Equal vectors become one with a weight.  The vectors of a label are dealt into
blocks of nearby ones.  In a block a cover tree has levels whose radii halve:
every node stands for the vectors within its covering radius.  Two blocks are
compared from their roots down, and a pair of nodes is left out as soon as
their distance exceeds both covering radii plus the distance of the threshold.
What reaches the leaves is compared exactly, so the links found are all links.

A pair of blocks gives each vector's number of links and, instead of the
links themselves, one tie per vector to the smallest id it is connected to there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.components import connected_components
from arbor.llm.storage import saved

COSINE = 0.93
BLOCK = 2048
LEVELS = 4
# Vectors that the cells of all labels are drawn around; 256 rows go to every task.
PIVOTS = 256


def unit(vector: list | None) -> bytes | None:
    """The vector at length 1 in double precision; None if it is null, zero or has a part that is null or not finite."""
    if not vector or None in vector:
        return None
    x = np.array(vector, np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return (x / np.sqrt(x @ x) + 0.0).tobytes()


class CoverTree:
    """Levels of nodes over unit vectors; level k's nodes lie within 2 / 2**k of their vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.centres, self.parents, self.radii = [], [], []
        owner = np.zeros(len(points), np.int64)
        for level in range(LEVELS):
            reach = 2.0 / 2 ** level
            mine, centres, parents = np.full(len(points), -1), [], []
            for parent in range(owner.max() + 1):
                left = np.flatnonzero(owner == parent)
                while len(left):
                    centre = left[0]
                    inside = distance(points[left], points[centre]) <= reach
                    inside[0] = True
                    mine[left[inside]] = len(centres)
                    centres.append(centre)
                    parents.append(parent)
                    left = left[~inside]
            radii = np.zeros(len(centres))
            np.maximum.at(radii, mine, distance(points, points[np.array(centres)[mine]]))
            self.centres.append(np.array(centres))
            self.parents.append(np.array(parents))
            self.radii.append(radii)
            owner = mine
        self.owner = owner


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * np.einsum("...i,...i->...", a, np.broadcast_to(b, a.shape)), 0))


def linked(a: CoverTree, b: CoverTree, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of vectors, one of each tree, whose cosine reaches the threshold."""
    slack = np.sqrt(2 - 2 * cosine) + 1e-7
    alive = np.ones((1, 1), bool)
    for level in range(LEVELS):
        apart = np.sqrt(np.maximum(2 - 2 * a.points[a.centres[level]] @ b.points[b.centres[level]].T, 0))
        alive = alive[np.ix_(a.parents[level], b.parents[level])]
        alive &= apart <= a.radii[level][:, None] + b.radii[level] + slack
        if not alive.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    rows, columns = np.flatnonzero(alive.any(axis=1)[a.owner]), np.flatnonzero(alive.any(axis=0)[b.owner])
    close = a.points[rows] @ b.points[columns].T >= cosine
    close &= alive[np.ix_(a.owner[rows], b.owner[columns])]
    i, j = np.nonzero(close)
    return rows[i], columns[j]


def ties(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id connected to it) over the links u - v, without the smallest themselves."""
    ids, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[:len(u)], at[len(u):]
    low = np.arange(len(ids))
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return ids[low != np.arange(len(ids))], ids[low[low != np.arange(len(ids))]]


def _units(batches):
    for part in batches:
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([unit(x) for x in part.column(2).to_pylist()], pa.binary())], ["id", "label", "unit"])


def _compare(batches):
    """Rows (block a, ids and weights, then block b); a null b compares a block with itself."""
    for part in batches:
        for same, *cells in zip(*(c.to_pylist() for c in part.columns)):
            ids = [np.frombuffer(x, np.int64) for x in (cells[0], cells[3])]
            weights = [np.frombuffer(x, np.int64) for x in (cells[1], cells[4])]
            trees = [CoverTree(np.frombuffer(x, np.float64).reshape(len(i), -1)) for x, i in zip((cells[2], cells[5]), ids)][:2 - same]
            i, j = linked(trees[0], trees[-1])
            u, v = ids[0][i], ids[1][j]
            if same:
                i, j, u, v = (x[u != v] for x in (i, j, u, v))
            counts = [(ids[0], np.bincount(i, weights=weights[1][j], minlength=len(ids[0])))]
            if not same:
                counts.append((ids[1], np.bincount(j, weights=weights[0][i], minlength=len(ids[1]))))
            low = ties(u, v)
            rows = [np.concatenate(x) for x in zip(*[(k[n > 0], k[n > 0], n[n > 0].astype(np.int64)) for k, n in counts], (*low, np.zeros(len(low[0]), np.int64)))]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], ["id", "other", "n"])


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """One row per vector: the id column, n_links, component_id and kept.

    Vectors of equal, non-null labels are linked at a cosine of 0.93 or more.
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, zero or hold null or non-finite parts are linked with nothing, and
    so are rows without an id.  Vectors of different lengths are never linked.
    Ids are integers; further columns are ignored.
    """
    label = F.col(label_col).cast("string")
    rows = saved(vectors.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
                 .mapInArrow(_units, "id long, label string, unit binary"), "units")
    able = rows.where("id is not null and label is not null and unit is not null")
    label_of = F.struct("label", F.length("unit").alias("bytes")).alias("group")
    classes = saved(able.groupBy(label_of, "unit").agg(F.min("id").alias("first"), F.count_distinct("id").alias("weight")), "classes")

    # Cells: a label with room for m blocks is dealt to the nearest of the first m pivots.
    pivots = [bytes(r[0]) for r in classes.orderBy(F.xxhash64("unit")).select("unit").limit(PIVOTS).collect()]
    groups = classes.groupBy("group").agg(F.least(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(PIVOTS)).alias("cells"))

    def deal(batches):
        by_size: dict[int, np.ndarray] = {}
        for size in {len(p) for p in pivots}:
            by_size[size] = np.array([np.frombuffer(p) for p in pivots if len(p) == size])
        for part in batches:
            units, cells = part.column(3).to_pylist(), part.column(4).to_pylist()
            cell = [int((by_size[len(x)][:m] @ np.frombuffer(x)).argmax()) if len(x) in by_size else 0 for x, m in zip(units, cells)]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(cell, pa.int64())], ["group", "first", "weight", "unit", "cell"])

    group = "struct<label: string, bytes: int>"
    dealt = saved(classes.join(groups, "group").select("group", "first", "weight", "unit", "cells").mapInArrow(
        deal, f"group {group}, first long, weight long, unit binary, cell long"), "cells")
    parts = dealt.groupBy("group", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    members = dealt.join(parts, ["group", "cell"]).withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")))

    def gather(key, table):
        units = b"".join(table["unit"].to_pylist())
        points = np.frombuffer(units).reshape(table.num_rows, -1)
        middle = points.mean(axis=0)
        return pa.table({"group": pa.array([key[0].as_py()], table.schema.field("group").type), "block": [f"{key[1]}.{key[2]}"],
                         "ids": [np.asarray(table["first"]).tobytes()], "weights": [np.asarray(table["weight"]).tobytes()], "units": [units],
                         "middle": [middle.tobytes()], "radius": [float(np.sqrt(((points - middle) ** 2).sum(axis=1)).max())]})

    blocks = saved(members.groupBy("group", "cell", "part").applyInArrow(
        gather, f"group {group}, block string, ids binary, weights binary, units binary, middle binary, radius double"), "blocks")

    def near(batches):
        reach = np.sqrt(2 - 2 * COSINE) + 1e-7
        for part in batches:
            a, b = (np.array([np.frombuffer(x) for x in part.column(k).to_pylist()], dtype=object) for k in (3, 5))
            gaps = np.array([np.sqrt(((x - y) ** 2).sum()) for x, y in zip(a, b)], float)
            radii = part.column(4).to_numpy() + part.column(6).to_numpy()
            yield part.select([0, 1, 2]).filter(pa.array(gaps <= radii + reach))

    ends = blocks.select("group", "block", "middle", "radius")
    pairs = (ends.toDF("group", "a", "middle_a", "radius_a").join(ends.toDF("group", "b", "middle_b", "radius_b"), "group").where("a <= b")
             .select("group", "a", "b", "middle_a", "radius_a", "middle_b", "radius_b")
             .mapInArrow(near, f"group {group}, a string, b string"))
    cells = blocks.select("group", "block", "ids", "weights", "units")
    found = saved(pairs.join(cells.toDF("group", "a", "ids_a", "weights_a", "units_a"), ["group", "a"])
                  .join(cells.toDF("group", "b", "ids_b", "weights_b", "units_b"), ["group", "b"])
                  .select((F.col("a") == F.col("b")).alias("same"), "ids_a", "weights_a", "units_a", "ids_b", "weights_b", "units_b")
                  .repartition(F.xxhash64("ids_a", "ids_b")).mapInArrow(_compare, "id long, other long, n long"), "found")

    components = connected_components(found.where("id != other").select("id", "other"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = (classes.join(links.withColumnRenamed("id", "first"), "first", "left")
             .join(components.withColumnRenamed("id", "first"), "first", "left")
             .select("group", "unit", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")))
    result = rows.select("id", "unit", F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("unit").isNotNull(), F.struct("label", F.length("unit").alias("bytes"))).alias("group"))
    component = F.coalesce("component", "id")
    return result.join(named, ["group", "unit"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
