"""Near-duplicate documents by HyperMinHash sketches and exact verification.

A document's set is its distinct five-word shingles.  For each of 128 hash
functions the sketch keeps the smallest hash of the set in 16 bits: its
number of leading zeros and the ten bits after the first one.  Four registers
make a band, and documents that agree in a band are candidates.  The share of
equal registers, corrected for the chance that different hashes look alike,
estimates the similarity; candidates that may reach the threshold are compared
on their whole sets.

A group of copies is never paired with itself.  Equal sets become one class.
In a band's bucket every class is first compared with the bucket's smallest
id, and what links up becomes one component.  Classes of one bucket that still
belong to different components are then compared: pair by pair in small
buckets, and in large ones by holding those outside the largest component
against all others in blocks, which gives links but no list of pairs.  At the
threshold, a pair shares none of the 32 bands with a chance of 5 in a million.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.components import connected_components
from arbor.llm.storage import saved, small
from arbor.llm.words import chunks, constants, mix, shingle_sets

REGISTERS, ROWS = 128, 4
MANTISSA = 10
PERCENT = 75
# Members of one leader that a task compares before the leader's text goes to another task as well.
MEMBERS = 500
# Classes in a bucket above which it is compared in blocks, and the sizes of these blocks.
LARGE_BUCKET = 32
OUTSIDERS, BLOCK = 256, 1024

_FACTORS = constants(REGISTERS, 41)
_BANDS = constants(REGISTERS // ROWS, 43)
_SETS = constants(2, 47)


def registers(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of non-empty sets: leading zeros and mantissa bits of each minimum."""
    out = np.empty((len(ends) - 1, REGISTERS), "<u2")
    for k, factor in enumerate(_FACTORS):
        low = np.minimum.reduceat(hashes * factor, ends[:-1]) | np.uint64(1)
        # The exponent and the first fraction bits of a double are just these two parts.
        bits = low.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
        zeros = np.uint64(1023 + 64) - (bits >> np.uint64(MANTISSA))
        out[:, k] = np.minimum(zeros, 63) << np.uint64(MANTISSA) | bits & np.uint64((1 << MANTISSA) - 1)
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less what registers of unrelated sets of these sizes share by chance."""
    edge = 0.5 ** np.arange(0, 41)
    chance = [-np.diff(1 - (1 - edge) ** n[:, None], axis=1) for n in (n_a, n_b)]
    expected = (chance[0] * chance[1]).sum(axis=1) / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - expected) / (1 - expected)


def _sketch(batches):
    for part in batches:
        for row, texts in chunks(part.column(1)):
            hashes, ends = shingle_sets(texts)
            sizes, n = np.diff(ends), len(texts)
            filled = np.flatnonzero(sizes)
            sketch, sets = np.zeros((n, REGISTERS), "<u2"), np.zeros((2, n), np.uint64)
            if len(filled):
                starts = np.append(ends[filled], ends[-1])
                sketch[filled] = registers(hashes, starts)
                for own, factor in zip(sets, _SETS):
                    own[filled] = np.add.reduceat(mix(hashes * factor), starts[:-1])
            bands = mix(sketch.view("<u8") ^ _BANDS).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column(0).slice(row, n), pa.array(sizes.astype(np.int64)),
                pa.array(sets[0].view(np.int64)), pa.array(sets[1].view(np.int64)),
                pa.array([x.tobytes() for x in sketch], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))],
                names=["id", "n_shingles", "set_a", "set_b", "registers", "bands"])


def _may_match(batches):
    """Keep the candidate pairs whose estimate is within five standard errors of the threshold."""
    least = PERCENT / 100 - 5 * (0.25 * 0.75 / REGISTERS) ** 0.5
    for part in batches:
        cells = [np.frombuffer(b"".join(part.column(k).to_pylist()), "<u2").reshape(-1, REGISTERS) for k in (2, 3)]
        sizes = [part.column(k).to_numpy(zero_copy_only=False) for k in (4, 5)]
        keep = estimated_similarity(*cells, *sizes) >= least
        yield part.select([0, 1]).filter(pa.array(keep))


def _confirm(batches):
    """Rows come leader first; yields the links between a leader and its members."""
    leader, own = None, None
    for part in batches:
        for row, texts in chunks(part.column(2)):
            hashes, ends = shingle_sets(texts)
            names = [part.column(k).slice(row, len(texts)).to_pylist() for k in (0, 1)]
            found = []
            for i, (a, b) in enumerate(zip(*names)):
                these = hashes[ends[i]:ends[i + 1]]
                if a == b:
                    leader, own = a, these.copy()
                elif a == leader and len(own):
                    at = np.minimum(np.searchsorted(own, these), len(own) - 1)
                    shared = int((own[at] == these).sum())
                    if 100 * shared >= PERCENT * (len(own) + len(these) - shared):
                        found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])


def _shared_counts(own: np.ndarray, hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many hashes of ``own`` each of ``n`` sets has; ``hashes`` is sorted and ``owners`` names the set of each."""
    low = np.searchsorted(hashes, own)
    counts = np.searchsorted(hashes, own, side="right") - low
    at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return np.bincount(owners[at], minlength=n)


def _confirm_blocks(batches):
    """Rows of a block come outsiders first; yields a link of each outsider to each component it is similar to."""
    block, outsiders, table, done = None, [], None, set()
    for part in batches:
        for row, texts in chunks(part.column(4)):
            hashes, ends = shingle_sets(texts)
            keys, ids, components, outside = (part.column(k).slice(row, len(texts)).to_pylist() for k in range(4))
            found = []
            for i, key in enumerate(keys):
                these = hashes[ends[i]:ends[i + 1]]
                if key != block:
                    block, outsiders, table, done = key, [], None, set()
                if outside[i]:
                    outsiders.append((ids[i], components[i], these.copy()))
                    continue
                if table is None:
                    sets = [x[2] for x in outsiders]
                    everything, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
                    order = np.argsort(everything, kind="stable")
                    table = everything[order], owners[order], np.array([len(x) for x in sets])
                shared = _shared_counts(these, table[0], table[1], len(outsiders))
                for k in np.flatnonzero(100 * shared >= PERCENT * (table[2] + len(these) - shared)).tolist():
                    other, component, _ = outsiders[k]
                    if component != components[i] and (k, components[i]) not in done:
                        done.add((k, components[i]))
                        found.append((other, ids[i]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])


def confirmed_in_blocks(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Links between classes of different components that share a bucket.

    ``labelled`` has band, id and component.  Components that share buckets
    form a family; everyone outside a family's largest component is compared
    with the whole family.
    """
    low = labelled.groupBy("band").agg(F.min("component").alias("low"))
    ties = labelled.join(low, "band").where("component != low").select("component", "low").distinct()
    families = connected_components(ties).toDF("component", "family")
    members = (labelled.select("id", "component").distinct().join(families, "component", "left")
               .withColumn("family", F.coalesce("family", "component")))
    members = saved(members, "families")
    sizes = (members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family")
             .agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest"))
             .select("family", F.col("largest.component").alias("largest"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
                     F.ceil((F.col("all") - F.col("largest.n")) / OUTSIDERS).alias("groups")))
    placed = members.join(sizes, "family").withColumn("hash", F.xxhash64("id"))
    steps = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    inside = placed.select("id", "component", "family", F.pmod("hash", "blocks").alias("block"), steps("groups").alias("group"), F.lit(False).alias("outside"))
    outside = placed.where("component != largest").select(
        "id", "component", "family", steps("blocks").alias("block"), F.pmod("hash", "groups").alias("group"), F.lit(True).alias("outside"))
    key = F.concat_ws(".", "family", "block", "group").alias("key")
    sent = small(saved(inside.unionAll(outside), "blocks"))
    return (texts.join(sent, "id").select(key, "id", "component", "outside", "text")
            .repartition("key").sortWithinPartitions("key", F.desc("outside")).mapInArrow(_confirm_blocks, "a long, b long"))


def confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose whole shingle sets are similar enough.

    Each leader ``a`` is sent once to every task that holds some of its members.
    """
    sizes = pairs.groupBy("a").agg((F.count(F.lit(1)) / MEMBERS).cast("long").alias("last"))
    members = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("last") + 1).alias("part"))
    leaders = sizes.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"))
    sent = small(saved(members.unionAll(leaders), "members"))
    return (texts.withColumnRenamed("id", "b").join(sent, "b")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
            .select("a", "b", "text").mapInArrow(_confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, n_shingles, component_id and kept.

    Documents are linked when the intersection of their shingle sets is at
    least 75 % of the union; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the document that bears it.  A text of one to four
    words counts as one shingle.  Texts that are null or have no words are
    linked with nothing.  Ids are integers; a row without an id stands alone
    with a null component and is kept.  Repeated rows share their id's
    component.  Further columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(
        _sketch, "id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"), "sketches")
    classes = (sketches.where("id is not null and n_shingles > 0")
               .groupBy("set_a", "set_b").agg(F.min("id").alias("first")))
    classes = saved(classes, "classes")
    firsts = sketches.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi").where("n_shingles > 0")
    postings = saved(firsts.select("id", F.explode("bands").alias("band")).distinct(), "bands")

    def candidates(pairs: DataFrame) -> DataFrame:
        cells = sketches.where("n_shingles > 0").select("id", "registers", "n_shingles")
        pairs = saved(pairs, "candidates")
        ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
        cells = saved(cells.join(small(ids), "id", "left_semi"), "candidate-sketches")
        for side in "ab":
            pairs = pairs.join(cells.toDF(side, f"cells_{side}", f"n_{side}"), side)
        return pairs.select("a", "b", "cells_a", "cells_b", "n_a", "n_b").mapInArrow(_may_match, "a long, b long")

    buckets = postings.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = postings.join(small(saved(buckets, "buckets")), "band").where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = saved(confirmed(texts, saved(candidates(stars), "stars")), "links")
    components = connected_components(links)

    # What is left: classes that share a bucket but not a component.
    labelled = (postings.join(small(components), "id", "left")
                .select("band", "id", F.coalesce("component", "id").alias("component")))
    mixed = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
             .where("low != high").select("band", (F.col("n") > LARGE_BUCKET).alias("large")))
    rest = saved(labelled.join(small(saved(mixed, "mixed-bands")), "band"), "mixed")
    few = rest.where("not large").drop("large")
    other = few.select("band", F.col("id").alias("b"), F.col("component").alias("component_b"))
    pairs = (few.withColumnRenamed("id", "a").join(other, "band").where("component < component_b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    late = [confirmed(texts, saved(candidates(pairs), "pairs"))]
    large = rest.where("large").drop("large")
    if not large.isEmpty():
        late.append(confirmed_in_blocks(texts, large))
    late = [saved(x, "links") for x in late]
    if not all(x.isEmpty() for x in late):
        components = connected_components(reduce(DataFrame.unionAll, late, links))

    named = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    found = sketches.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
