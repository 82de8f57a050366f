"""How filters of documents interact: what each removes in every order in which they may run.

A filter fails a document whatever the other filters do.  So all there is to
know are the numbers of documents that each coalition of filters removes, 32
for five filters.  The documents are read once to count how many fail which
filters; everything else follows from the coalitions:

- a filter that runs after others removes what the coalition gains by it;
- its Shapley value, the mean of that gain over all orders, is the solution of
  the least squares problem that fits a sum of one value for each filter to the
  coalitions, weighted with the Shapley kernel and bound to add up to what all
  filters remove together.  The normal equations are solved in fractions, so
  the values are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDE"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
LAST_ID = (1 << 63) - 1


def _failures(text: str) -> int:
    """Bits of the filters A to D that fail a text."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    capitals = len(raw) - len(raw.translate(None, UPPER))
    return ((n < 200) | (100 * len(set(words)) < 50 * n) << 1 | (100 * capitals > 3 * len(text)) << 2
            | (len(raw.translate(None, MARKS)) < len(raw)) << 3)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(id, part, failed) of every document; bit i of ``failed`` is set if filter i fails it.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    3 % of the characters are capitals A-Z.  D: one of ``#$%&*|`` occurs.
    E: a document with a smaller id has the same text.

    A null text counts as empty, a null part as the empty string.  Rows
    without id come after all others, and rows with equal ids do not repeat
    each other.  Texts of any length are read whole.  An empty table gives no rows.
    """
    def read(batches):
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            digests = [hashlib.md5(text.encode(), usedforsecurity=False).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["part"], pa.array(map(_failures, texts), pa.int32()), pa.array(digests, pa.binary())],
                ["id", "part", "failed", "digest"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).cast("string").alias("text"))
    rows = rows.mapInArrow(read, "id long, part string, failed int, digest binary")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # Joined on the id as well, so that the copies of one text are dealt over all tasks.
    repeats = F.when(F.col("first").isNull(), 16).otherwise(0)
    return rows.join(firsts, ["digest", "id"], "left").select("id", "part", F.col("failed").bitwiseOR(repeats).alias("failed"))


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` players, what the value of each coalition adds to n! times its Shapley value.

    Coalitions are numbered by their members' bits.  Solves the normal
    equations of the constrained least squares problem for all values at once.
    """
    size = 1 << n
    rows = [[Fraction(0)] * (n + 1 + size) for _ in range(n + 1)]
    for coalition in range(1, size - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][n + 1 + coalition] += weight
    for i in range(n):  # the values add up to that of the whole coalition
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + size] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def coalition_removals(failed: DataFrame, measures: Sequence[str], n: int) -> DataFrame:
    """Per ``part``, an array for each measure: its sum over the rows that each coalition of ``n`` filters removes."""
    counts = failed.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in measures])
    # At most one row for each set of failed filters.
    parts = counts.groupBy("part").agg(F.sum(measures[0]).alias("total"), F.collect_list(F.struct("failed", *measures)).alias("counts"))
    return parts.select("part", "total", *[F.expr(
        f"transform(sequence(0, {(1 << n) - 1}), c -> aggregate(counts, 0L, (s, x) -> s + if(x.failed & c = 0, 0L, x.{m})))").alias(m)
        for m in measures])


def audit(failed: DataFrame, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``failed`` has a row per document: ``part``, the bits ``failed``, and the
    flags ``good`` and ``toxic``.  ``shapley`` is the sum over all orders of what
    the filter removes.
    """
    n = len(letters)
    rows = failed.select("part", "failed", F.lit(1).alias("removed"), F.coalesce(F.col("good").cast("int"), F.lit(0)).alias("good"),
                         F.coalesce(F.col("toxic").cast("int"), F.lit(0)).alias("toxic"))
    parts = coalition_removals(rows, ["removed", "good", "toxic"], n)
    weights = ", ".join(f"array({', '.join(map(str, row))})" for row in shapley_weights(n))
    values = F.expr(f"transform(array({weights}), w -> aggregate(zip_with(w, removed, (a, b) -> a * b), 0L, (s, x) -> s + x))")
    orders = ",".join(map("".join, permutations(letters)))
    steps = (parts.withColumn("shapley", values)
             .select("*", F.explode(F.split(F.lit(orders), ",")).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    places = [F.instr("filter_order", letter) for letter in letters]
    before = reduce(add, (F.when(place < F.col("step"), 1 << i).otherwise(0) for i, place in enumerate(places)))
    own = reduce(add, (F.when(place == F.col("step"), i).otherwise(0) for i, place in enumerate(places)))
    steps = steps.withColumn("before", before).withColumn("own", own).withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("own")))

    def gain(measure: str, coalition: Column) -> Column:
        return F.get(measure, coalition.bitwiseOR(F.col("bit"))) - F.get(measure, coalition)

    everything = (1 << n) - 1
    removed = gain("removed", F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("removed", F.col("before").bitwiseOR(F.col("bit")))).alias("kept"),
        removed.alias("removed"), (F.get("removed", "bit") - removed).alias("redundant"),
        gain("removed", F.lit(everything).bitwiseXOR(F.col("bit"))).alias("unique_fails"),
        gain("good", F.col("before")).alias("good_lost"), gain("toxic", F.col("before")).alias("toxic_lost"),
        F.get("shapley", "own").alias("shapley"))


def with_flags(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``failed`` with the flags of its documents; of repeated labels one that is set counts."""
    flags = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failed.join(flags, "id", "left")
