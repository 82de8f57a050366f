"""Credentials in texts, told from widely copied examples by who owns them.

Patterns find candidates in each text.  The hash of every candidate value is
then counted over the whole corpus by distinct repositories and distinct
owners: a value that several owners or very many repositories have is a sample
from some manual, and one that only its owner has in a few places looks live.  Three plain patterns are always reported;
the looser ones are reported only where their value belongs to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import saved

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = re.compile(r"pass|secret|token|api", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Public prefixes of vendors' tokens, signed web tokens, and passwords in addresses.
VENDOR = re.compile(r"(?:gh[pousr]_|github_pat_|sk_live_|rk_live_|xox[abprs]-|glpat-|AIza|eyJ[A-Za-z0-9_-]+\.)[A-Za-z0-9_.-]{16,}")
ADDRESS = re.compile(r"://[^\s/:@]+:([^\s/:@]{6,})@")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}")
KINDS = ("assign", "access", "hex", "vendor", "address", "opaque")
BASE = 3  # the first three kinds are always reported
# A value that at least this many owners have is an example.
EXAMPLE_OWNERS = 3
# So is one that an owner's template has carried into this many repositories.
EXAMPLE_REPOSITORIES = 25
LEAST_ENTROPY = 3.5


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(c / len(value) * math.log2(c / len(value)) for c in Counter(value).values())


def find(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the candidates, by start and kind; looser ones only where no plain one is."""
    found = []
    if ASSIGN_WORDS.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if "://" in text:
        found += [(m.start(1), 4, m.end(1), m[1]) for m in ADDRESS.finditer(text)]
    found += [(m.start(), 3, m.end(), m[0]) for m in VENDOR.finditer(text)]
    found += [(m.start(), 5, m.end(), m[0]) for m in OPAQUE.finditer(text) if entropy(m[0]) >= LEAST_ENTROPY]
    plain = sorted((start, end) for start, kind, end, _ in found if kind < BASE)
    starts, reach = [start for start, _ in plain], list(accumulate((end for _, end in plain), max))

    def is_free(start: int, end: int) -> bool:
        before = bisect_right(starts, end - 1)  # plain spans that start before ``end``
        return not before or reach[before - 1] <= start

    return sorted(x for x in found if x[1] < BASE or is_free(x[0], x[2]))


def _joined(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, *_ in spans)


def scan_secrets(docs: DataFrame, repository_col: str, owner_col: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, n_assign, n_access, n_hex, base, spans, n_live and n_example.

    ``base`` and ``spans`` list ``kind:start:end`` in code points, by start and
    kind: ``base`` the three plain kinds, ``spans`` everything reported.
    ``n_live`` and ``n_example`` count the values in ``spans`` that fewer than
    three owners and 25 repositories have, and those that more have.  Null text counts as empty
    and has no spans; all rows without an owner count as one owner.  Repeated
    rows are reported each; further columns are ignored, and an empty table gives
    no rows.
    """
    def run(batches):
        for part in batches:
            rows = []
            for text in part.column(3):
                spans = find(text.as_py() or "")
                base = [x for x in spans if x[1] < BASE]
                kinds = Counter(x[1] for x in base)
                rows.append((kinds[0], kinds[1], kinds[2], _joined(base), [
                    {"start": s, "kind": k, "end": e, "value": hashlib.sha256(v.encode("utf-8", "replace")).digest()[:16]} for s, k, e, v in spans]))
            columns = list(zip(*rows)) or [[]] * 5
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()), ("value", pa.binary())]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string()), pa.array(columns[4], kind)],
                ["id", "repository", "owner", "n_assign", "n_access", "n_hex", "base", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(repository_col).cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).cast("string").alias("text"))
    scanned = saved(rows.mapInArrow(run, (
        f"id {kind}, repository string, owner string, n_assign long, n_access long, n_hex long, base string,"
        " found array<struct<start: long, kind: long, end: long, value: binary>>"))
        .withColumn("row", F.monotonically_increasing_id()), "candidates")
    candidates = scanned.select("row", "repository", "owner", F.explode("found").alias("span")).select("row", "repository", "owner", "span.*")
    who = F.coalesce("owner", F.lit(""))
    spread = (candidates.groupBy("value", who.alias("owner")).agg(F.count_distinct("repository").alias("repositories"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    names = F.array(*map(F.lit, KINDS))
    judged = candidates.join(spread, "value").withColumn("live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES))
    spans = (judged.where((F.col("kind") < BASE) | F.col("live")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"),
        F.sum(F.col("live").cast("long")).alias("n_live"), F.sum((~F.col("live")).cast("long")).alias("n_example")))
    text = F.transform("spans", lambda x: F.concat_ws(":", F.get(names, x["kind"].cast("int")), x["start"], x["end"]))
    return scanned.drop("found", "repository", "owner").join(spans, "row", "left").select(
        F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base",
        F.coalesce(F.array_join(text, ","), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example"))
