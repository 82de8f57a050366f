"""Remove lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join over the lines' tokens, which are 64-bit hashes of
runs of five words.  The tokens of a line are ordered by rarity; two lines whose
Jaccard similarity reaches 0.75 then share a token among the first quarter of
each, at places and with lengths that leave enough tokens to share.  A signature
of each line bounds how many tokens two lines can share.  What passes these
filters is compared on all tokens.

Everything is DataFrame expressions on arrays of token hashes.  Equal lines are
one class before any comparison.  Each class first meets only the earliest
line that it shares a rare token with; classes that this leaves unresolved
then meet all earlier ones.  So a large group of similar lines costs one
comparison per line, not one per pair.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import result_only, saved, small

SIMILARITY = 0.75
RUN = 5
# Tokens are counted in this many buckets; the plan holds one digit for each.
BUCKETS = 1 << 14
TOKEN_BITS = 59  # of a token that stay when its rank is put in front
SIGNATURE = 4  # 64-bit numbers, a power of two


def _plain(line: Column) -> Column:
    """A line in lower case with one blank between its words."""
    spaced = reduce(or_, (F.contains(line, F.lit(blank)) for blank in ("  ", "\t", "\r", "\v", "\f")))
    spaced = spaced | F.startswith(line, F.lit(" ")) | F.endswith(line, F.lit(" "))
    return F.lower(F.when(spaced, F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line))


def _with_tokens(lines: DataFrame) -> DataFrame:
    """``plain`` replaced by ``class``, its hash, and ``tokens``, distinct hashes of runs of five words.

    A shorter line has no tokens: only an equal line, of the same class, repeats it.
    Each step is a projection of its own, so that none is worked out twice.
    """
    lines = lines.withColumn("class", F.when(F.col("plain").isNotNull(), F.xxhash64("plain")))
    lines = lines.withColumn("hashes", F.transform(F.split("plain", " "), lambda word: F.xxhash64(word))).drop("plain")
    starts = F.when(F.size("hashes") >= RUN, F.sequence(F.lit(0), F.size("hashes") - RUN)).otherwise(F.array().cast("array<int>"))
    lines = lines.withColumn("runs", F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(RUN)])))
    return lines.withColumn("tokens", F.array_distinct("runs")).drop("runs", "hashes")


def _by_rarity(lines: DataFrame) -> Column:
    """The tokens of a line, those first whose bucket occurs least in all lines; equal tokens stay equal."""
    counted = lines.select(F.explode("tokens").alias("t")).groupBy(F.col("t").bitwiseAND(BUCKETS - 1).alias("b")).count().collect()
    counts = dict(map(tuple, counted))
    usual = sorted(counts.values())[len(counts) // 2] if counts else 1
    # How often a bucket's tokens occur more than usual, in steps of a quarter and then of a half more each.
    ranks = [sum(counts.get(b, 0) > usual * step for step in (1.25, 1.5, 2, 3, 4.5, 7, 10, 15, 22)) for b in range(BUCKETS)]
    known = F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")

    def ranked(token: Column) -> Column:
        rank = F.call_function("shiftleft", F.coalesce(F.get(known, token.bitwiseAND(BUCKETS - 1).cast("int")), F.lit(0)), F.lit(TOKEN_BITS))
        return rank.bitwiseOR(token.bitwiseAND((1 << TOKEN_BITS) - 1))

    return F.sort_array(F.transform("tokens", ranked))


def _signatures(lines: DataFrame) -> DataFrame:
    """``id``, ``uid``, the number ``n`` of tokens and their parity in each of 64 x SIGNATURE buckets.

    Tokens that two lines share cancel out, so their signatures differ in at
    most as many bits as there are tokens that only one of them has.
    """
    def parity(k: int) -> Column:
        def flip(bits: Column, token: Column) -> Column:
            here = F.shiftright(token, 6).bitwiseAND(SIGNATURE - 1) == k
            return F.when(here, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(63).cast("int")))).otherwise(bits)
        return F.aggregate("tokens", F.lit(0).cast("long"), flip)

    return lines.select("id", "uid", F.size("tokens").alias("n"), *[parity(k).alias(f"bits{k}") for k in range(SIGNATURE)])


def _pairs(late: DataFrame, early: DataFrame) -> DataFrame:
    """(early_uid, late_uid) of postings of one token that pass the length, positional and signature filters."""
    joined = late.alias("late").join(early.alias("early"), "token").where(F.struct("early.id", "early.uid") < F.struct("late.id", "late.uid"))
    n, m, i, j = (F.col(c) for c in ("early.n", "late.n", "early.place", "late.place"))
    most = F.least(i, j) + 1 + F.least(n - i - 1, m - j - 1)
    differing = reduce(add, (F.bit_count(F.col(f"early.bits{k}").bitwiseXOR(F.col(f"late.bits{k}"))) for k in range(SIGNATURE)))
    fits = ((F.least(n, m) >= F.greatest(n, m) * SIMILARITY) & (most * (1 + SIMILARITY) >= (n + m) * SIMILARITY)
            & (differing * (1 + SIMILARITY) <= (n + m) * (1 - SIMILARITY)))
    return joined.where(fits).select(F.col("early.uid").alias("early_uid"), F.col("late.uid").alias("late_uid")).distinct()


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``uid`` of the late lines of ``pairs`` whose tokens reach the threshold."""
    pairs = saved(pairs, "line-pairs", hashes=True)
    needed = pairs.select(F.explode(F.array("early_uid", "late_uid")).alias("uid")).distinct()
    sets = saved(lines.select("uid", "tokens").join(small(saved(needed, "line-numbers")), "uid", "left_semi"), "line-sets", hashes=True)
    for side in ("early", "late"):
        pairs = pairs.join(sets.select(F.col("uid").alias(f"{side}_uid"), F.col("tokens").alias(f"{side}_tokens")), f"{side}_uid")
    shared = F.size(F.array_intersect("early_tokens", "late_tokens"))
    union = F.size("early_tokens") + F.size("late_tokens") - shared
    return saved(pairs.where(shared >= union * SIMILARITY).select(F.col("late_uid").alias("uid")).distinct(), "resembling")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``lines`` of every row: the numbers, from 0 and in order, of the lines to remove.

    A line goes if an earlier one has the same words or a Jaccard similarity of
    0.75 or more.  Earlier are the lines of texts with a smaller id and those
    before it in its own text; rows without id come first, and rows with equal
    ids follow each other as the table is read.  Of two equal rows only the
    later one so loses its lines.  Lines without words stay.  A null or empty
    text has no lines to remove, and an empty table gives no rows.  Lines and
    texts are compared whole, however long.
    """
    return result_only(lambda: _repeated_lines(docs, id_col, text_col), "lines-to-remove")


def _repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``repeated_lines``, which still read the tables stored on the way."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    every = rows.select("row", "id", F.posexplode_outer(F.split("text", "\n")).alias("line", "words"))
    # The first line stands for its row, so it is stored even if it has no words.
    has_words = F.col("words").rlike(r"\S")
    every = every.where(has_words | (F.coalesce("line", F.lit(0)) == 0))
    every = every.select("row", "id", F.coalesce("line", F.lit(0)).alias("line"), F.when(has_words, _plain(F.col("words"))).alias("plain"))
    every = saved(_with_tokens(every).withColumn("uid", F.monotonically_increasing_id()), "lines", hashes=True)
    lines = every.where("class is not null")
    firsts = lines.groupBy("class").agg(F.min(F.struct("id", "uid")).alias("first")).select("first.uid")
    # Matched by line, not by class, so that the copies of one line are dealt over all tasks.
    copies = saved(lines.select("uid").join(firsts, "uid", "left_anti"), "copied-lines", hashes=True)

    n = F.size("tokens")
    prefix = F.slice(_by_rarity(lines), 1, n - F.ceil(n * SIMILARITY).cast("int") + 1)
    distinct = lines.join(small(copies), "uid", "left_anti")
    # Most tokens occur in one line only, so the shuffle that finds the others carries nothing else of a line.
    # Both sides of the next join read this one shuffle, so both must use all its columns.
    postings = distinct.select("uid", F.posexplode(prefix).alias("place", "token")).repartition("token")
    several = postings.groupBy("token").agg(F.min("uid").alias("uid"), F.max("uid").alias("last_uid"), F.min("place").alias("place"), F.max("place").alias("last_place"))
    several = several.where("uid < last_uid or place < last_place").select("token")
    shared = saved(postings.join(several, "token"), "postings", hashes=True)
    sharing = saved(shared.select("uid").distinct(), "sharing-lines")
    signatures = small(saved(_signatures(lines.join(small(sharing), "uid", "left_semi")), "signatures", hashes=True))
    shared = shared.join(signatures, "uid")
    # The earliest posting of each token; signatures are added after the shuffle that finds it.
    leaders = shared.groupBy("token").agg(F.min(F.struct("id", "uid", "place")).alias("first")).select("token", "first.uid", "first.place").join(signatures, "uid")

    resembling = _similar(_pairs(shared, leaders), lines)
    late = _similar(_pairs(shared.join(resembling, "uid", "left_anti"), shared), lines)
    gone = saved(copies.unionAll(resembling).unionAll(late), "repeated-lines")
    found = every.select("row", "line", "uid").join(small(gone), "uid", "left_semi").groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    return (every.where("line = 0").select("row", "id").join(found, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("lines", F.array().cast("array<int>")).alias("lines")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of the text.

    A document of which no line is left is dropped; one that had no words to
    begin with stays as it is.  All other columns and null texts stay as they are.
    """
    # Stored with the rows, so that the numbers are the same each time they are read.
    rows = saved(docs.withColumn("\0row", F.monotonically_increasing_id()), "numbered-rows")
    numbered = rows.withColumn("\0id", F.struct(F.col(id_col), F.col("\0row")))
    found = repeated_lines(numbered, "\0id", text_col).where(F.size("lines") > 0).select(F.col("\0id")["\0row"].alias("\0row"), F.col("lines").alias("\0lines"))
    # Split before the join, so that no line is split again for each one that stays.
    joined = rows.withColumn("\0all", F.split(text_col, "\n")).drop(text_col).join(found, "\0row", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("\0all") - 1), "\0lines")
    kept = F.when(F.col("\0lines").isNull(), F.col("\0all")).otherwise(F.transform(places, lambda i: F.get("\0all", i)))
    joined = joined.withColumn(text_col, F.array_join(kept, "\n"))
    return joined.where(F.col("\0lines").isNull() | (F.trim(text_col) != "")).select(*docs.columns)
