"""Remove what repeats an earlier place of the corpus byte for byte, over 100 bytes or more.

Every string of 100 bytes that starts somewhere in the corpus is compared with
all others, by sorting suffixes.  Sorting all of them would move each byte a
hundred times, so the strings are first gathered into stretches: neighbouring
strings in which the same 32 bytes have the lowest hash.  Equal strings then
lie at the same place of stretches with the same key, the hash of those bytes.

1. Stretches equal as a whole are told by their hashes; all but the first repeat it.
2. What is left are different stretches with one key: the edges of repeated
   passages.  Their bytes are sent to one place and all their strings sorted:
   multikey quicksort with eight bytes as one character down to a shallow depth,
   then blind tries for what still agrees there.
3. A key with very many different stretches, as at the edge of a passage that a
   third of all texts quote, would fill one task.  Its strings are dealt out one
   by one instead and told by their hashes.

Each task keeps only the first of equal stretches before anything is sent, so
the most common passage costs a row for each task, not for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.storage import saved
from arbor.llm.words import chunks, constants, mix, over_windows, text_bytes

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
SHALLOW = 32  # bytes
CROWDED = 20_000  # different stretches of one key
PIECE_BYTES = 4 << 20
STRETCHES = 1 << 19  # compared with each other before they are sent, from some 20 MB of text
STRINGS = 1 << 20  # sorted at once
LAST_ID = (1 << 63) - 1

PLACE = ["doc", "twin", "start", "n"]
PLACES = "doc long, twin int, start int, n int"
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTES = [constants(256, 41), constants(256, 43)]


@lru_cache(maxsize=2)
def _powers(factor: int) -> np.ndarray:
    """The powers of a number modulo 2^64, one for each byte of a piece."""
    out = np.full(PIECE_BYTES + LENGTH + 1, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """The hash of any stretch of some bytes, from running sums."""

    def __init__(self, raw: np.ndarray, table: int = 0):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[table][raw] * _powers(_STEP)[:len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_BACK)[:len(self.sums)][starts])


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, offset in it, bytes, bounds of the texts in them); a long text comes in overlapping pieces."""
    for row, part in chunks(texts, PIECE_BYTES):
        raw, bounds = text_bytes(part)
        if len(raw) <= PIECE_BYTES:
            yield row, 0, raw, bounds
        else:
            for offset in range(0, len(raw), PIECE_BYTES):
                piece = raw[offset:offset + PIECE_BYTES + LENGTH - 1]
                yield row, offset, piece, np.array([0, len(piece)])


def _stretches(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, content, start, n) of all stretches: ``n`` strings that start from ``start`` on."""
    if len(raw) < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = _Hashes(raw)
    grams = hashes.of(slice(0, len(raw) - GRAM + 1), slice(GRAM, len(raw) + 1))
    # The first place of the lowest hash, whose upper half decides.
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    lowest = over_windows(ranked, WINDOW, np.minimum, (1 << 64) - 1) & np.uint64((1 << 32) - 1)
    within = np.zeros(len(lowest) + 1, np.int32)
    long = np.diff(bounds) >= LENGTH
    within[bounds[:-1][long]] += 1
    within[bounds[1:][long] - LENGTH + 1] -= 1
    within = np.cumsum(within[:-1]) > 0
    changes = np.flatnonzero((lowest[1:] != lowest[:-1]) | (within[1:] != within[:-1])) + 1
    starts, ends = np.append(0, changes), np.append(changes, len(lowest))
    starts, ends = starts[within[starts]], ends[within[starts]]
    content = hashes.of(starts, ends + LENGTH - 1) + (ends - starts).astype(np.uint64)
    return grams[lowest[starts].astype(np.int64)], mix(content), starts, ends - starts


def _joined(starts: np.ndarray, n: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and new ``n`` after neighbours that follow on each other, where ``same``, become one."""
    first = np.flatnonzero(np.append(True, ~(same & (starts[1:] == starts[:-1] + n[:-1])))[:len(starts)])
    return first, np.add.reduceat(n, first) if len(first) else n


def _sent(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The first of equal stretches with their hashes; all others as repeats, without ``content``."""
    key, content, doc, twin, start, n = map(np.concatenate, zip(*rows))
    order = np.lexsort((start, twin, doc, content, key))
    key, content, doc, twin, start, n = (c[order] for c in (key, content, doc, twin, start, n))
    first = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))[:len(key)]
    of = np.flatnonzero(first)[np.cumsum(first) - 1]
    # A row given twice does not repeat itself.
    late = np.flatnonzero((doc != doc[of]) | (twin != twin[of]) | (start != start[of]))
    late = late[np.lexsort((start[late], twin[late], doc[late]))]
    a, b = late[:-1], late[1:]
    head, counts = _joined(start[late], n[late], (doc[a] == doc[b]) & (twin[a] == twin[b]))
    # Sent in the order of the texts, in which neighbours compress well.
    late, kept = late[head], np.flatnonzero(first)
    kept = kept[np.argsort(order[kept])]
    both = np.concatenate([kept, late])
    columns = [np.where(np.arange(len(both)) < len(kept), key[both], mix(doc[both].astype(np.uint64))).view(np.int64),
               pa.array(content[both].view(np.int64), mask=np.arange(len(both)) >= len(kept)),
               doc[both], twin[both], start[both].astype(np.int32), np.concatenate([n[kept], counts]).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", *PLACE])


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, waiting = [], 0
    for batch in batches:
        docs, twins = batch["doc"].to_numpy(), batch["twin"].to_numpy()
        for row, offset, raw, bounds in _pieces(batch["text"]):
            key, content, start, n = _stretches(raw, bounds)
            text = np.searchsorted(bounds, start, side="right") - 1
            rows.append((key, content, docs[row + text], twins[row + text], start - bounds[text] + offset, n))
            waiting += len(key)
            if waiting >= STRETCHES:
                yield _sent(rows)
                rows, waiting = [], 0
    if waiting:
        yield _sent(rows)


def _compared(stretches: DataFrame) -> DataFrame:
    """Places with ``others``: null where they repeat an earlier one, else how many stretches share the ``key``.

    Places whose key belongs to them alone are left out.
    """
    of_key = Window.partitionBy("key")
    identity = F.struct("doc", "twin", "start")
    before = F.lag(F.struct("content", identity.alias("place"))).over(of_key.orderBy("content", "doc", "twin", "start"))
    rows = stretches.withColumn("before", before)
    known = F.col("before.content").eqNullSafe(F.col("content")) & F.col("before").isNotNull()
    again = known & (F.col("before.place") == identity)
    rows = rows.where(F.col("content").isNull() | ~again).withColumn("late", F.col("content").isNull() | known).drop("before")
    rows = rows.withColumn("others", F.when(~F.col("late"), F.sum(F.when(F.col("late"), 0).otherwise(1)).over(of_key)))
    return rows.where("late or others > 1").select("key", *PLACE, "others")


def _with_texts(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``texts`` with their ``places``, met by shuffling both at every size."""
    listed = places.groupBy("doc", "twin").agg(F.collect_list(F.struct(*[c for c in places.columns if c not in ("doc", "twin")])).alias("places"))
    return texts.join(listed.hint("merge"), ["doc", "twin"], how)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each place in ``places``."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for i in range(len(batch)):
            places = batch["places"][i].values
            text, n = texts[i].as_buffer(), len(places)
            start, length = places.field("start").to_numpy(), places.field("n").to_numpy() + LENGTH - 1
            view = memoryview(text)
            found = pa.array([bytes(view[s:s + k]) for s, k in zip(start.tolist(), length.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [places.field("key"), pa.array(np.full(n, batch["doc"][i].as_py())), pa.array(np.full(n, batch["twin"][i].as_py(), np.int32)),
                 places.field("start"), places.field("n"), found], ["key", *PLACE, "bytes"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the given stretches as a stretch of its own, told by two hashes."""
    rows, waiting = [], 0
    for batch in batches:
        doc, twin, start, n = (batch[c].to_numpy() for c in PLACE)
        for row, part in chunks_of_bytes(batch["bytes"]):
            raw, bounds = part
            count = n[row:row + len(bounds) - 1]
            owner = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = bounds[owner] + nth
            one, two = (_Hashes(raw, table).of(at, at + LENGTH) for table in (0, 1))
            owner += row
            rows.append((one, two, doc[owner], twin[owner], start[owner] + nth, np.ones(len(owner), np.int64)))
            waiting += len(owner)
            if waiting >= STRETCHES:
                yield _sent(rows)
                rows, waiting = [], 0
    if waiting:
        yield _sent(rows)


def chunks_of_bytes(column: pa.Array) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """(first row, (bytes, bounds)) of a column of short byte strings."""
    column = column.cast(pa.large_binary())
    for row in range(0, len(column), PIECE_BYTES // (2 * LENGTH)):
        yield row, text_bytes(column.slice(row, PIECE_BYTES // (2 * LENGTH)))


def sort_suffixes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): ``starts`` by the 100 bytes that follow them, and a number for each distinct string, in that order."""
    letters = np.append(raw, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):  # eight bytes, the first one highest, as one character
        letters = (letters[:-width] << np.uint64(8 * width)) | letters[width:]
    depths = np.append(np.arange(0, LENGTH - 8, 8), LENGTH - 8)
    order = np.argsort(letters[starts], kind="stable")
    group = np.cumsum(np.append(False, np.diff(letters[starts[order]]) != 0))

    def split(rows: np.ndarray, characters: np.ndarray) -> None:
        """Order ``rows``, which hold whole groups, by one more character and part the groups."""
        own = group[rows]
        by = np.lexsort((characters, own))
        order[rows], characters = order[rows][by], characters[by]
        new = np.zeros(len(group), np.int64)
        new[rows[1:]] = (own[1:] == own[:-1]) & (characters[1:] != characters[:-1])
        group[:] += np.cumsum(new)

    def crowded() -> np.ndarray:
        same = group[1:] == group[:-1]
        return np.flatnonzero(np.append(same, False) | np.append(False, same))

    for depth in depths[1:SHALLOW // 8]:
        rows = crowded()
        if not len(rows):
            return order, group
        split(rows, letters[starts[order[rows]] + depth])
    # Blind tries, all at once: a node skips the characters that all its strings
    # share and branches on the first one that tells some of them apart.
    rows = crowded()
    while len(rows):
        own, at = group[rows], starts[order[rows]]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        branch = np.full(len(heads), len(depths))
        for level in range(len(depths) - 1, SHALLOW // 8 - 1, -1):
            character = letters[at + depths[level]]
            differs = np.append(False, (character[1:] != character[:-1]) & (own[1:] == own[:-1]))
            branch[np.logical_or.reduceat(differs, heads)] = level
        level = np.repeat(branch, np.diff(np.append(heads, len(rows))))
        open_rows = level < len(depths)  # the others hold one string only
        rows, at, level = rows[open_rows], at[open_rows], level[open_rows]
        if len(rows):
            split(rows, letters[at + depths[level]])
            same = group[rows]
            beside = (same[1:] == same[:-1])
            rows = rows[np.append(beside, False) | np.append(False, beside)]
    return order, group


def _repeats(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The strings of the given stretches that repeat an earlier one."""
    table = pa.Table.from_batches(rows).combine_chunks()
    doc, twin, start, n = (table[c].to_numpy() for c in PLACE)
    raw, bounds = text_bytes(table["bytes"].combine_chunks().cast(pa.large_binary()))
    owner = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    order, group = sort_suffixes(raw, bounds[owner] + nth)
    doc, twin, start = doc[owner][order], twin[owner][order], (start[owner] + nth)[order]
    by = np.lexsort((start, twin, doc, group))
    doc, twin, start = doc[by], twin[by], start[by]
    of = np.flatnonzero(np.append(True, np.diff(group) != 0))[group]
    late = np.flatnonzero((doc != doc[of]) | (twin != twin[of]) | (start != start[of]))
    late = late[np.lexsort((start[late], twin[late], doc[late]))]
    a, b = late[:-1], late[1:]
    head, counts = _joined(start[late], np.ones(len(late), np.int64), (doc[a] == doc[b]) & (twin[a] == twin[b]))
    late = late[head]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[late], twin[late], start[late].astype(np.int32), counts.astype(np.int32))], PLACE)


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the strings of stretches that come in order of their keys, some whole keys at a time."""
    waiting: list[pa.RecordBatch] = []
    strings = 0
    for batch in batches:
        key, sizes = batch["key"].to_numpy(), np.cumsum(batch["n"].to_numpy())
        done = 0
        for end in (np.flatnonzero(np.diff(key)) + 1).tolist() if len(key) else []:
            if strings + sizes[end - 1] - (sizes[done - 1] if done else 0) >= STRINGS:
                yield _repeats([*waiting, batch.slice(done, end - done)])
                waiting, strings, done = [], 0, end
        waiting.append(batch.slice(done))
        strings += int(sizes[-1] - (sizes[done - 1] if done else 0)) if len(key) else 0
    if strings:
        yield _repeats(waiting)


def repeated_places(texts: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc, twin, start, n): ``n`` strings of 100 bytes from ``start`` on that also start earlier.

    ``texts`` has ``doc``, ``twin``, which tells texts of one ``doc`` apart, and ``text``.
    """
    stretches = texts.mapInArrow(_all_stretches, f"key long, content long, {PLACES}")
    found = saved(_compared(stretches), "stretches", hashes=True)
    edges = found.where("others is not null")
    cut = _with_texts(texts, edges.select("key", *PLACE, "others"), "inner")

    def those(condition: str) -> DataFrame:
        chosen = cut.withColumn("places", F.expr(f"filter(places, p -> p.{condition})")).where(F.size("places") > 0)
        return chosen.mapInArrow(_cut, f"key long, {PLACES}, bytes binary")

    results = [found.where("others is null").select(*PLACE)]
    results.append(those(f"others <= {crowded}").repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_out, PLACES))
    if not edges.where(F.col("others") > crowded).isEmpty():
        single = those(f"others > {crowded}").mapInArrow(_single_strings, f"key long, content long, {PLACES}")
        results.append(_compared(single).where("others is null").select(*PLACE))
    places = results[0]
    for more in results[1:]:
        places = places.unionAll(more)
    return saved(places, "repeated-places", hashes=True)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans, kept = batch["text"].cast(pa.large_binary()), [], []
        for text, places in zip(texts, batch["places"]):
            text, own, rest, at = text.as_py(), [], [], 0
            if places.is_valid:
                start, n = (places.values.field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                by = np.argsort(start, kind="stable")
                start, ends = start[by], np.maximum.accumulate((start + n)[by] + LENGTH - 1)
                heads = np.flatnonzero(np.append(True, start[1:] > ends[:-1]))
                own = list(zip(start[heads].tolist(), ends[np.append(heads[1:], len(ends)) - 1].tolist()))
            for start, end in own:
                rest.append(text[at:start])
                at = end
            kept.append(b"".join([*rest, text[at:]]) if own else text)
            spans.append([{"start": s, "end": e} for s, e in own])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["id", "spans", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """The id of every row, the ``spans`` of bytes (end exclusive) to remove, and the bytes ``kept``.

    A byte goes if it lies in 100 bytes that also start earlier: in a text with
    a smaller id, or before in the same text.  All strings are judged on the
    texts as given.  A cut may fall inside a character, so ``kept`` is binary.

    Ids are whole numbers; rows without one come last.  A null text counts as
    empty, and texts under 100 bytes stay whole.  Different texts with one id
    are taken in the order of their hashes; equal rows count as one text and
    get the same result.  Texts are never cut short, however long.  An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"), text.alias("text"))
    rows = rows.withColumn("twin", F.xxhash64("text").bitwiseAND((1 << 31) - 1).cast("int"))
    places = repeated_places(rows.select("doc", "twin", "text"), crowded)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, spans array<struct<start: long, end: long>>, kept binary"
    found = _with_texts(rows, places, "left")
    return found.select("id", "text", "places").mapInArrow(_kept, schema).withColumnRenamed("id", id_col)
