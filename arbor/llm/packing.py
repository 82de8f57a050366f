"""Pack the token ids of documents into training sequences of a fixed capacity.

Minimum bin slack: each sequence starts with the longest waiting piece; a
subset-sum table over the waiting lengths, kept as the bits of one integer,
then finds the set of lengths that fills the rest best, and walking the table
back gives how many pieces of each length to take.  The same recipe is used
again while the lengths last.  A piece is cut only where no set fits exactly,
and where a document is longer than a whole sequence.

Each task packs its own documents with a bounded number of waiting tokens, so
nothing is shuffled and memory does not grow with the input.  A task leaves at
most one sequence that is not full.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.encoding import encoder

CAPACITY = 4096
# Tokens that wait in a task before sequences are filled.
WAITING_TOKENS = 4 << 20
OUT_BYTES = 4 << 20


def best_fill(counts: dict[int, int], room: int) -> Counter:
    """How many pieces of each length fill ``room`` best, at most ``counts`` of each."""
    if counts.get(room, 0) > 0:
        return Counter({room: 1})
    fitting = sorted((n for n, c in counts.items() if c > 0 and n <= room), reverse=True)
    small = [n for n in fitting if 2 * n <= room]
    order = small + fitting[:len(fitting) - len(small)]
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in order:
        for _ in range(min(counts[length], room // length)):
            grown = reach | (reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
            if reach >> room:
                break
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return taken


class _Packer:
    """Waiting pieces of one task; a piece is (document row, start, ids)."""

    def __init__(self, capacity: int):
        self.capacity, self.waiting, self.tokens, self.sequence = capacity, defaultdict(list), 0, 0

    def add(self, piece: tuple) -> None:
        self.waiting[len(piece[2]) // 4].append(piece)
        self.tokens += len(piece[2]) // 4

    def take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for row, start, ids in pieces:
            yield row, start, ids, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def pack(self, until: int) -> Iterator[tuple]:
        """Fill sequences until at most ``until`` tokens wait."""
        while self.tokens > until:
            longest = max(self.waiting)
            counts = {n: len(p) for n, p in self.waiting.items()}
            counts[longest] -= 1
            recipe = Counter({longest: 1})
            if longest < self.capacity:
                recipe += best_fill(counts, self.capacity - longest)
            slack = self.capacity - sum(n * c for n, c in recipe.items())
            repeats = 1 if slack else min(len(self.waiting[n]) // c for n, c in recipe.items())
            for _ in range(repeats):
                if self.tokens <= until:
                    break
                pieces = [self.take(n) for n, c in recipe.items() for _ in range(c)]
                if slack and self.waiting:  # no set fits exactly: cut the longest piece left
                    row, start, ids = self.take(max(self.waiting))
                    pieces.append((row, start, ids[:4 * slack]))
                    if len(ids) > 4 * slack:
                        self.add((row, start + slack, ids[4 * slack:]))
                yield from self.emit(pieces)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id column, start, length, ids, doc_tokens, sequence_id and offset.

    A document is its text's ids (null text: none) followed by ``end_id``;
    ``start`` counts its ids before the piece and ``doc_tokens`` all of them.
    ``ids`` holds little-endian 32-bit integers.  Rows with a null or repeated
    id are packed like any other; further columns are ignored.  An empty table
    gives no rows.
    """
    key = docs.schema[id_col]
    schema = T.StructType([
        T.StructField(id_col, key.dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = end_id.to_bytes(4, "little")

    def run(batches):
        coder, packer = encoder(tokenizer), _Packer(capacity)
        first = TaskContext.get().partitionId() << 33
        kind, rows, size = None, [], 0

        def batch():
            keys, starts, ids, totals, sequences, offsets = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()),
                 pa.array(offsets, pa.int64())], names=schema.names)

        def full(pieces):
            nonlocal size
            for (doc, total), start, ids, sequence, offset in pieces:
                rows.append((doc, start, ids, total, first + sequence, offset))
                size += len(ids)
                if size >= OUT_BYTES:
                    yield batch()
                    rows.clear()
                    size = 0

        for part in batches:
            kind = part.schema.field(0).type
            for doc, text in zip(part.column(0), part.column(1)):
                ids = coder.encode(text.as_py()) + end
                total = len(ids) // 4
                row = (doc.as_py(), total)
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    yield from full(packer.emit([(row, start, ids[4 * start:4 * (start + capacity)])]))
                if total > whole:
                    packer.add((row, whole, ids[4 * whole:]))
                if packer.tokens > WAITING_TOKENS:
                    yield from full(packer.pack(WAITING_TOKENS // 2))
        yield from full(packer.pack(0))
        if rows:
            yield batch()

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
