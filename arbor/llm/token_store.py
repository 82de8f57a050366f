"""Token ids of documents in binary shard files with a keyed index.

Shards hold the documents in ascending key order.  A shard file is

    8 bytes   "TOKSHRD1"
    6 x u64   task, shard within the task, documents, documents without key,
              ids, bytes per id (2 or 4)
    index     a minimal perfect hash of the keys (see ``PerfectHash``), then for
              each of its slots a fingerprint (u32) and the document's place (u32)
    i64 each  the keys in order (0 where there is none)
    u64 each  where each document's ids start, and the end
    payload   the ids, raw
    newline

in little-endian order.  A key is found in constant time: its hash gives the
slot, the fingerprint tells a stored key from a foreign one, and the place
gives the ids.  Spark's own writer commits the files, so a task that is run
again leaves no half-written shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.llm.encoding import encoder
from arbor.llm.storage import saved
from arbor.llm.words import constants, mix

MAGIC = b"TOKSHRD1"
SHARD_BYTES = 16 << 20
LEVEL_SEEDS = constants(256, 31)
SPACE = 1.6  # positions per key on each level of the hash


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Level by level, keys that alone hit a position of a bit array set its bit;
    the others go on to the next level.  A key's number is the count of bits
    set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        total = 0
        for bits in levels:
            self.ranks.append(total + np.cumsum(bits, dtype=np.int64) - bits)
            total += int(bits.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ LEVEL_SEEDS[level]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = int(len(keys) * SPACE) // 8 * 8 + 8
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some keys that were not built in, any number for the others."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._place(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.ranks[level][at[hit]]
            left = left[~hit]
        return out

    def dump(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u4").tobytes()
        return sizes + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def load(cls, data: memoryview) -> tuple[PerfectHash, int]:
        """The hash and the number of bytes it took."""
        count = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u4", count, 4).tolist()
        at, levels = 4 + 4 * count, []
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, size // 8, at)).astype(bool))
            at += size // 8
        return cls(levels), at


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ LEVEL_SEEDS[-1]) >> np.uint64(32)).astype("<u4")


def dump_shard(task: int, number: int, keys: list[int | None], documents: list[bytes]) -> bytes:
    """The bytes of a shard; ``keys`` ascend with missing ones first, ``documents`` hold 32-bit ids."""
    missing = sum(k is None for k in keys)
    known = np.array([0 if k is None else k for k in keys], "<i8")
    distinct, place = np.unique(known[missing:], return_index=True)
    distinct = distinct.view(np.uint64)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    prints, places = np.empty(len(slots), "<u4"), np.empty(len(slots), "<u4")
    prints[slots], places[slots] = fingerprints(distinct), place + missing
    ids = np.frombuffer(b"".join(documents), "<u4")
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    starts = np.cumsum([0, *(len(d) // 4 for d in documents)]).astype("<u8")
    head = np.array([task, number, len(keys), missing, len(ids), width], "<u8").tobytes()
    return b"".join([MAGIC, head, index.dump(), prints.tobytes(), places.tobytes(), known.tobytes(),
                     starts.tobytes(), ids.astype(f"<u{width}").tobytes()])


class Shard:
    """A shard's parts, read from its bytes."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        if view[:8] != MAGIC:
            raise ValueError("not a token shard")
        self.task, self.number, self.documents, self.missing, n_ids, width = np.frombuffer(view, "<u8", 6, 8).tolist()
        self.index, at = PerfectHash.load(view[56:])
        at += 56
        slots = sum(int(bits.sum()) for bits in self.index.levels)
        parts = []
        for kind, count in (("<u4", slots), ("<u4", slots), ("<i8", self.documents), ("<u8", self.documents + 1), (f"<u{width}", n_ids)):
            parts.append(np.frombuffer(view, kind, count, at))
            at += parts[-1].nbytes
        self.prints, self.places, self.keys, starts, self.ids = parts
        self.starts = starts.astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of the first document with each key, -1 where there is none."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slot = self.index.slots(keys)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == fingerprints(keys[known])
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.places[slot[known]]
        return out


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the shards to the new folder ``path``.

    A document is its text's ids (null text: none) followed by ``end_id``.
    Keys are integers.  Rows that repeat a key are all stored, and the index
    leads to the first; rows without a key are stored before all others.
    """
    def run(batches):
        coder, task, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        keys, documents, size = [], [], 0
        for part in batches:
            for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                keys.append(key)
                documents.append(coder.encode(text.as_py()) + end)
                size += len(documents[-1])
                if size >= 2 * SHARD_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([dump_shard(task, number, keys, documents)], pa.binary())], ["value"])
                    keys, documents, size, number = [], [], 0, number + 1
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([dump_shard(task, number, keys, documents)], pa.binary())], ["value"])

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))  # the text writer puts down the bytes as they are
     .write.option("maxRecordsPerFile", 1).text(path))


SCANNED = "key long, task long, shard long, start long, n_tokens long, ids binary"


def _rows(shard: Shard, places: np.ndarray) -> pa.RecordBatch:
    starts, ends = shard.starts[places], shard.starts[places + 1]
    ids = shard.ids.astype("<u4").tobytes()
    return pa.RecordBatch.from_arrays([
        pa.array(shard.keys[places], pa.int64(), mask=places < shard.missing),
        pa.array(np.full(len(places), shard.task), pa.int64()), pa.array(np.full(len(places), shard.number), pa.int64()),
        pa.array(starts), pa.array(ends - starts),
        pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
        names=["key", "task", "shard", "start", "n_tokens", "ids"])


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: key, task, shard, start within the shard, n_tokens and ids (32-bit little-endian).

    Documents are reached through each shard's index; rows that repeat a key
    follow the one that the index leads to.
    """
    def run(batches):
        for part in batches:
            for content in part.column(0):
                shard = Shard(content.as_buffer())
                places = np.arange(shard.documents)
                keyed = shard.keys[shard.missing:]
                first = np.searchsorted(keyed, keyed)
                places[shard.missing:] = shard.find(keyed) + np.arange(len(keyed)) - first
                yield _rows(shard, places)

    return _shards(spark, path).mapInArrow(run, SCANNED)


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The documents stored under ``keys`` (a list that fits in each task), as ``read_store`` returns them."""
    wanted = np.unique(np.array(keys, np.int64))

    def run(batches):
        for part in batches:
            for content in part.column(0):
                shard = Shard(content.as_buffer())
                places = shard.find(wanted)
                yield _rows(shard, places[places >= 0])

    return _shards(spark, path).mapInArrow(run, SCANNED)


def document_positions(stored: DataFrame) -> DataFrame:
    """key, start (ids of all documents before it), n_tokens and ids_crc32 of rows from ``read_store``."""
    rows = saved(stored.select("key", "task", "shard", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-positions")
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (rows.groupBy("task", "shard").agg(F.sum("n_tokens").alias("ids"))
              .select("task", "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")))
    return (rows.join(shards, ["task", "shard"])
            .select("key", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
