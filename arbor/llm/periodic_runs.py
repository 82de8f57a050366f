"""Find the stretches of a text that repeat one sequence of words at least four times in a row.

Periods up to eight words are found by comparing the text with itself at each
of these distances.  Longer ones fall into scales, each reaching to twice the
periods of the one before.  At a scale of L words every window of L/2 places
picks those where the hash of the next L words is lowest.  Inside a run whose
period is between L/2 and L two windows a period apart hold the same words,
so their picks lie exactly a period apart; as L words are at least one period,
they occur nowhere in between.  Each pair of neighbouring picks of equal words
at a distance that suits the scale is extended on the words themselves.

Texts are worked on many at a time, as one sequence of numbers with a number
of its own between any two, so that no run crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.words import chunks, constants, mix, over_windows

REPEATS = 4
SHORTEST = 6  # words
DIRECT = 8  # the longest period that is looked for at its own distance

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_FACTORS = constants(64, 37)


class _Numbers(dict):
    """A number for each distinct word, given when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _picked(grams: np.ndarray, size: int) -> np.ndarray:
    """The places that hold the lowest value of some window of ``size`` places."""
    lowest = over_windows(grams, size, np.minimum, (1 << 64) - 1)
    edge = np.zeros(size - 1, np.uint64)
    highest = over_windows(np.concatenate([edge, lowest, edge]), size, np.maximum, 0)
    return np.flatnonzero(highest == grams)


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, or back from it, equal the word ``lag`` places later."""
    limit = len(words) - lag - at if step > 0 else at + 1
    done, size = 0, 64
    while done < limit:
        size = min(2 * size, limit - done)
        low = at + done if step > 0 else at - done - size + 1
        same = words[low:low + size] == words[low + lag:low + lag + size]
        if not same.all():
            return done + int(np.argmin(same[::step]))
        done += size
    return done


def _at_distance(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the long enough stretches whose words recur ``lag`` places later."""
    places = np.flatnonzero(words[lag:] == words[:-lag])
    if not len(places):
        return
    breaks = np.flatnonzero(np.diff(places) > 1)
    starts, ends = places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)] + 1 + lag
    enough = ends - starts >= max(SHORTEST, REPEATS * lag)
    yield from zip(starts[enough].tolist(), ends[enough].tolist())


def _has_shorter_period(words: np.ndarray, start: int, end: int, period: int) -> bool:
    """Whether the stretch repeats within its period; only a divisor of the period can do so."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        while rest % factor == 0:
            rest //= factor
        shorter = period // factor
        if np.array_equal(words[start:end - shorter], words[start + shorter:end]):
            return True
    return False


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in a sequence of numbers, none of them over ``longest`` words."""
    found = [(s, e, lag) for lag in range(1, min(DIRECT, len(words) - 1) + 1) for s, e in _at_distance(words, lag)]
    grams, size = mix(words.astype(np.uint64) * _FACTORS[0]), 1
    while 2 * size < longest:
        if size > DIRECT:
            picked = _picked(grams, size // 2)
            picked = picked[np.argsort(grams[picked], kind="stable")]
            keys, distances = grams[picked], np.diff(picked)
            near = np.flatnonzero((keys[1:] == keys[:-1]) & (distances > size // 2) & (distances <= size))
            reached: dict[int, int] = {}
            for at, period in sorted(zip(picked[near].tolist(), distances[near].tolist())):
                if at < reached.get(period, 0):
                    continue
                after = _reach(words, at, period, 1)
                if after:
                    start, end = at + 1 - _reach(words, at, period, -1), at + after + period
                    reached[period] = end - period
                    if end - start >= REPEATS * period:
                        found.append((start, end, period))
        grams = grams[:-size] * _FACTORS[size.bit_length()] + grams[size:]
        grams ^= grams >> np.uint64(29)
        size *= 2
    return [run for run in found if not _has_shorter_period(words, *run)]


def _runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repetitions."""
    numbers = _Numbers()
    split = [text.encode().split() for text in texts.to_pylist()]
    starts = np.cumsum([0] + [len(words) + 1 for words in split])
    sequence = np.empty(starts[-1], np.int64)
    for i, words in enumerate(split):
        sequence[starts[i]:starts[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        sequence[starts[i + 1] - 1] = -1 - i
    runs = np.array(sorted(find_runs(sequence, max(map(len, split)))), np.int64).reshape(-1, 3)
    owners = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for i in np.unique(owners).tolist():
        kept = np.ones(len(split[i]), bool)
        for start, end, period in runs[owners == i].tolist():
            kept[start + period - starts[i]:end - starts[i]] = False
        split[i] = [split[i][k] for k in np.flatnonzero(kept).tolist()]
    columns = [runs[:, 0] - starts[owners], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = np.searchsorted(owners, np.arange(len(split) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``runs`` and ``collapsed`` text of every row.

    A run is a stretch of at least six words in which each word equals the one
    a period later, with room for four periods, that can be extended on neither
    side.  Runs are given by first word (from 0), length and shortest period,
    in that order.  ``collapsed`` has the words that no run holds after its
    first period, with one blank between them.  Words are what lies between
    blanks, tabs and line ends; case counts.

    Each row stands alone, so repeated rows and null ids get their own result.
    A null or empty text has no runs.  Texts are never cut, however long; a
    task holds the words of 2 MB of text, or of one longer text.  An empty
    table gives no rows.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def run(batches):
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, len(texts)), *_runs_of_texts(texts)], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
