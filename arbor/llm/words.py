"""Hash the words and word shingles of whole Arrow columns with numpy.

A word is a maximal run of bytes other than blank, tab, LF, VT, FF and CR;
A-Z count as a-z.  Texts are read from the Arrow buffers as bytes, so no
Python object is made per word.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SHINGLE = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def over_windows(values: np.ndarray, size: int, least_or_most: np.ufunc, filler: int) -> np.ndarray:
    """The minimum or maximum of every ``size`` neighbouring values, from running ones within blocks."""
    blocks = np.append(values, np.full(-len(values) % size, filler, values.dtype)).reshape(-1, size)
    ahead = least_or_most.accumulate(blocks, axis=1).ravel()
    behind = least_or_most.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least_or_most(behind[:len(values) - size + 1], ahead[size - 1:len(values)])


_BYTE = constants(256, 11)
_STEP = constants(SHINGLE, 23)


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) of a string column, each slice about ``max_bytes`` or one longer text.

    Null becomes the empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield row, column.slice(row, stop - row)
        row = stop
    # Otherwise idle workers hold on to the memory of earlier batches.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without nulls, and each text's start and end in them."""
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data is not None and len(data) else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, index of each text's first word plus the end, byte offset of each word)."""
    raw, bounds = text_bytes(texts)
    raw = _LOWER[raw]
    inside = _IS_WORD[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < len(raw)]
    begins[opening] |= inside[opening]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), offsets, starts
    letters = raw[inside]
    first = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    size = 1 << int(max(64, lengths.max()) - 1).bit_length()
    hashes = np.add.reduceat(_BYTE[letters] * _powers(size)[place], first)
    return mix(hashes + lengths.astype(np.uint64)), offsets, starts


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each text one after another, each text's start plus the end).

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, offsets, _ = hash_words(texts)
    counts = np.diff(offsets)
    n = max(len(words) - SHINGLE + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        rolled += words[i:i + n] * _STEP[i]
    rolled = mix(rolled)
    sets = []
    for start, count in zip(offsets[:-1].tolist(), counts.tolist()):
        if count >= SHINGLE:
            own = np.sort(rolled[start:start + count - SHINGLE + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif count:
            sets.append(mix((words[start:start + count] * _STEP[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.empty(0, np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), ends
