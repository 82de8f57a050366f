"""Document quality by a vote of the most similar labelled documents.

Terms describe how a text is written, not its words: runs of lower case, upper
case, digits, blanks and single punctuation marks, three runs at a time, and
how often words repeat.  Their TF-IDF vectors are projected on the main
directions of the labelled sample.  Every document is compared with every
labelled one by the cosine of these latent vectors, in blocks, and the nearest
vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.labelled import sample
from arbor.llm.words import chunks, hash_words, mix, text_bytes

TERMS = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
# Labelled documents that are kept for the vote, at most; their vectors take 1 MB.
LABELLED_ROWS = 8000
_LAGS = (1, 2, 3)

# Kinds of bytes: each ASCII punctuation mark, digit and white space its own kind; letters by case.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def _bucket(x: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(x, 1)).astype(np.int64)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of the hashed terms of each text (a large_string array without nulls)."""
    raw, bounds = text_bytes(texts)
    n = len(texts)
    kinds = _KIND[raw]
    change = np.ones(len(raw), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[bounds[:-1][bounds[:-1] < len(raw)]] = True
    starts = np.flatnonzero(change)
    owner = np.searchsorted(bounds[1:], starts, side="right")
    lengths = np.diff(np.append(starts, len(raw)))
    runs = kinds[starts].astype(np.uint64) * np.uint64(64) + np.minimum(_bucket(lengths), 5).astype(np.uint64)
    terms, owners = [], []
    if len(runs) > 2:
        inside = owner[2:] == owner[:-2]
        triple = mix(runs[:-2] * np.uint64(1 << 28) + runs[1:-1] * np.uint64(1 << 14) + runs[2:])
        terms.append((triple % np.uint64(TERMS - 64)).astype(np.int64)[inside])
        owners.append(owner[2:][inside])
    words, offsets, _ = hash_words(texts)
    of = np.repeat(np.arange(n), np.diff(offsets))
    for lag in _LAGS:
        if len(words) > lag:
            same = (words[lag:] == words[:-lag]) & (of[lag:] == of[:-lag])
            terms.append(np.full(int(same.sum()), TERMS - lag))
            owners.append(of[lag:][same])
    flat = np.concatenate(owners) * TERMS + np.concatenate(terms) if terms else np.empty(0, np.int64)
    counts = np.bincount(flat, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end > start:  # how much of the text is words seen before in it
            share = len(np.unique(words[start:end])) / (end - start)
            counts[row, TERMS - 64 + min(int(share * 16), 15)] = 8 * min(end - start, 8)
    return counts


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """How many of all documents have each term, and how many documents there are."""
    def run(batches):
        total, n = np.zeros(TERMS, np.int64), 0
        for part in batches:
            for _, texts in chunks(part.column(0)):
                total += (term_counts(texts) > 0).sum(axis=0)
                n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(np.append(total, n))], ["term", "n"])

    sums = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    out = np.zeros(TERMS + 1, np.int64)
    for term, n in sums.collect():
        out[term] = n
    return out[:-1], int(out[-1])


@dataclass
class QualityModel:
    weights: np.ndarray  # inverse document frequency of each term
    basis: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # latent vectors of the labelled documents, of length 1
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
        vectors = weighted @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pa.Array) -> np.ndarray:
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if len(self.labels) == 0:
            return np.full(len(texts), prior)
        near = self.latent(term_counts(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-300), prior).clip(0, 1)


def fit_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text", most: int = LABELLED_ROWS) -> QualityModel:
    """Term weights from all ``docs``; directions and votes from ``labelled`` (text, label), about ``most`` of them."""
    def run(batches):
        for part in batches:
            for row, texts in chunks(part.column(0)):
                counts = term_counts(texts).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column(1).slice(row, len(texts)), pa.array([x.tobytes() for x in counts], pa.binary())], ["label", "counts"])

    seen, n = document_frequencies(docs, text_col)
    rows = sample(labelled, most).select("text", "label").mapInArrow(run, "label int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    model = QualityModel(np.log((n + 1) / (seen + 1)).astype(np.float32) + 0.1, np.eye(TERMS, DIMENSIONS, dtype=np.float32),
                         np.empty((0, DIMENSIONS), np.float32), np.asarray(rows["label"].to_numpy(), np.float64))
    if len(counts):
        weighted = np.log1p(np.nan_to_num(counts, posinf=6e4)) * model.weights
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
        sketch = np.random.default_rng(7).standard_normal((TERMS, 2 * DIMENSIONS)).astype(np.float32)
        for _ in range(3):  # randomised SVD: the range of A'A, refined by power iterations
            sketch, _ = np.linalg.qr(weighted.T @ (weighted @ sketch))
        turn = np.linalg.svd(weighted @ sketch, full_matrices=False)[2]
        model.basis = np.ascontiguousarray((sketch @ turn.T)[:, :DIMENSIONS])
        model.vectors = model.latent(np.nan_to_num(counts, posinf=6e4))
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` from 0 to 1, higher for better texts.

    Null counts as the empty text; empty texts are scored like any other.
    Rows with null or repeated ids each get their score, further columns are
    ignored, and a model without labelled rows gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in batches:
            for row, texts in chunks(part.column(1), 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0).slice(row, len(texts)), pa.array(np.concatenate(
                    [shared.value.score(texts.slice(i, 1000)) for i in range(0, len(texts), 1000)]))], [id_col, "score"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
