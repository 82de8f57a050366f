"""Toxicity by a weighted finite-state grammar over clauses.

Each word belongs to a class: insult, harm, intent, target, negation, report
or none.  Small transducers read the classes of a clause: insults and threats
give weight, a target nearby raises it, a negation just before lowers it, and
so does reported speech.  Run as one composed machine they score each clause,
so the same word counts differently in "you idiot" and "he never said idiot".
A logistic model turns a document's clause scores into a probability.

The insult class starts from a short list and learns further words and word
stems, in any language, from labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.labelled import sample
from arbor.llm.storage import saved

INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, OTHER = range(7)

# Words of each class in English, French, German and Spanish.
WORDS = {
    INSULT: "idiot moron imbecile stupid loser scum worthless pathetic disgusting idiote crétin stupide dummkopf trottel idiota estúpido imbécil",
    HARM: "kill hurt destroy beat stab shoot tuer frapper détruire töten schlagen verletzen matar golpear destruir",
    INTENT: "will gonna shall vais vas werde wirst voy vas",
    TARGET: "you your yours yourself u tu toi vous votre du dich dir ihr euch usted ustedes ti",
    NEGATION: "not never no isn't aren't don't ne pas jamais nicht nie kein keine nunca",
    REPORT: "said says called wrote claimed quoted dit disait écrit sagte schrieb nannte dijo escribió llamó",
}
TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
STOPS = frozenset(".!?;:\n")
STEM_LENGTHS = (4, 5, 6)
# Labelled documents that are read to learn words and weights, at most.
LABELLED_ROWS = 20_000


class Transducer:
    """Arcs (state, class) -> (next state, weight); the arcs not given lead back towards state 0."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, float]], fades: bool = True, resting: float = 0.0):
        self.arcs, self.fades, self.resting = arcs, fades, resting

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return self.arcs.get((state, kind), (max(state - 1, 0) if self.fades else state, self.resting))


def _near(kind: int, reach: int, factor: float) -> Transducer:
    """Gives ``factor`` to insults and harm up to ``reach`` words after ``kind``."""
    arcs = {(s, kind): (reach, 1.0) for s in range(reach + 1)}
    arcs |= {(s, event): (s - 1, factor) for s in range(1, reach + 1) for event in (INSULT, HARM)}
    return Transducer(arcs, resting=1.0)


EVENTS = (
    Transducer({(0, INSULT): (0, 1.0)}),
    Transducer({(s, INTENT): (4, 0.0) for s in range(5)} | {(s, HARM): (s - 1, 1.5) for s in range(1, 5)}),
)
MODIFIERS = (
    _near(TARGET, 4, 1.5),
    _near(NEGATION, 2, 0.5),
    Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, HARM): (1, 0.6)}, fades=False, resting=1.0),
)


class Grammar:
    """The composition of the transducers: events add weight, modifiers multiply it."""

    start = (0,) * (len(EVENTS) + len(MODIFIERS))

    def __init__(self):
        self.arcs: dict = {}

    def step(self, state: tuple, kind: int) -> tuple[tuple, float]:
        arc = self.arcs.get((state, kind))
        if arc is None:
            moves = [t.step(s, kind) for t, s in zip(EVENTS + MODIFIERS, state)]
            weight = sum(w for _, w in moves[:len(EVENTS)]) * math.prod(w for _, w in moves[len(EVENTS):])
            arc = self.arcs[state, kind] = tuple(s for s, _ in moves), weight
        return arc

    def score(self, clause: list[tuple[int, float]]) -> float:
        """The weight of a clause of (class, word weight)."""
        state, total = self.start, 0.0
        for kind, own in clause:
            state, weight = self.step(state, kind)
            total += weight * own
        return total


class _Classes(dict):
    """Class and weight of each word, looked up by word and then by stem."""

    def __init__(self, learned: dict[str, float]):
        super().__init__({w: (kind, 1.0) for kind, words in WORDS.items() for w in words.split()})
        self.stems = {w[:-1]: x for w, x in learned.items() if w.endswith("*")}
        self.update({w: (INSULT, x) for w, x in learned.items() if not w.endswith("*")})

    def __missing__(self, word: str) -> tuple[int, float]:
        found = next(((INSULT, self.stems[word[:n]]) for n in STEM_LENGTHS if word[:n] in self.stems and len(word) >= n), (OTHER, 1.0))
        if len(self) < 100_000:
            self[word] = found
        return found


@dataclass
class ToxicityModel:
    learned: dict[str, float] = field(default_factory=dict)  # words, or stems that end in *
    coefficients: tuple[float, ...] = (-3.0, 4.0, 1.0, 0.0)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """1, the highest clause score, the log of their sum, and their sum per thousand words."""
        classes, grammar, out = _Classes(self.learned), Grammar(), np.zeros((len(texts), 4))
        for row, text in enumerate(texts):
            out[row] = self.features_of(text or "", classes, grammar)
        return out

    @staticmethod
    def features_of(text: str, classes: _Classes, grammar: Grammar) -> tuple[float, ...]:
        words = TOKENS.findall(text.lower())
        kinds = list(map(classes.__getitem__, words))
        events = [i for i, (kind, _) in enumerate(kinds) if kind <= HARM]
        scores, done = [], -1
        for at in events:
            if at <= done:
                continue
            first = last = at
            while first > 0 and words[first - 1] not in STOPS:
                first -= 1
            while last + 1 < len(words) and words[last + 1] not in STOPS:
                last += 1
            scores.append(grammar.score(kinds[first:last + 1]))
            done = last
        total = sum(scores)
        return 1.0, max(scores, default=0.0), math.log1p(total), 1000 * total / (len(words) + 100)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.coefficients), -50, 50)))


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic documents beyond chance, with a weight of up to 1."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 1))
    rows = labelled.select("label", words.alias("words"))
    stems = F.flatten(F.array(*[F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LENGTHS]))
    terms = rows.select("label", F.explode(F.array_distinct(F.concat("words", stems))).alias("term"))
    n, toxic = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or not toxic or toxic == n:
        return {}
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).where("n >= 3")
    counted = saved(counted, "insult-terms")
    base, share = toxic / n, F.least(F.col("toxic") / F.col("n"), F.lit(1 - 1e-9))
    evidence = F.col("toxic") * F.log(share / base) + (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))
    found = counted.where("toxic >= 0.8 * n").where(evidence > math.log(max(counted.count(), 2)))
    return {term: weight for term, weight in found.select("term", share).collect()}


def fit_toxicity(labelled: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from (text, label) rows, about ``most`` of them; label 1 is toxic.

    Without rows of both labels the grammar keeps its given words and weights.
    """
    rows = saved(sample(labelled, most), "labelled-texts")
    model = ToxicityModel(learn_insults(rows))

    def run(batches):
        for part in batches:
            x = model.features(part.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(1), *map(pa.array, x.T)], ["label", "a", "b", "c", "d"])

    table = rows.select("text", "label").mapInArrow(run, "label int, a double, b double, c double, d double").toArrow()
    if not len(table) or len(set(table["label"].to_pylist())) < 2:
        return model
    y = np.asarray(table["label"].to_numpy(), float)
    x = np.stack([table[c].to_numpy() for c in "abcd"], axis=1)
    weights, ridge = np.zeros(4), np.diag([1e-3, 0.05, 0.05, 0.05])
    for _ in range(50):  # Newton's method for ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    model.coefficients = tuple(weights.tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability from 0 to 1 that the text is toxic.

    Null counts as the empty text, which has no clause and gets the lowest
    scores.  Texts of any length are read whole.  Rows with null or repeated
    ids each get their score, further columns are ignored, and an empty table
    gives no rows.
    """
    def run(batches):
        classes, grammar = _Classes(model.learned), Grammar()
        for part in batches:
            x = np.array([model.features_of(t.as_py() or "", classes, grammar) for t in part.column(1)]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.probability(x))], [id_col, "score"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches):
        classes, grammar = _Classes(model.learned), Grammar()
        for part in batches:
            x = np.array([model.features_of(t.as_py() or "", classes, grammar) for t in part.column(at)]).reshape(-1, 4)
            yield part.filter(pa.array(model.probability(x) < least))

    return docs.mapInArrow(run, docs.schema)
