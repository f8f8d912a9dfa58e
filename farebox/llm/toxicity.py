"""Toxic documents by a support vector machine on a subsequence string kernel.

Two words are alike if they share sequences of three letters in order, gaps allowed:
each such sequence counts less the further its letters lie apart.  ``stupid``,
``sxtupxid`` and ``s-t-u-p-i-d`` stay close, and so do words with a common stem; single
letters in a row, as in ``s t u p i d``, are also read as one word.  A document is described by its greatest similarity to each of a few landmark words;
the Nystroem map turns these into features in which a linear machine separates the
labelled texts.  Scores are its margins, fitted to probabilities.

Landmarks are words that labelled toxic texts hold far more often than clean ones.  They
and the machine are fitted on a bounded sample of the labelled texts; every word of every
document is scored.  The machine also learns from copies of the toxic texts whose landmark
words have letters put in, so that it knows how much likeness such words keep.

Defined results: null and empty texts score as a text without any similar word; words of
any length are read whole; rows are scored independently; unlabelled rows are not fitted on.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import text_slices

#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 4000
LANDMARKS = 96
#: Weight of a shared sequence by how many places its three letters span.
DECAY = 0.9
SPAN = 9
#: Places of the second and third letter after the first, the closest first.
STEPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]
#: Signs that are taken out of words, at their ends or between letters.
MARKS = str.maketrans("", "", ".,;:!?\"'()[]{}|*%&$#<>-_/\\+=~`")
#: Letters are folded into this many codes, so that a sequence is a small number.
LETTERS = 64


#: Words whose sequences are held in memory together.
TOGETHER = 8192


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words, and the word each belongs to; codes 0 keep words apart."""
    apart = "\0" * SPAN
    text = apart.join(words) + apart
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points == 0, 0, points * np.uint32(2654435761) % np.uint32(LETTERS - 1) + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + SPAN
    return np.where((points >= 97) & (points <= 122), points - 96, codes).astype(np.int64), \
        np.repeat(np.arange(len(words)), lengths)


#: Letters whose sequences are held in memory together.
LETTERS_TOGETHER = 1 << 18


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, sequence, weight) of every three letters within SPAN places, each once, where they lie closest."""
    codes, owner = _codes(words)
    codes = np.concatenate([codes, np.zeros(SPAN, np.int64)])
    pair, near = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, len(owner), LETTERS_TOGETHER):
        n = min(LETTERS_TOGETHER, len(owner) - begin)
        here, own = codes[begin:begin + n + SPAN], owner[begin:begin + n]
        keys, steps = [pair], [near]
        for i, j in STEPS:
            whole = np.flatnonzero((here[:n] > 0) & (here[i:n + i] > 0) & (here[j:n + j] > 0))
            keys.append(((own[whole] * LETTERS + here[whole]) * LETTERS + here[whole + i]) * LETTERS + here[whole + j])
            steps.append(np.full(len(whole), j))
        keys, steps = np.concatenate(keys), np.concatenate(steps)
        # The distance is the lowest digit, so that the closest of equal sequences comes first.
        ordered = np.sort(keys * SPAN + steps)
        ordered = ordered[np.diff(ordered // SPAN, prepend=-1) != 0]
        pair, near = ordered // SPAN, ordered % SPAN
    return pair // LETTERS ** 3, pair % LETTERS ** 3, DECAY ** (near - 2.0)


@dataclass
class WordKernel:
    """Similarity of words to a fixed list of landmark words, 1 for equal words.

    Letters put into a word add sequences without taking any away, so the length of the word
    counts by its square root only; a word shorter than the landmark gains nothing by that.
    """

    landmarks: list[str]

    def __post_init__(self):
        at, keys, weights = sequences(self.landmarks)
        self.norm = np.sqrt(np.bincount(at, weights ** 2, len(self.landmarks)))
        # An inverted index: for each sequence, the landmarks that hold it and its share of their norm.
        order = np.argsort(keys, kind="stable")
        self.landmark, self.value = at[order], (weights / np.maximum(self.norm[at], 1e-9))[order]
        self.first = np.searchsorted(keys[order], np.arange(LETTERS ** 3 + 1)).astype(np.int32)

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row per word: its similarity to every landmark."""
        parts = [self._similar(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        return np.concatenate([np.zeros((0, len(self.landmarks)), np.float32), *parts])

    def _similar(self, words: list[str]) -> np.ndarray:
        at, keys, weights = sequences(words)
        norm = np.sqrt(np.bincount(at, weights ** 2, len(words)))[:, None]
        first, number = self.first[keys], self.first[keys + 1] - self.first[keys]
        hit = np.repeat(np.arange(len(keys)), number)
        place = np.arange(len(hit)) - np.repeat(np.cumsum(number) - number, number) + first[hit]
        m = len(self.landmarks)
        products = np.bincount(at[hit] * m + self.landmark[place], weights[hit] * self.value[place], len(words) * m)
        least = np.maximum(self.norm, 1e-9)
        return (products.reshape(len(words), m) / np.maximum(np.sqrt(norm * least), least)).astype(np.float32)


#: Words that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Three or more single signs with white space between them.
SPACED = re.compile(r"(?<!\S)\S(?:\s++\S(?!\S)){2,}+")


def text_words(text: str | None) -> set[str]:
    """The words of a text without marks, and the words that its spaced letters form."""
    text = (text or "").lower().translate(MARKS)
    return {*text.split(), *("".join(run.split()) for run in SPACED.findall(text))}


def stretched(text: str, words: set[str]) -> str:
    """``text`` with letters put into those of its words that are in ``words``: two, or one after each letter."""
    rng = random.Random(len(text))

    def longer(word: str) -> str:
        places = range(1, len(word)) if rng.random() < 0.5 else rng.choices(range(1, len(word)), k=2)
        for place in sorted(places, reverse=True):
            word = word[:place] + rng.choice("abcdefghijklmnopqrstuvwxyz") + word[place:]
        return word

    return " ".join(longer(w) if w in words else w for w in (w.translate(MARKS) for w in text.lower().split()))


class Describer:
    """Describes texts by their words' greatest similarity to each landmark, judging each word once."""

    def __init__(self, kernel: WordKernel):
        self.kernel = kernel
        self.place: dict[str, int] = {}
        self.similar = kernel([])

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.place) > REMEMBERED:
            self.place, self.similar = {}, self.kernel([])
        sets = [text_words(t) for t in texts]
        new = list(set().union(*sets) - self.place.keys())
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        if new:
            self.similar = np.concatenate([self.similar, self.kernel(new)])
        out = np.zeros((len(texts), len(self.kernel.landmarks)))
        for i, words in enumerate(sets):
            if words:
                out[i] = self.similar[[self.place[w] for w in words]].max(axis=0)
        return out


def usual_similarity(similar: np.ndarray) -> np.ndarray:
    """What other words of clean texts reach for each landmark; texts that hold the landmark itself are left out."""
    return np.array([np.quantile(own, 0.999) if len(own := column[column < 0.8]) else 0.0 for column in similar.T])


def unusual(similar: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far similarities exceed the usual ones, from 0 to 1."""
    return np.sqrt(np.clip((similar - usual) / (1 - usual), 0, 1))


@dataclass
class ToxicityModel:
    """Landmarks, their usual similarity, and a linear machine with its calibration."""

    kernel: WordKernel
    usual: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, described: np.ndarray) -> np.ndarray:
        margin = unusual(described, self.usual) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def landmark_words(sample: DataFrame, number: int = LANDMARKS) -> list[str]:
    """Words that tell toxic texts (label 1) from clean ones, none much like another."""
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))).alias("word"))
    total = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = max(total["toxic"] or 0, 1), max(total["clean"] or 0, 1)
    counts = words.where(F.length("word") > 2).groupBy("word").agg(
        F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).where("a >= 2")
    value = F.col("a") / toxic * F.log((F.col("a") + 0.5) / toxic / ((F.col("b") + 0.5) / clean))
    ranked = [r["word"] for r in counts.orderBy(value.desc(), "word").limit(number * 20).collect()]
    if not ranked:
        return ["\1\1\1"]
    alike = WordKernel(ranked)(ranked)
    chosen: list[int] = []
    for i in range(len(ranked)):
        if len(chosen) < number and (not chosen or alike[i, chosen].max() < 0.8):
            chosen.append(i)
    return [ranked[i] for i in chosen]


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of least squared hinge loss with balanced classes, by Newton steps; y is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, penalty), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, text and label of at most ``sample`` documents of each class, the same ones in every run.

    They are chosen by id alone; only their texts are then read, as the ids fit every task.
    """
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label")).join(
        documents.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = known.where("label = 1").orderBy(*order).limit(sample).union(known.where("label = 0").orderBy(*order).limit(sample))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(
        F.min("text").alias("text"))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the ``documents`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names, ``sample`` of each class at most."""
    chosen = labelled_sample(documents, labels, sample).persist()
    kernel = WordKernel(landmark_words(chosen))

    def features(batches):
        describe, known = Describer(kernel), set(kernel.landmarks)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                texts, labels = batch.column(0)[start:stop].to_pylist(), batch.column(1)[start:stop].to_pylist()
                copies = [stretched(t or "", known) for t, label in zip(texts, labels) if label == 1]
                x = describe(texts + copies)
                yield pa.RecordBatch.from_arrays([pa.array(list(x)), pa.array(labels + [1] * len(copies), pa.int32())], names=["x", "label"])

    rows = chosen.select("text", "label").mapInArrow(features, "x array<double>, label int").toPandas()
    chosen.unpersist()
    if rows.label.nunique() < 2:  # nothing to tell apart: every text gets the share of the only class
        return ToxicityModel(kernel, np.zeros(len(kernel.landmarks)), np.zeros(len(kernel.landmarks)), 0.0, 0.0, 5.0 if (rows.label == 1).any() else -5.0)
    x, y = np.stack(rows.x), np.where(rows.label == 1, 1.0, -1.0)
    usual = usual_similarity(x[y < 0])
    x, alike = unusual(x, usual), unusual(kernel(kernel.landmarks).astype(np.float64), usual)
    size, axes = np.linalg.eigh((alike + alike.T) / 2)
    nystroem = axes @ np.diag(1 / np.sqrt(np.maximum(size, 1e-3))) @ axes.T
    weights, bias = support_vector_machine(x @ nystroem, y)
    margin = x @ nystroem @ weights + bias
    slope, shift = _calibrated(margin, y)
    return ToxicityModel(kernel, usual, nystroem @ weights, bias, slope, shift)


def _calibrated(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of label 1 over the margin."""
    x = np.column_stack([margin, np.ones(len(margin))])
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (p - (y > 0)) / len(y) + 1e-3 * w)
    return float(max(w[0], 0.0)), float(w[1])


def scored(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``documents`` with the probability of being toxic in column ``name`` instead of text."""
    schema = documents.drop("text").withColumn(name, F.lit(0.0)).schema
    at = documents.columns.index("text")

    def scores(batches):
        describe = Describer(model.kernel)
        for batch in batches:
            parts = [model.score(describe(batch.column(at)[start:stop].to_pylist()))
                     for start, stop in text_slices(batch.column(at))]
            if parts:  # whole batches, as a slice of a nested column would be sent with all of its rows
                columns = batch.columns[:at] + batch.columns[at + 1:] + [pa.array(np.concatenate(parts))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(scores, schema)
