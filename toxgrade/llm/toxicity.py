"""Toxicity of text by how much better a dictionary of toxic text compresses it."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.sources.tables import read_table

#: Labelled documents of each class that a model is fitted on, chosen by a hash of their id.
SAMPLE = 4000
DICTIONARY_BYTES = {1: 8192, 0: 16384}
WORD = re.compile(r"\w+")
#: Follows each word, since zstandard looks for no matches in the last bytes and stores short input as it is.
TAIL = b"." * 64
#: Savings in bytes are counted up to this many.
MOST_SAVED = 8
#: Words whose savings a worker remembers.
REMEMBERED = 400_000


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _dictionary(weight: dict[str, int], size: int) -> bytes:
    """Words for zstandard to refer to; the weightiest stand last, where they are cheapest to reach."""
    words = sorted(weight, key=lambda w: (weight[w], w))
    return f" {' '.join(words)} ".encode()[-size:].rjust(8) + b"," * 8


class Savings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one on a word, by word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d, zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False,
            write_checksum=False, write_dict_id=False) for d in (toxic, ordinary))

    def __missing__(self, word: str) -> int:
        window = f" {word} ".encode("utf-8", "replace") + TAIL
        saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = saved = min(max(saved, 0), MOST_SAVED)
        return saved


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray  # of each number of saved bytes, as a log ratio
    weights: np.ndarray   # of a constant, the evidence and how many words save each number of bytes

    def features(self, words: list[str], savings: Savings) -> list[float]:
        times = np.zeros(MOST_SAVED + 1)
        for saved, n in Counter(map(savings.__getitem__, words)).items():
            times[saved] = n
        at_least = np.log1p(np.cumsum(times[::-1])[::-1])
        return [1.0, math.log1p(float(times @ self.evidence)), *at_least]

    def score(self, words: list[str], savings: Savings) -> float:
        z = float(np.dot(self.weights, self.features(words, savings)))
        return 1 / (1 + math.exp(-min(max(z, -30), 30)))


def _logistic(x: np.ndarray, y: np.ndarray, strength: float = 0.3) -> np.ndarray:
    """Regularised logistic regression by Newton's method; the first column is the constant."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [strength] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return w


def fit(rows: list[tuple[str | None, int]]) -> ToxicityModel:
    """Train both dictionaries on one half of the rows and the thresholds on the other.

    Most of a toxic text is ordinary, so the toxic dictionary gets the beginnings of words that stand
    in many more distinct surroundings in toxic text than in ordinary text.  Copies add none.
    """
    docs = [(_words(t), int(y)) for t, y in rows]
    around: dict[int, set] = {0: set(), 1: set()}
    for words, y in docs[::2]:
        around[y].update(zip(["", *words], words, [*words[1:], ""]))
    size = {y: max(len(a), 1) for y, a in around.items()}
    times = {y: Counter(w[:n] for _, w, _ in a for n in range(4, len(w) + 1)) for y, a in around.items()}
    typical = {w: n for w, n in times[1].items() if n >= 8 and n / size[1] > 8 * (times[0][w] + 1) / size[0]}
    longer = {w[:-1] for w, n in typical.items() if n >= 0.8 * typical.get(w[:-1], math.inf)}
    typical = {w: n for w, n in typical.items() if w not in longer}
    model = ToxicityModel(_dictionary(typical, DICTIONARY_BYTES[1]),
                          _dictionary(Counter(w for _, w, _ in around[0]), DICTIONARY_BYTES[0]),
                          np.zeros(MOST_SAVED + 1), np.zeros(MOST_SAVED + 3))
    savings = Savings(model.toxic, model.ordinary)
    found = {y: np.ones(MOST_SAVED + 1) for y in (0, 1)}
    rest = docs[1::2] or docs
    for words, y in rest:
        for saved, n in Counter(map(savings.__getitem__, words)).items():
            found[y][saved] += min(n, 20)
    model.evidence = np.clip(np.log(found[1] / found[1].sum()) - np.log(found[0] / found[0].sum()), 0, None)
    y = np.array([y for _, y in rest], float)
    if len(y):
        model.weights = _logistic(np.array([model.features(w, savings) for w, _ in rest]), y)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on up to ``sample`` labelled documents of each class; null labels and texts are left out.

    Where that takes a larger share of one class, the constant is corrected to the ratio of all labels.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).unionAll(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted((r.doc_id, r.text, r.toxic) for r in rows)
    by_class = [[(t, y) for _, t, y in rows if y == k] for k in (0, 1)]
    model = fit([*by_class[0], *by_class[1]])
    times = {r.toxic: max(r["count"] / sample, 1) for r in known.groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    model.weights[0] += math.log(times.get(1, 1) / times.get(0, 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document; score is the probability of toxic text.

    Every word of the text is compressed with both dictionaries.  Null and empty texts are scored
    as texts without words, repeated rows are each scored, an empty table gives no rows, and other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model.toxic, model.ordinary)
        for batch in batches:
            scores = [model.score(_words(t.as_py()), savings) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that saw no held-out label."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
