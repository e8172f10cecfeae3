"""Language of text, word by word, with spans for mixed texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxgrade.llm.blocks import as_before, other_columns, pack, unpack
from toxgrade.llm.toxicity import held_out
from toxgrade.sources.tables import read_table

#: About how many documents of each language a model is fitted on, chosen by a hash of their id.
SAMPLE = 3000
#: Characters handled at once.
STEP_CHARS = 4 << 20
TABLE_BITS = 16
#: Loss of changing the language between two words.
SWITCH = 12.0
#: Log probability that a language gives a word in a script it is not written in.
FOREIGN = -30.0
#: First code point of each range of scripts; ranges without a name hold several or none.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Devanagari", 0x980: "other Indic", 0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian",
           0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana",
           0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other"}
STARTS = np.array(list(SCRIPTS))
NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_OF_RANGE = np.array([NAMES.index(s) for s in SCRIPTS.values()])


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # log probability by hash and language
    scripts: np.ndarray   # whether a language uses a script


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, other characters as 0, and where each text begins."""
    lower = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    known = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    for c in np.flatnonzero(np.bincount(codes)).tolist() if len(codes) else ():
        known[c] = c if chr(c).isalpha() else 0
    return known[codes], np.cumsum([0, *map(len, lower)])


def _trigrams(letters: np.ndarray) -> np.ndarray:
    """A hash of each character with its neighbours."""
    c = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    h = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)
    return (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TABLE_BITS)


def _words(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters; runs stop at the end of a text."""
    inside = letters > 0
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(letters))]
    start[edge] = inside[edge]
    end[edge - 1] = inside[edge - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _script(letters: np.ndarray) -> np.ndarray:
    return SCRIPT_OF_RANGE[np.searchsorted(STARTS, letters, "right") - 1]


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Count trigrams and scripts of about ``sample`` documents per value of ``lang``.

    Executors count whole texts; the driver gets one table of fixed size per language and task.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", "doc_id")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n)))) if sizes else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                letters, _ = _letters([text])
                inside = letters > 0
                trigrams, scripts = times.setdefault(lang, (np.zeros(1 << TABLE_BITS, np.int64), np.zeros(len(NAMES), np.int64)))
                trigrams += np.bincount(_trigrams(letters)[inside], minlength=1 << TABLE_BITS)
                scripts += np.bincount(_script(letters[inside]), minlength=len(NAMES))
        yield pa.record_batch([pa.array(list(times), pa.string()),
                               pa.array([pack(np.concatenate(t)) for t in times.values()], pa.binary())], names=["lang", "times"])

    languages = sorted(sizes)
    times = np.zeros((len(languages), (1 << TABLE_BITS) + len(NAMES)), np.int64)
    if languages:
        picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
        rows = known.where(picked).select("lang", "text").repartition(8).mapInArrow(count, "lang string, times binary")
        for r in rows.collect():
            times[languages.index(r.lang)] += unpack([r.times], np.int64)
    trigrams, scripts = times[:, :1 << TABLE_BITS] + 0.5, times[:, 1 << TABLE_BITS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         scripts > 0.01 * scripts.sum(axis=1, keepdims=True))


def _viterbi(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The best language of each word; all texts advance together, a word at a time."""
    length = np.diff(bounds)
    texts = np.argsort(-length, kind="stable")
    first = bounds[:-1][texts]
    alive = np.searchsorted(-length[texts], -np.arange(int(length.max(initial=0))), "left")
    kind = np.min_scalar_type(scores.shape[1])
    came = np.zeros(scores.shape, kind)
    best = np.zeros((len(texts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=kind)
    for t, n in enumerate(alive.tolist()):
        at, now = first[:n] + t, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top] - np.float32(SWITCH)
        stay = now >= change[:, None]
        came[at] = np.where(stay, own, top[:, None])
        now = np.where(stay, now, change[:, None]) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    out, state = np.zeros(len(scores), kind), best.argmax(axis=1).astype(kind)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = first[:n] + t
        out[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return out


def _label(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    letters, bounds = _letters(texts)
    start, end = _words(letters, bounds)
    k = len(model.languages)
    if not len(start) or not k:
        return [("und", 0.0, [])] * len(texts)
    hashes = _trigrams(letters)
    scores = np.empty((len(start), k), np.float32)
    for i in range(k):  # a language at a time bounds memory
        total = np.concatenate([[0], np.cumsum(np.where(letters > 0, model.trigrams[hashes, i], 0), dtype=np.float64)])
        scores[:, i] = total[end] - total[start]
    fits = model.scripts.T[_script(letters[start])]
    scores += np.where(fits | ~fits.any(axis=1, keepdims=True), 0, np.float32(FOREIGN))
    of_text = np.searchsorted(start, bounds)
    label = _viterbi(scores, of_text)
    out = []
    for a, b, offset in zip(of_text[:-1].tolist(), of_text[1:].tolist(), bounds[:-1].tolist()):
        if a == b:
            out.append(("und", 0.0, []))
            continue
        mine, size = label[a:b], end[a:b] - start[a:b]
        share = np.bincount(mine, weights=size, minlength=k) / size.sum()
        new = np.concatenate([[0], np.flatnonzero(np.diff(mine)) + 1, [b - a]])
        spans = [{"lang": model.languages[mine[i]], "start": int(start[a + i]) - offset, "end": int(end[a + j - 1]) - offset}
                 for i, j in zip(new[:-1].tolist(), new[1:].tolist())]
        out.append((model.languages[int(share.argmax())], float(share.max()), spans))
    return out


def label_languages(docs: DataFrame, model: LanguageModel, whole: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document.

    A word's script narrows the candidates; its trigrams give each a score; the best path through
    all words, at a price for each change of language, labels the spans.  ``lang_pred`` has most of
    the letters and ``score`` is its share of them; ``start`` and ``end`` count characters of the
    text in lower case.  Texts that are null or have no letter are ``und`` with score 0 and no
    spans, ties go to the first language by name, repeated rows are each labelled, an empty table
    gives no rows, and other columns are ignored.  A text of any length is labelled whole.  With
    ``whole``, text and other (a struct of all other columns) come along in place of doc_id.
    """
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, part, size = batch["text"].to_pylist(), [], [], 0
            for t in texts:
                part.append(t or "")
                if (size := size + len(part[-1])) >= STEP_CHARS:
                    found += _label(model, part)
                    part, size = [], 0
            found += _label(model, part) if part else []
            lang, score, spans = zip(*found) if found else ((), (), ())
            came = {n: batch[n] for n in (("text", "other") if whole else ("doc_id",))}
            yield pa.record_batch(came | {"lang_pred": pa.array(lang, pa.string()),
                                          "score": pa.array(score, pa.float64()), "spans": pa.array(spans, span)})

    rows = docs.select(F.col("text").cast("string").alias("text"),
                       other_columns() if whole else F.col("doc_id").cast("long").alias("doc_id"))
    labels = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang string, start long, end long>>")
    return rows.mapInArrow(label, StructType([*(f for f in rows.schema if whole or f.name == "doc_id"), *labels]))


def keep_languages(docs: DataFrame, model: LanguageModel, least_share: float) -> DataFrame:
    """The documents with at least ``least_share`` of their letters in one language of the model.

    Rows keep their columns and are judged one by one; those without a letter go.
    """
    found = label_languages(docs, model, whole=True)
    return as_before(found.where((F.col("lang_pred") != "und") & (F.col("score") >= least_share)), docs)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that saw no held-out document."""
    docs = read_table(spark, sf_dir, "documents")
    found = label_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
