"""Removal of word sequences that occur earlier in the corpus, by extending shared seeds."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from toxgrade.llm.blocks import table_of
from toxgrade.llm.repeats import Runs, remove_repeats
from toxgrade.sources.tables import read_table


def _agree(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from a and b on, going by ``step``, up to ``most``."""
    far = np.arange(int(most.max(initial=0)))
    inside = far < most[:, None]
    last = len(text) - 1
    equal = text[np.clip(a[:, None] + far * step, 0, last)] == text[np.clip(b[:, None] + far * step, 0, last)]
    stop = ~(equal & inside)
    return np.where(stop.any(axis=1), stop.argmax(axis=1), len(far)) if len(far) else most


def _settle(window: int):
    def settle(text: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Windows that the given runs have earlier.

        All runs with one anchor are matched with the earliest of them, to the left and to the
        right of the anchor.  Windows inside the match are repeats.  A window beyond it can only
        equal one that leaves the earliest text at the same place with the same symbol, so those
        runs form the next, smaller groups.  No pairs are listed.
        """
        found = []
        run = np.argsort(runs.key, kind="stable")
        group = np.unique(runs.key[run], return_inverse=True)[1]
        low, high = runs.start[run], runs.start[run] + runs.count[run]  # windows not settled yet
        end = runs.start + runs.count + window - 1
        while len(run):
            size = np.bincount(group)
            first = np.cumsum(size) - size
            many = (size[group] > 1) & (np.arange(len(run)) != first[group])
            seen = run[first[group]][many]
            run, group, low, high = run[many], group[many], low[many], high[many]
            a, b = runs.anchor[run], runs.anchor[seen]
            right = _agree(text, a, b, np.minimum(end[run] - a, end[seen] - b), 1)
            left = _agree(text, a - 1, b - 1, np.minimum(a - runs.start[run], b - runs.start[seen]), -1)
            begin, stop = np.maximum(low, a - left), np.minimum(high, a + right - window + 1)
            hit = begin < stop
            found.append((begin[hit], (stop - begin)[hit]))
            # beyond the match on the right, and the rest beyond it on the left
            sides = [(np.maximum(low, a + right - window + 1), high, a + right, right << 1),
                     (low, np.minimum(high, np.minimum(a - left, a + right - window + 1)), a - left - 1, left << 1 | 1)]
            low, high, at, how = (np.concatenate(x) for x in zip(*sides))
            run, group = np.tile(run, 2), np.tile(group, 2)
            rest = low < high
            run, group, low, high, at, how = (x[rest] for x in (run, group, low, high, at, how))
            symbol = text[at]
            order = np.lexsort((run, symbol, how, group))
            run, group, low, high, how, symbol = (x[order] for x in (run, group, low, high, how, symbol))
            new = np.ones(len(run), bool)
            new[1:] = (group[1:] != group[:-1]) | (how[1:] != how[:-1]) | (symbol[1:] != symbol[:-1])
            group = np.cumsum(new) - 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))
    return settle


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = [t.split() for t in texts]
    flat = np.fromiter((xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, sum(map(len, words)))
    return flat, np.cumsum([0, *map(len, words)])


def _cut(ids, texts, bounds, covered) -> pa.Table:
    rows = []
    for i, text, a, b in zip(ids, texts, bounds[:-1], bounds[1:]):
        words, gone = text.split(), covered[a:b]
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
        rows.append((i, len(words), len(words) - len(kept), b" ".join(kept)))
    return table_of(rows, pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, digest: bool = False) -> DataFrame:
    """Cut every word covered by ``min_words`` words in a row that also start earlier.

    Earlier means under a smaller doc_id, or before in the same document.  Words are parted by
    ASCII white space and taken unchanged.  Returns doc_id, n_words, n_removed and the remaining
    words joined by spaces as ``kept`` (UTF-8), or with ``digest`` their SHA-256 as ``kept_sha256``.
    A null text has no words, a null id sorts first, rows that repeat an id follow each other in a
    fixed order as if they were one document, an empty table gives no rows, and other columns are
    ignored.
    """
    if min_words < 10:
        raise ValueError("min_words must be at least 10")

    def hashed(*parts) -> pa.Table:
        out = _cut(*parts)
        digests = pa.array([sha256(k).hexdigest() for k in out["kept"].to_pylist()], pa.string())
        return out.drop_columns("kept").append_column("kept_sha256", digests)

    return remove_repeats(docs, _words, min_words, min(8, min_words // 2), _settle(min_words),
                          hashed if digest else _cut, "doc_id long, n_words long, n_removed long, "
                          + ("kept_sha256 string" if digest else "kept binary"), within=True)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document after its repeated passages of 20 words go."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"), digest=True)
