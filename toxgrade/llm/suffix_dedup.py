"""Removal of byte strings that an earlier document already has, by sorting suffixes."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from toxgrade.llm.blocks import spans, table_of
from toxgrade.llm.repeats import Runs, remove_repeats
from toxgrade.sources.tables import read_table

#: Bytes by which suffixes are sorted outright; longer common prefixes go to the tries.
SHALLOW = 24
#: Suffixes sorted at once.
SORTED_AT_ONCE = 1 << 20


def _words(text: np.ndarray, at: np.ndarray, *offsets: int) -> list[np.ndarray]:
    """The eight bytes at each offset after each position, as numbers that sort like the text."""
    words = np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=(1,))
    return [words[at + o].astype(np.uint64) for o in offsets]


def _equal_suffixes(text: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """For each suffix, the first of those that share its first ``window`` bytes.

    Deep-shallow order: suffixes are first sorted by their leading ``SHALLOW`` bytes.  Those that
    still agree go into blind tries, all tries at once and a level at a time: the first suffix of
    a trie is its path, and the others branch off by the length of the common prefix and the byte
    that follows.  Suffixes that never branch off are equal.
    """
    same = np.arange(len(at))
    keys = _words(text, at, *range(0, SHALLOW, 8))
    order = np.lexsort(keys[::-1])
    new = np.ones(len(at), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    trie = np.cumsum(new) - 1
    while len(order):
        size = np.bincount(trie)
        first = np.cumsum(size) - size
        path = order[first[trie]]
        branch = np.flatnonzero(path != order)
        order, trie, path = order[branch], trie[branch], path[branch]
        offsets = [*range(SHALLOW, window - 8, 8), window - 8]
        differ = np.zeros(len(order), bool)
        for a, b in zip(_words(text, at[order], *offsets), _words(text, at[path], *offsets)):
            differ |= a != b
        same[order[~differ]] = path[~differ]
        order, trie, path = order[differ], trie[differ], path[differ]
        deep = np.arange(SHALLOW, window)
        mine = text[at[order][:, None] + deep]
        common = np.argmax(mine != text[at[path][:, None] + deep], axis=1) if len(order) else trie
        edge = trie << 16 | common << 8 | mine[np.arange(len(order)), common]
        by_edge = np.argsort(edge, kind="stable")
        order, edge = order[by_edge], edge[by_edge]
        trie = np.cumsum(np.concatenate([[True], edge[1:] != edge[:-1]])) - 1 if len(edge) else edge
    return same


def _settle(window: int):
    def settle(text: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose bytes also start in a document with a smaller id."""
        by_key = np.argsort(runs.key, kind="stable")
        runs = runs.take(by_key)
        ends, starts, counts = np.cumsum(runs.count), [], []
        keys = np.concatenate([np.flatnonzero(np.diff(runs.key)) + 1, [len(runs.key)]])
        a = 0
        while a < len(runs.key):  # equal windows have equal keys, so whole keys can be taken in turn
            done = ends[a - 1] if a else 0
            far = np.searchsorted(ends, done + SORTED_AT_ONCE)
            b = keys[min(np.searchsorted(keys, max(far, a + 1)), len(keys) - 1)]
            part = runs.take(slice(a, b))
            at, doc = spans(part.start, part.count), np.repeat(part.doc, part.count)
            later = doc > doc[_equal_suffixes(text, at, window)]
            starts.append(at[later])
            a = b
        at = np.sort(np.concatenate([np.zeros(0, np.int64), *starts]))
        new = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1])) if len(at) else np.zeros(0, np.int64)
        counts = np.diff(np.concatenate([new, [len(at)]]))
        return at[new], counts
    return settle


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _cut(ids, texts, bounds, covered) -> pa.Table:
    rows = []
    for i, text, a, b in zip(ids, texts, bounds[:-1], bounds[1:]):
        gone = covered[a:b]
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append((i, len(text), len(text) - len(kept), runs, kept))
    return table_of(rows, pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
         ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50, digest: bool = False) -> DataFrame:
    """Cut every byte covered by a ``min_bytes`` string that also starts under a smaller doc_id.

    Strings are judged on the input and never cross documents.  Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and the remaining bytes as ``kept``, or with ``digest`` their
    SHA-256 as ``kept_sha256`` instead.  A null text is empty, a null id sorts first, rows with one
    id take nothing from each other, an empty table gives no rows, and other columns are ignored.
    """
    if min_bytes < SHALLOW + 8:
        raise ValueError(f"min_bytes must be at least {SHALLOW + 8}")

    def hashed(*parts) -> pa.Table:
        out = _cut(*parts)
        digests = pa.array([sha256(k).hexdigest() for k in out["kept"].to_pylist()], pa.string())
        return out.drop_columns("kept").append_column("kept_sha256", digests)

    return remove_repeats(docs, _bytes, min_bytes, 20, _settle(min_bytes), hashed if digest else _cut,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, "
                          + ("kept_sha256 string" if digest else "kept binary"), within=False)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document after its repeated 50-byte strings go."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents"), digest=True)
