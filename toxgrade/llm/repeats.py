"""Finding every window of a text that also occurs earlier in the corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one document.  Each window
belongs to its *anchor*, the least hash of the seeds inside it, so equal windows have equal anchors
and only neighbourhoods of anchors that occur twice can hold a repeat.  The work runs in steps:

1. every block of documents lists its anchors, four bytes each, and learns which of them another
   block has too;
2. the block settles repeats among its own documents, then sends what is left around shared anchors;
3. the neighbourhoods that share an anchor meet and are settled by the operator's own method;
4. the repeated windows return to the block, which cuts its documents.

Since a block sends a stretch that it holds many times only once, a passage found in a large part
of the corpus never gathers in one task.  Periodic text, such as a long line of one character, is one
stretch and the number of copies that follow it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from toxgrade.llm.blocks import in_blocks, pack, read_block, spans, table_of, text_bytes, unpack

#: Symbols hashed at once, which bounds memory for texts of any length.
STEP = 1 << 20
#: Bytes of text for each group of anchors.
GROUP_BYTES = 4 << 20
MULTIPLIER = np.array([0x9E3779B97F4A7C15], np.uint64)


@dataclass
class Runs:
    """Stretches of consecutive windows with one anchor."""

    key: np.ndarray     # the anchor's hash
    anchor: np.ndarray  # where the anchor begins
    start: np.ndarray   # first window
    count: np.ndarray   # number of windows
    doc: np.ndarray     # id of the document, for order
    copies: np.ndarray  # how often the same windows follow at once

    def take(self, which: np.ndarray) -> Runs:
        return Runs(*(getattr(self, f)[which] for f in self.__dataclass_fields__))


#: Gets symbols and runs, sorted by document and position; gives first and number of repeated windows.
Settle = Callable[[np.ndarray, Runs], tuple[np.ndarray, np.ndarray]]


def _seed_hashes(symbols: np.ndarray, seed: int) -> np.ndarray:
    h, size, factor = symbols.astype(np.uint64), 1, MULTIPLIER
    h = (h + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    powers = [(h, factor)]
    while size * 2 <= seed:
        h, size, factor = h[:-size] * factor + h[size:], size * 2, np.square(factor)
        powers.append((h, factor))
    done, out = size, h
    for bit in reversed(range(len(powers) - 1)):
        if (seed - done) >> bit & 1:
            part, factor = powers[bit]
            n = len(symbols) - done - (1 << bit) + 1
            out = out[:n] * factor + part[done:done + n]
            done += 1 << bit
    out = out ^ (out >> np.uint64(29))
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def _least(h: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of each ``width`` neighbours, and where it first is."""
    at, size = np.arange(len(h), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        a, b = h[:-step], h[step:]
        left = a <= b
        h, at = np.where(left, a, b), np.where(left, at[:-step], at[step:])
        size += step
    return h, at


def _follow(symbols: np.ndarray, window: int, key: np.ndarray, start: np.ndarray, count: np.ndarray,
            offset: np.ndarray) -> np.ndarray:
    """Whether each run has the same windows as the one that ends where it starts."""
    same = np.zeros(len(key), bool)
    same[1:] = ((key[1:] == key[:-1]) & (count[1:] == count[:-1]) & (offset[1:] == offset[:-1])
                & (start[1:] == start[:-1] + count[:-1]))
    for period in np.unique(count[same]).tolist():
        at = np.flatnonzero(same & (count == period))
        low, high = start[at[0]], start[at[-1]] + period + window - 1
        differ = np.zeros(high - low + 1, np.int32)
        np.cumsum(symbols[low:high] != symbols[low - period:high - period], out=differ[1:])
        same[at] = differ[start[at] - low + period + window - 1] == differ[start[at] - low]
    return same


def runs_of(symbols: np.ndarray, bounds: np.ndarray, doc: np.ndarray, window: int, seed: int) -> Runs:
    """The windows of all documents by anchor; ``bounds`` has each document's start, and the end."""
    parts = []
    for a in range(0, max(len(symbols) - window + 1, 0), STEP):
        part = symbols[a:a + STEP + window - 1]
        least, at = _least(_seed_hashes(part, seed), window - seed + 1)
        whole = np.ones(len(least), bool)
        ends = bounds[(bounds > a) & (bounds < a + len(part))] - a
        cut = (ends[:, None] - np.arange(1, window)).ravel()
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
        new = whole.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new)
        stop = whole.copy()
        stop[:-1] &= new[1:] | ~whole[1:]
        key, anchor, count = least[first], at[first].astype(np.int64), np.flatnonzero(stop) - first + 1
        own = np.flatnonzero(~_follow(part, window, key, first, count, anchor - first))
        parts.append((key[own], anchor[own] + a, first[own] + a, count[own], np.diff(own, append=len(key)) - 1))
    key, anchor, start, count, copies = ((np.concatenate(x) for x in zip(*parts)) if parts else
                                         (np.zeros(0, t) for t in (np.uint64, *[np.int64] * 4)))
    return Runs(key, anchor, start, count, doc[np.searchsorted(bounds, start, "right") - 1], copies)


def _group(key: np.ndarray, groups: int) -> np.ndarray:
    return (key % np.uint64(groups)).astype(np.int64)


def _short(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(32)).astype(np.uint32)


def _by(values: np.ndarray):
    """(value, its indices) for each value."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    return ((int(values[i[0]]), i) for i in np.split(order, cuts) if len(i))


def remove_repeats(docs: DataFrame, symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                   window: int, seed: int, settle: Settle,
                   cut: Callable[[list, list[bytes], np.ndarray, np.ndarray], pa.Table],
                   schema: str, within: bool) -> DataFrame:
    """Apply ``cut`` to every document with the symbols that repeated windows cover.

    ``symbols`` turns texts into one array and the bounds of each text in it.  ``cut`` gets ids,
    texts, bounds and a flag for each symbol, and returns rows of ``schema``.  ``within`` tells
    whether a window is also a repeat of one before it in the same document.
    """
    total = text_bytes(docs)
    groups = max(1, math.ceil(total / GROUP_BYTES))
    blocks = in_blocks(docs, total)

    def load(table: pa.Table):
        ids, order, texts = read_block(table)
        flat, bounds = symbols(texts)
        return ids, order, texts, flat, bounds

    def anchors(table: pa.Table) -> pa.Table:
        _, order, _, flat, bounds = load(table)
        key = np.unique(runs_of(flat, bounds, order, window, seed).key)
        rows = [(g, _short(key[i]).tobytes()) for g, i in _by(_group(key, groups))]
        return pa.table({"grp": pa.array([r[0] for r in rows], pa.int64()),
                         "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array([r[1] for r in rows], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        cells = [np.frombuffer(c, np.uint32) for c in table["keys"].to_pylist()]
        _, back, times = np.unique(np.concatenate(cells), return_inverse=True, return_counts=True)
        twice = np.split(times[back] > 1, np.cumsum([len(c) for c in cells])[:-1])
        kept = [c[t].tobytes() for c, t in zip(cells, twice)]
        out = pa.table({"grp": table["grp"], "block": table["block"], "keys": pa.array(kept, pa.binary())})
        return out.filter(pa.array([len(k) > 0 for k in kept], pa.bool_()))

    def neighbourhoods(table: pa.Table, found: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        _, order, _, flat, bounds = load(table)
        runs = runs_of(flat, bounds, order, window, seed)
        _, back, times = np.unique(runs.key, return_inverse=True, return_counts=True)
        short = [np.frombuffer(c, np.uint32) for c in found["keys"].to_pylist()]
        there = np.concatenate([np.zeros(0, np.uint64), *(
            k.astype(np.uint64) << np.uint64(32) | np.uint64(g)
            for g, k in zip(found["grp"].to_pylist(), short))])
        mine = _short(runs.key).astype(np.uint64) << np.uint64(32) | _group(runs.key, groups).astype(np.uint64)
        elsewhere = np.isin(mine, there)
        inside = runs.take(times[back] > 1)
        first, number = settle(flat, inside)
        hit = np.zeros(len(flat) + 1, np.int32)
        np.add.at(hit, first, 1)
        np.add.at(hit, first + number, -1)
        settled = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
        new = settled[runs.start + runs.count] - settled[runs.start] < runs.count
        every, runs = runs, runs.take(elsewhere & new)
        rows = [(block % groups, block, pack(first), pack(number), b"", b"", b"", b"", b"")]
        if (periodic := every.take(every.copies > 0)).key.size:
            rows.append((block % groups, block, pack(periodic.start), pack(periodic.count), b"", b"", b"", b"",
                         pack(periodic.copies)))
        for g, i in _by(_group(runs.key, groups)):
            r = runs.take(i)
            text = flat[spans(r.start, r.count + window - 1)]
            rows.append((g, block, pack(r.start), pack(r.count), pack(r.key), pack(r.anchor - r.start),
                         pack(r.doc), pack(text), b""))
        return table_of(rows, pa.schema(
            [("grp", pa.int64()), ("block", pa.int64()),
             *((n, pa.binary()) for n in ("start", "count", "key", "anchor", "doc", "text", "copies"))]))

    kind = symbols([b""])[0].dtype

    def repeats(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(r["block"], r["start"], r["count"], r["copies"]) for r in rows if not r["key"]]
        if rows := [r for r in rows if r["key"]]:
            cols = {n: unpack([r[n] for r in rows], t) for n, t in (
                ("start", np.int64), ("count", np.int64), ("key", np.uint64), ("anchor", np.int64),
                ("doc", np.int64), ("text", kind))}
            sizes = [len(unpack([r["count"]], np.int64)) for r in rows]
            block = np.repeat([r["block"] for r in rows], sizes)
            length = cols["count"] + window - 1
            at = np.cumsum(length) - length
            order = np.lexsort((cols["start"], block, cols["doc"]))
            runs = Runs(cols["key"], at + cols["anchor"], at, cols["count"], cols["doc"], np.zeros_like(at)).take(order)
            first, number = settle(cols["text"], runs)
            owner = np.searchsorted(at, first, "right") - 1
            first = first - at[owner] + cols["start"][owner]
            out += [(b, pack(first[i]), pack(number[i]), b"") for b, i in _by(block[owner])]
        return table_of(out, pa.schema(
            [("block", pa.int64()), *((n, pa.binary()) for n in ("start", "count", "copies"))]))

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, _, texts, flat, bounds = load(table)
        follows = pc.greater(pc.binary_length(found["copies"]), 0)
        start, count = ([unpack(found.filter(f)[n].to_pylist(), np.int64) for f in (pc.invert(follows), follows)]
                        for n in ("start", "count"))
        change = np.zeros(len(flat) + 1, np.int32)
        np.add.at(change, start[0], 1)
        np.add.at(change, start[0] + count[0], -1)
        repeated = np.cumsum(change[:-1]) > 0
        copies = unpack(found.filter(follows)["copies"].to_pylist(), np.int64)
        for first, n, times in zip(start[1].tolist(), count[1].tolist(), copies.tolist()):
            repeated[first + n:first + n + n * times] = within or np.tile(repeated[first:first + n], times)
        sofar = np.concatenate([np.zeros(window, np.int32), np.cumsum(repeated, dtype=np.int32)])
        return cut(ids, texts, bounds, sofar[window:] > sofar[:-window])

    known = (blocks.groupBy("block").applyInArrow(anchors, "grp long, block long, keys binary")
             .groupBy("grp").applyInArrow(shared, "grp long, block long, keys binary"))
    sent = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        neighbourhoods, "grp long, block long, start binary, count binary, key binary, anchor binary, "
                        "doc binary, text binary, copies binary")
    found = sent.groupBy("grp").applyInArrow(repeats, "block long, start binary, count binary, copies binary")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)
