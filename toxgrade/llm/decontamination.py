"""Finding benchmark passages in documents with an FM-index of each shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.llm.blocks import as_before, other_columns, pack, unpack
from toxgrade.session import cut_lineage
from toxgrade.sources.tables import read_table

#: Bytes of benchmark text searched for in one pass over the documents.
PHRASE_BYTES = 16 << 20
#: Bytes of document text in one index.
SHARD_BYTES = 8 << 20
#: Every how many positions the index keeps the place of a suffix.
SAMPLED = 8
#: A-Z in lower case; bytes outside words (all ASCII but digits and letters) as spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
             for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the sorted length until no two suffixes tie."""
    rank, size = symbols.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-size] = rank[size:] + 1
        key = rank * (len(rank) + int(symbols.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], key[order][1:] != key[order][:-1]])
        rank[order] = np.cumsum(new)
        if new.sum() == len(rank) - 1:
            return order
        size *= 2
        if size >= len(rank):
            return order


class FmIndex:
    """Backward search over word numbers; 0 parts the indexed passages and is in no phrase."""

    def __init__(self, symbols: np.ndarray):
        order = _suffix_order(symbols)
        self.last = last = symbols[order - 1]  # the symbol before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):  # wavelet tree, level by level
            ones = last >> bit & 1
            ranks = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, ranks, len(last) - ranks[-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = (order % SAMPLED == 0) | (self.last == 0)  # no walk leaves its passage
        self.order = np.where(self.sampled, order, -1)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position ``at`` of the transformed text."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; short phrases are padded with -1 in front."""
        live = np.flatnonzero(phrases[:, -1] < len(self.before) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.order))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            known = (symbol >= 0) & (symbol < len(self.before) - 1)
            s = np.where(known, symbol, 0)
            low = np.where(known, self.before[s] + self.rank(s, low), low)
            high = np.where(known, self.before[s] + self.rank(s, high), high)
            there = (low < high) & (known | (symbol < 0))
            live, low, high = live[there], low[there], high[there]
        number = high - low
        phrase = np.repeat(live, number)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low, number)
        steps, walking = np.zeros(len(row), np.int64), np.arange(len(row))
        while len(walking := walking[~self.sampled[row[walking]]]):
            symbol = self.last[row[walking]]
            row[walking] = self.before[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
        return phrase, self.order[row] + steps


def _phrases(items: list[tuple[str, bytes]], size: int):
    """Word numbers, phrases of up to ``size`` words as rows, and the item of each."""
    number, rows, item = {}, [], []
    for name, text in items:
        ids = [number.setdefault(w, len(number) + 1) for w in words_of(text)]
        for i in range(max(len(ids) - size + 1, min(len(ids), 1))):
            part = ids[i:i + size]
            rows.append([-1] * (size - len(part)) + part)
            item.append(name)
    return number, np.array(rows, np.int64).reshape(-1, size), np.array(item, object)


def _search(items: list[tuple[str, bytes]], size: int):
    number, phrases, item = _phrases(items, size)
    length = (phrases >= 0).sum(axis=1)
    least = int(length.min(initial=size))

    def shard(texts: list[bytes]) -> list[tuple[np.ndarray, set[str]]]:
        words = [words_of(t) for t in texts]
        bounds = np.cumsum([0, *map(len, words)])
        hit = np.zeros(bounds[-1] + 1, np.int32)
        found: list[set[str]] = [set() for _ in texts]
        ids = np.fromiter((i for ws in words for i in map(number.get, ws, repeat(0))), np.int64, bounds[-1])
        # passages of benchmark words that are long enough for a phrase, each closed by a 0
        stop = np.unique(np.concatenate([np.flatnonzero(ids == 0), bounds]))
        passages = [(max(a, 0), b) for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]
        places = [np.arange(a + (a < len(ids) and ids[a] == 0), b) for a, b in passages if b - a >= least]
        places = [p for p in places if len(p) >= least]
        if places and len(phrases):
            text = np.concatenate([np.append(ids[p], 0) for p in places])
            place = np.concatenate([np.append(p, -1) for p in places])
            phrase, at = FmIndex(text).find(phrases)
            at = place[at]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length[phrase], -1)
            doc = np.searchsorted(bounds, at, "right") - 1
            pairs = np.unique(np.stack([doc, phrase]), axis=1) if len(doc) else np.zeros((2, 0), np.int64)
            for d, p in pairs.T.tolist():
                found[d].add(item[p])
        covered = np.cumsum(hit) > 0
        return [(covered[a:b], f) for a, b, f in zip(bounds[:-1], bounds[1:], found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            cuts, size = [0], 0
            for i, t in enumerate(texts):
                if (size := size + len(t)) > SHARD_BYTES and i > cuts[-1]:
                    cuts, size = [*cuts, i], len(t)
            for a, b in zip(cuts, [*cuts[1:], len(texts)]):
                part, hits, items = batch.slice(a, b - a), [], []
                for (mine, names), old, had in zip(shard(texts[a:b]), part["hits"].to_pylist(), part["items"].to_pylist()):
                    if old:
                        mine = mine | np.unpackbits(unpack([old], np.uint8), count=len(mine)).astype(bool)
                    hits.append(pack(np.packbits(mine)) if mine.any() else None)
                    items.append(sorted(names | set(had or ())))
                columns = {n: part[n] for n in part.schema.names}
                columns |= {"hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.record_batch(list(columns.values()), names=list(columns))
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10, whole: bool = False) -> DataFrame:
    """Mark the words of each document that lie in ``words`` words in a row of a benchmark item.

    A word is a run of digits, letters and non-ASCII characters, with A-Z in lower case.  An item
    with fewer words is looked for whole.  Each shard of documents is indexed by an FM-index over
    the passages made of benchmark words alone (others cannot match), and all phrases are searched
    backwards at once.  A benchmark beyond ``PHRASE_BYTES`` is searched for in several passes.

    Returns doc_id, text (bytes), hits (compressed bits, one for each word; null if there are none)
    and items (sorted ids, as strings, of the items found).  Null texts have no words, null items
    and ids are the empty string, repeated rows are each marked, items that repeat an id are one
    item, empty tables are allowed, and other columns are ignored.  A text of any length is searched
    whole.  With ``whole``, other (a struct of all other columns) takes the place of doc_id.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / PHRASE_BYTES))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
    out = docs.select(other_columns() if whole else F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                      F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        out = out.mapInArrow(_search([(r[0], bytes(r[1] or b"")) for r in mine], words), out.schema)
        if part < parts - 1:
            out = cut_lineage(out)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """The documents without benchmark passages.  Rows keep their columns and are judged one by one."""
    return as_before(find_benchmark_passages(docs, benchmark, words, whole=True).where("hits is null"), docs)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [len(words_of(t or b"")) for t in batch["text"].to_pylist()]
            hits = [int(np.unpackbits(unpack([h], np.uint8)).sum()) if h else 0 for h in batch["hits"].to_pylist()]
            items = batch["items"].to_pylist()
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(words, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                "n_items": pa.array(map(len, items), pa.int64()),
                "items_sha256": pa.array([sha256(",".join(i).encode()).hexdigest() for i in items], pa.string()),
                "contaminated": pa.array([h > 0 for h in hits], pa.bool_())})

    return found.mapInArrow(count, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                   "contaminated boolean")
