"""Near-duplicate documents by 64-bit similarity fingerprints, compared exactly in tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from toxgrade.llm.blocks import NULL_ID, table_of
from toxgrade.llm.near_dedup import components
from toxgrade.session import cut_lineage, default_parallelism
from toxgrade.sources.tables import read_table

SHINGLE = 4
SEED = 42
#: Differing bits up to which two fingerprints link.
RADIUS = 4
#: Fingerprints in one tile at most, on average; two tiles meet in one task.
TILE = 1 << 18
#: Fingerprints of a tile that are compared or skipped together.
STRIP = 256
#: Shingles whose bits are counted at once.
STEP = 1 << 16
#: Parts of a fingerprint whose bits are counted, as (lowest bit, bits).  Tiles are cut from the
#: fingerprints in the order of these counts, so the counts differ little within a tile.
PARTS = ((0, 64), (32, 32), (48, 16), (16, 16), (56, 8), (40, 8), (24, 8), (8, 8))
#: Parts that do not overlap: the differences of their counts add up to a bound for the differing bits.
SEPARATE = tuple((8 * i, 8) for i in range(8))


def fingerprint(text: bytes) -> int:
    """Bits set in more than half of the hashes of all four-word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, starts = b" ".join(words), np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends[min(SHINGLE, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), STEP):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:at + STEP], ends[at:at + STEP])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > len(ends) else "0" for c in counts), 2)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py() or b"") for t in batch["text"]], np.uint64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "print": pa.array(prints.view(np.int64))})


def _bits(prints: np.ndarray, parts: tuple) -> np.ndarray:
    """Population count of each part of each fingerprint."""
    return np.stack([np.bitwise_count(prints >> np.uint64(low) & np.uint64((1 << n) - 1)) for low, n in parts], axis=1).astype(np.int16)


def _strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted tile as strips of fingerprints with their ids."""
    for batch in batches:
        prints, ids = batch["print"].to_numpy().view(np.uint64), batch["id"].to_numpy()
        cuts = range(0, len(prints), STRIP)
        total = np.bitwise_count(prints)
        yield pa.record_batch({
            "tile": batch["tile"].take(pa.array(cuts)), "prints": pa.array([prints[i:i + STRIP].tobytes() for i in cuts], pa.binary()),
            "ids": pa.array([ids[i:i + STRIP].tobytes() for i in cuts], pa.binary()),
            "least": pa.array([int(total[i:i + STRIP].min()) for i in cuts], pa.int32()),
            "most": pa.array([int(total[i:i + STRIP].max()) for i in cuts], pa.int32())})


class Forest:
    """Classes of positions joined so far."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while not np.array_equal(up, above := self.parent[up]):
            up = above
        self.parent[at] = up
        return np.unique(up)


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the fingerprints of two tiles, or within one; as many as join their classes, not every pair.

    Two strips are skipped if the population counts of their fingerprints' parts keep them apart.
    """
    i, j = (k.as_py() for k in key)
    tiles = table["tile"].to_pylist()
    prints = [np.frombuffer(c, np.uint64) for c in table["prints"].to_pylist()]
    ids = np.concatenate([np.frombuffer(c, np.int64) for c in table["ids"].to_pylist()])
    starts = np.concatenate([[0], np.cumsum([len(p) for p in prints])])
    counts = [_bits(p, SEPARATE) for p in prints]
    low, high = np.array([c.min(axis=0) for c in counts]), np.array([c.max(axis=0) for c in counts])
    forest, out = Forest(len(ids)), []
    order = np.array(tiles)
    for a in np.flatnonzero(order == i):
        others = np.flatnonzero(order == j)
        others = others[others >= a] if i == j else others
        apart = np.maximum(np.maximum(low[others] - high[a], low[a] - high[others]), 0).sum(axis=1)
        others = others[apart <= RADIUS]
        if not len(others):
            continue
        right = np.concatenate([prints[b] for b in others])
        place = np.concatenate([np.arange(starts[b], starts[b + 1]) for b in others])
        for row, mine in enumerate(prints[a], starts[a]):
            near = np.flatnonzero(np.bitwise_count(right ^ mine) <= RADIUS)
            if len(near) > (i == j):
                roots = forest.roots(np.append(place[near], row))
                forest.parent[roots] = roots[0]
                out += [(ids[r], ids[roots[0]]) for r in roots[1:]]
    return table_of(out, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b) ids that join all fingerprints within ``RADIUS`` bits; ``prints`` holds each (print, id) once."""
    tiles = max(1, math.ceil(prints.count() / TILE), default_parallelism(prints.sparkSession))
    counts = [F.bit_count(F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << n) - 1 if n < 64 else -1))) for low, n in PARTS]
    strips = cut_lineage(prints.repartitionByRange(tiles, *counts, "print").sortWithinPartitions(*counts, "print")
                         .withColumn("tile", F.spark_partition_id())
                         .mapInArrow(_strips, "tile int, prints binary, ids binary, least int, most int"))
    # tiles meet at each population count that one has and the other has within the radius
    tile = strips.groupBy("tile").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    left = tile.select(F.col("tile").alias("i"), F.explode(F.sequence("least", "most")).alias("bits"))
    right = tile.select(F.col("tile").alias("j"), F.explode(F.sequence(F.col("least") - RADIUS, F.col("most") + RADIUS)).alias("bits"))
    pairs = left.join(right, "bits").select(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")).distinct()
    members = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("tile"))
    return members.join(strips, "tile").groupBy("i", "j").applyInArrow(_links, "a long, b long")


def fingerprint_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the least doc_id that links lead to) of each document.

    A fingerprint bit is set if more than half of the text's four-word shingles (A-Z lower-cased)
    have it in their XXH64 hash.  Fingerprints link if they differ in at most four bits.  All
    distinct fingerprints are compared, in tiles of similar population counts; tiles whose counts
    differ by more than the radius cannot hold a link and are skipped.  The work of the comparison
    grows with the square of the number of distinct fingerprints, divided by what the counts rule out.

    Null, empty and blank texts have fingerprint zero and link like any other.  A text of fewer than
    four words is one shingle.  A null id counts as the least and is its own component id, rows that
    repeat an id share a component, an empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = cut_lineage(texts.mapInArrow(_fingerprints, "doc_id long, print long"))
    rows = rows.withColumn("id", F.coalesce("doc_id", F.lit(NULL_ID)))
    first = cut_lineage(rows.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    repeated = rows.select("id", "print").distinct().groupBy("id").agg(F.count("*").alias("n"), F.min("print").alias("print")).where("n > 1")
    # a repeated id with several fingerprints ties their classes
    same_id = (rows.join(repeated.select("id"), "id").select("id", "print").join(first.select("print", F.col("id").alias("b")), "print")
               .select(F.col("id").alias("a"), "b"))
    found = components(link_fingerprints(first.select("print", "id")).unionAll(same_id))
    classes = cut_lineage(first.join(found.withColumnRenamed("class_id", "least"), "id", "left")
                          .select("print", "copies", F.coalesce("least", "id").alias("class")))
    # at most a thousand fingerprints can each hold a thousandth of all rows
    often = classes.where(F.col("copies") * 1000 > rows.count())
    hot = rows.join(F.broadcast(often), "print")
    rest = rows.join(F.broadcast(often), "print", "left_anti").join(classes, "print")
    return hot.unionByName(rest).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                        F.when(F.col("class") != NULL_ID, F.col("class")).alias("component_id"))


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of near copies of each document."""
    return fingerprint_duplicates(read_table(spark, sf_dir, "documents"))
