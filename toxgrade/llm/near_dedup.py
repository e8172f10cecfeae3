"""Near-duplicate documents by order-sensitive min-hashing and alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from toxgrade.llm.blocks import BLOCK_BYTES, NULL_ID, pack, table_of, unpack
from toxgrade.session import cut_lineage
from toxgrade.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a text, and least shingles in each: two texts at the threshold share one of the
#: sketches with a probability of over 0.9999, two that share a third of their shingles with 0.2.
SKETCHES, LEAST = 20, 4
#: How many central texts of a bucket the others are aligned with, each time those that matched none yet.
LEADERS = 3
#: Texts in a bucket up to which those still in different classes are paired by a join; larger buckets are dealt into parts.
FEW = 32
#: Texts in one part of a large bucket; every two parts meet.
PART = 512
#: Counts of shingles by their last bits, which bound from below how much two texts differ.
BINS = 256
FACTORS = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) ^ 0xD6E8FEB86659FD93) & (1 << 64) - 1 | 1 for i in range(SKETCHES)], np.uint64)


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of each five words in a row; of all words if there are fewer."""
    size = max(len(words) - SHINGLE + 1, min(len(words), 1))
    out = np.zeros(size, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        out = (out ^ words[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def _labelled(values: np.ndarray) -> np.ndarray:
    """Tell the occurrences of a repeated shingle apart by their number."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], np.diff(values[order]) != 0])
    number = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    out = values.copy()
    out[order] += number.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out


def sketch(values: np.ndarray) -> list[int]:
    """For each hash function, its least shingles in the order of the text, as one number."""
    values, out = _labelled(values), []
    for i, factor in enumerate(FACTORS):
        h = values * factor
        h ^= h >> np.uint64(32)
        least = np.argpartition(h, LEAST - 1)[:LEAST] if len(h) > LEAST else np.arange(len(h))
        out.append(xxh3_64_intdigest(values[np.sort(least)].tobytes(), seed=i) - (1 << 63))
    return out


def _common(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Length of the longest common subsequence, aligned within ``most`` places of the diagonal."""
    if abs(len(a) - len(b)) > most:
        return 0
    padded = np.concatenate([np.zeros(most, np.uint64), b, np.zeros(most + len(a) + 1, np.uint64)])
    row = np.zeros(2 * most + 2, np.int32)
    for i, shingle in enumerate(a):
        inside = padded[i:i + 2 * most + 1] == shingle
        row[:-1] = np.maximum.accumulate(np.maximum(row[:-1] + inside, row[1:]))
    return int(row[len(b) - len(a) + most])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order over all shingles of both texts; 0 if that is below ``least``."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return float(total == 0)
    needed = least / (1 + least) * total
    if len(np.intersect1d(_labelled(a), _labelled(b), assume_unique=True)) < needed - 1e-9:
        return 0.0
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    head = int(differ.argmax()) if differ.any() else n
    differ = a[::-1][:n - head] != b[::-1][:n - head]
    tail = int(differ.argmax()) if differ.any() else n - head
    same = head + tail + _common(a[head:len(a) - tail], b[head:len(b) - tail], int(total - 2 * needed + 1e-9))
    return same / (total - same) if same >= needed - 1e-9 else 0.0


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, text in zip(batch["id"].to_pylist(), batch["text"]):
            words = words_of(text.as_py())
            hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            rows.append((i, xxh3_128_digest(hashes.tobytes()), sketch(shingles(hashes)) if words else []))
        yield pa.record_batch(list(map(list, zip(*rows))) or [[]] * 3, schema=pa.schema(
            [("id", pa.int64()), ("words", pa.binary()), ("sketch", pa.list_(pa.int64()))]))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = []
        for text in batch["text"]:
            words = words_of(text.as_py())
            cells.append(pack(np.fromiter((xxh3_64_intdigest(w) & 0xFFFFFFFF for w in words), np.uint32, len(words))))
        yield pa.record_batch({"id": batch["id"], "seq": pa.array(cells, pa.binary())})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read(cell: bytes) -> np.ndarray:
        return shingles(unpack([cell], np.uint32).astype(np.uint64))

    for batch in batches:
        same = [similarity(read(a), read(b)) > 0 for a, b in zip(batch["seq_a"].to_pylist(), batch["seq_b"].to_pylist())]
        yield pa.record_batch({"a": batch["a"], "b": batch["b"], "same": pa.array(same, pa.bool_())})


def _links_between(key: tuple, table: pa.Table) -> pa.Table:
    """Links that join the classes of similar texts in two parts of a bucket, or within one part.

    Texts already in one class need no link.  Two texts differ in at least as many shingles as their
    ``BINS`` counts do, so only those that this leaves possible are aligned.
    """
    def read(at: int) -> np.ndarray:
        return shingles(unpack([cells[at]], np.uint32).astype(np.uint64))

    ids, cells = table["id"].to_numpy(), table["seq"].to_pylist()
    of, part = table["class_id"].to_numpy().copy(), table["part"].to_numpy()
    bins, size, out = np.zeros((len(ids), BINS), np.int32), np.zeros(len(ids), np.int64), []
    for i in range(len(ids)):
        bins[i] = np.bincount((read(i) % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        size[i] = bins[i].sum()
    for a in range(len(ids)):
        apart = a + 1 + np.flatnonzero((of[a + 1:] != of[a]) & ((part[a + 1:] != part[a]) | (key[2].as_py() == key[3].as_py())))
        differ = np.abs(bins[apart] - bins[a]).sum(axis=1)
        apart = apart[differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (size[apart] + size[a]) + 1e-6]
        mine = read(a) if len(apart) else None
        while len(apart):
            b, apart = apart[0], apart[1:]
            if similarity(mine, read(b)):
                out.append((ids[a], ids[b]))
                of[of == of[b]] = of[a]
                apart = apart[of[apart] != of[a]]
    return table_of(out, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _links_in_large_buckets(members: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links between classes that share a bucket; ``members`` are (n, hash, id, class_id)."""
    members = members.join(sequences.select("id", F.octet_length("seq").alias("bytes")), "id")
    parts = F.ceil(F.greatest(F.count("*") / PART, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    mixed = members.groupBy("n", "hash").agg(parts.alias("parts"), (F.min("class_id") < F.max("class_id")).alias("mixed"))
    dealt = (members.join(mixed.where("mixed"), ["n", "hash"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("n", "hash", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id", "class_id"))
    return cut_lineage(dealt.join(sequences, "id").groupBy("n", "hash", "i", "j").applyInArrow(_links_between, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) of every linked id, where ``class_id`` is the least id that links lead to.

    Each round ties all neighbours of an id to the least of them, first the larger neighbours, then
    the smaller ones, until nothing changes.  Only minima meet in one place.
    """
    def tie(edges: DataFrame, low: DataFrame) -> DataFrame:
        least = low.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())

    links, before = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .where("a <> b").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both.where("b > a"), both)
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = cut_lineage(tie(large, large))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document; a class is linked by near copies, its id the least doc_id.

    Two texts are near copies if at least 0.8 of their five-word shingles (lower case) align in the
    same order.  Equal word sequences form one class at once.  Each other text is sketched: twenty
    times the least occurrence-labelled shingles, in the order of the text.  Texts with an equal
    sketch are aligned, within the band that the threshold allows, with the most central of them:
    the one that shares sketches with the most texts, as the origin of edited copies does.  Those
    that differ from it try the next most central one, ``LEADERS`` times in all, so work grows with
    the size of a bucket and not with its square.  Then all texts of a bucket that are still in
    different classes are compared, so one that resembles only outlying copies of a group joins it.

    Texts without words (null, empty, blank) are alone in their classes, a null id counts as the
    least and is its own class id, rows that repeat an id share a class, an empty table gives no
    rows, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(texts.mapInArrow(_sketches, "id long, words binary, sketch array<long>"))
    first = sketched.where("size(sketch) > 0").groupBy("words").agg(F.min("id").alias("first"), F.min_by("sketch", "id").alias("sketch"))
    first = cut_lineage(first)
    member = first.select(F.col("first").alias("id"), F.posexplode("sketch").alias("n", "hash"))
    shared = member.groupBy("n", "hash").agg(F.count("*").alias("size")).where("size > 1")
    member = cut_lineage(member.join(shared, ["n", "hash"]))
    central = member.groupBy("id").agg(F.sum("size").alias("mates"))
    member = cut_lineage(member.join(central, "id"))
    mates = member.select("id", "n", "hash", "size")
    needed = member.select("id").distinct()
    sequences = cut_lineage(texts.join(needed, "id", "left_semi").mapInArrow(_sequences, "id long, seq binary").dropDuplicates(["id"]))
    # an id stands for its text's first copy, so copies take no part in the search for classes
    copies = sketched.join(first.select("words", "first"), "words").select("id", "first").distinct()
    stands = cut_lineage(copies.groupBy("id").agg(F.min("first").alias("first"), F.max("first").alias("last")))
    links = (copies.join(stands.where("first < last").select("id", F.col("first").alias("a")), "id")
             .select("a", F.col("first").alias("b")).where("a <> b"))

    def align(pairs: DataFrame) -> DataFrame:
        return cut_lineage(
            pairs.select("a", "b").distinct()
            .join(sequences.select(F.col("id").alias("b"), F.col("seq").alias("seq_b")), "b")
            .join(sequences.select(F.col("id").alias("a"), F.col("seq").alias("seq_a")), "a")
            .select("a", "b", "seq_a", "seq_b").mapInArrow(_verify, "a long, b long, same boolean"))

    for _ in range(LEADERS):
        lead = member.groupBy("n", "hash").agg(F.max_by("id", F.struct("mates", "id")).alias("a"))
        pairs = member.join(lead, ["n", "hash"]).where("id <> a")
        checked = align(pairs.withColumnRenamed("id", "b"))
        links = links.unionAll(checked.where("same").select("a", "b"))
        other = checked.where("not same").select("a", F.col("b").alias("id"))
        member = cut_lineage(pairs.join(other, ["a", "id"], "left_semi").select("id", "n", "hash", "mates"))
        if member.isEmpty():
            break
    found = components(links)
    mates = mates.join(found, "id", "left").select("n", "hash", "size", "id", F.coalesce("class_id", "id").alias("class_id"))
    few, many = (mates.where(w).drop("size") for w in (F.col("size") <= FEW, F.col("size") > FEW))
    apart = (few.withColumnsRenamed({"id": "a", "class_id": "class_a"})
             .join(few.withColumnsRenamed({"id": "b", "class_id": "class_b"}), ["n", "hash"]).where("a < b and class_a <> class_b"))
    found = components(found.select(F.col("id").alias("a"), F.col("class_id").alias("b"))
                       .unionAll(align(apart).where("same").select("a", "b"))
                       .unionAll(_links_in_large_buckets(many, sequences)))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    ids = ids.withColumn("id", F.coalesce("doc_id", F.lit(NULL_ID)))
    found = found.select(F.col("id").alias("first"), "class_id")
    out = F.coalesce("class_id", "first", "id")
    return ids.join(stands.select("id", "first"), "id", "left").join(found, "first", "left").select("doc_id", F.when(out != NULL_ID, out).alias("class_id"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies of each document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
