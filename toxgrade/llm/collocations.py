"""Collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from toxgrade.session import cut_lineage
from toxgrade.sources.tables import read_table

LONGEST = 5
#: Least occurrences of a phrase.
LEAST = 100
#: Phrases returned for each language.
TOP = 2000
#: Stands between pieces; no word holds it.
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
#: Bytes of text whose phrases are counted at once.
STEP = 1 << 20
#: Bits of the map of frequent word pairs that each task gets: 8 MB, whatever the corpus.
MAP_BITS = 1 << 26
#: Groups that the phrases of one language are ranked in before they meet.
RANKING_PARTS = 64


class Words:
    """Lower-case words (A-Z only) of some texts as codes, with a break between pieces."""

    def __init__(self, texts: list[bytes]):
        joined = BREAK.join(texts).lower().translate(BREAKS).replace(BREAK, b" . ")
        coded = pa.array(joined.split(), pa.binary()).dictionary_encode()
        self.names, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        at = pc.index(self.names, pa.scalar(BREAK, pa.binary())).as_py()
        whole = self.codes != at
        #: Whether a word and the one after it are in one piece.
        self.paired = whole[:-1] & whole[1:]
        self.n = int(whole.sum())

    def phrases(self, *columns: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(self.names.take(pa.array(c)) for c in columns), b" ")


def _counts(lang: str, phrases: pa.Array, f: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.repeat(lang, len(phrases)), "phrase": phrases.cast(pa.string()), "f": pa.array(f, pa.int64())})


def _counted(batches: Iterator[pa.RecordBatch], count: Callable[[str, Words], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` makes of the words of many texts of one language at a time."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py() or b""
            held.setdefault(lang, []).append(text)
            size[lang] += len(text)
            if size[lang] > STEP:
                size[lang] = 0
                yield from count(lang, Words(held.pop(lang)))
        for lang, texts in held.items():
            yield from count(lang, Words(texts))


def _short_phrases(lang: str, words: Words) -> Iterator[pa.RecordBatch]:
    """Counts of words and word pairs; the empty phrase counts all words."""
    yield _counts(lang, pa.array([b""], pa.binary()), [words.n])
    if words.n:
        known = pc.not_equal(words.names, pa.scalar(BREAK, pa.binary()))
        yield _counts(lang, words.names.filter(known), pa.array(np.bincount(words.codes)).filter(known))
        pairs, f = np.unique((words.codes[:-1] * len(words.names) + words.codes[1:])[words.paired], return_counts=True)
        yield _counts(lang, words.phrases(*np.divmod(pairs, len(words.names))), f)


def _long_phrases(lang: str, words: Words, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of phrases of three and more words whose pairs are all marked in the map ``frequent``."""
    hashes = np.array([xxh64_intdigest(w, 42) for w in words.names.to_pylist()], np.uint64)[words.codes]
    after = hashes[1:] << np.uint64(1) | hashes[1:] >> np.uint64(63)
    place = (hashes[:-1] ^ after ^ np.uint64(xxh64_intdigest(lang.encode(), 42))) % np.uint64(MAP_BITS)
    fits = words.paired & (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    run = fits
    for size in range(3, LONGEST + 1):
        run = run[:-1] & fits[size - 2:]
        at = np.flatnonzero(run)
        found = pc.value_counts(words.phrases(*(words.codes[at + i] for i in range(size))))
        yield _counts(lang, found.field("values"), found.field("counts"))


def frequent_pairs(counts: DataFrame) -> np.ndarray:
    """A map of fixed size with a bit set for each word pair in ``counts``; others may share the bit."""
    first, second = F.xxhash64(F.split("phrase", " ")[0]), F.xxhash64(F.split("phrase", " ")[1])
    after = F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63))
    place = first.bitwiseXOR(after).bitwiseXOR(F.xxhash64("lang")).bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = counts.where("phrase like '% %'").select(place.alias("p")).groupBy(F.expr("bitmap_bucket_number(p)").alias("at")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        out[(row["at"] - 1) * len(bits):row["at"] * len(bits)] = bits
    return out


def phrase_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, f): phrases of up to five words with ``LEAST`` or more occurrences within pieces.

    The empty phrase stands for all words.  A phrase is at most as frequent as each word pair in it,
    so longer ones are counted only where all pairs may be frequent.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    schema = "lang string, phrase string, f long"
    total = lambda part: part.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= LEAST) | (F.col("phrase") == ""))
    short = cut_lineage(total(texts.mapInArrow(lambda batches: _counted(batches, _short_phrases), schema)))
    known = docs.sparkSession.sparkContext.broadcast(frequent_pairs(short))

    def long_phrases(lang: str, words: Words) -> Iterator[pa.RecordBatch]:
        return _long_phrases(lang, words, known.value)

    return short.unionAll(cut_lineage(total(texts.mapInArrow(lambda batches: _counted(batches, long_phrases), schema))))


def find_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to 5 words within a piece of text (A-Z lower-cased) and occurs ``a`` times, at
    least a hundred.  Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    1000 a n / (l r), rounded down; its lowest cut counts, the first one if several are.  A phrase
    that a longer one holds at least as often as it occurs is dropped.

    The counts are kept as two streams, one in the order of the phrases' beginnings and one in that of
    their ends.  Merged in step with the phrases they give the counts of both parts and of the phrases
    that are one word longer; one word is enough, since all phrases between two are as frequent.

    A null language is ``und``, a null text has no words, repeated rows count each, equal scores are
    ranked by ``a`` and then by the phrase's bytes, an empty table gives no rows, and other columns
    are ignored.
    """
    counts = phrase_counts(docs)
    words = counts.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    counts = counts.where(F.col("phrase") != "")
    long = counts.where("phrase like '% %'")
    begin = long.select("lang", F.regexp_replace("phrase", " [^ ]+$", "").alias("phrase"), "f")
    end = long.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "f")
    longer = begin.unionAll(end).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = (long.hint("merge").join(longer, ["lang", "phrase"], "left")
            .where("longer is null or longer < f").select("lang", "phrase", F.col("f").alias("a")))
    split = F.split("phrase", " ")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(split, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("k") + 1, LONGEST), " ").alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    cuts = (cuts.hint("merge").join(left, ["lang", "left"]).hint("merge").join(right, ["lang", "right"])
            .join(F.broadcast(words), "lang"))  # one row for each language
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # the whole quotient of whole numbers, beyond 64 bits
    score = F.expr("cast(1000 as decimal(4,0)) * a_ * n_ div (l_ * r_)")
    cuts = cuts.select("*", *(exact(c).alias(f"{c}_") for c in "anlr")).withColumn("score", score)
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select(
        "lang", "phrase", "best.*")
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    order = "order by score desc, a desc, phrase"
    first = best.withColumn("rank", F.expr(f"row_number() over (partition by lang, part {order})")).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
