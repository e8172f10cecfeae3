"""How quality filters interact: what each one removes at every place in every order."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from math import factorial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.session import cut_lineage
from toxgrade.sources.tables import read_table

SYMBOLS = b"#$%&*|"
#: Every byte that starts a character in UTF-8.
NO_CONTINUATION = bytes(b for b in range(256) if b & 0xC0 != 0x80)
#: The letters of the filters, in the order of the bits that a document's mask has for them.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: Every order of the filters, one filter longer at each level: the letters so far, the bits of those
#: applied before the last one, and the last one's bit, crossed with each cell of failed filters.
PREFIXES = """
    WITH RECURSIVE
    letters(letter, bit) AS (VALUES {letters}),
    cells AS (SELECT explode(sequence(0, {masks})) AS mask),
    orders AS (
        SELECT mask, '' AS prefix, 0 AS before, 0 AS bit FROM cells
        UNION ALL
        SELECT mask, concat(prefix, letter), before | o.bit, l.bit
        FROM orders o JOIN letters l ON ((before | o.bit) & l.bit) = 0)
    SELECT prefix, mask,
           (mask & (before | bit)) = 0 AS kept,
           (mask & bit) <> 0 AND (mask & before) = 0 AS removed,
           (mask & bit) <> 0 AND (mask & before) <> 0 AS redundant,
           mask = bit AS alone
    FROM orders WHERE prefix <> ''
"""


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails; these need no other document."""
    words = text.split()
    points = len(text) - len(text.translate(None, NO_CONTINUATION))
    capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * points,
              len(text.translate(None, SYMBOLS)) < len(text))
    return sum(f << i for i, f in enumerate(failed))


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or b"" for text in batch["text"].to_pylist()]
        yield pa.record_batch({"id": batch["id"], "part": batch["part"],
                               "digest": pa.array([md5(t).digest() for t in texts], pa.binary()),
                               "mask": pa.array(map(failed_filters, texts), pa.int32())})


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each part by the filters that they fail.

    Texts are compared by their digest.  Copies are counted before they meet, so a text that a third
    of all documents share is a few rows; what is left of it are its counts in each cell and its
    least document, the only one of them to pass the filter for copies.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(_masks, "id long, part string, digest binary, mask int")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = rows.join(known, "id", "left").fillna(False, ["good", "toxic"])
    cell = ["part", "mask", "good", "toxic"]
    least = F.min(F.struct("id", "n"))  # a null id is less than any other
    copies = (rows.groupBy("digest", *cell, "id").agg(F.count("*").alias("n"))
              .groupBy("digest", *cell).agg(F.sum("n").alias("n"), least.alias("least")))
    first = copies.groupBy("digest").agg(F.min("least.id").alias("id"), F.max(F.col("least.id").isNull()).alias("null"))
    is_first = F.when(F.col("null"), F.col("least.id").isNull()).otherwise(F.col("least.id") == F.col("first_id"))
    copies = copies.join(first.withColumnRenamed("id", "first_id"), "digest")
    passing = F.when(is_first, F.col("least.n")).otherwise(0)
    duplicate = 1 << FILTERS.index("E")
    both = F.explode(F.array(F.struct(F.col("mask").alias("mask"), passing.alias("n")),
                             F.struct((F.col("mask") + duplicate).alias("mask"), (F.col("n") - passing).alias("n"))))
    return (copies.select("part", "good", "toxic", both.alias("of")).groupBy("part", "of.mask")
            .agg(F.sum("of.n").alias("n"), F.sum(F.when(F.col("good"), F.col("of.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("of.n")).otherwise(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of each filter's effect by part, order of the filters and step.

    Filters: A under 50 words, B under 65% distinct words, C over 5% capitals, D one of ``#$%&*|``,
    E the text of a document with a smaller id.  A recursive query extends orders by one unused
    filter at a time, carries the bits applied so far, and says for each set of failed filters what
    the step does to it; the documents are counted once by part and that set.  Its size depends on
    the number of filters only, not on the documents.

    One row per part (``source``; null is the empty string), ``filter_order`` and ``step``: documents
    kept after the step, removed by it, failing its filter but removed before (``redundant``),
    failing that filter alone (``unique_fails``), removed with label quality 1 (``good_lost``) or
    toxic 1 (``toxic_lost``), and ``shapley``, the filter's removals summed over all orders.  A null
    text is empty; rows that repeat an id count each, and none of them is the other's copy; a null id
    is the smallest; an empty table gives no rows; other columns are ignored.
    """
    spark, size = docs.sparkSession, len(FILTERS)
    outcomes = cut_lineage(spark.sql(PREFIXES.format(
        letters=", ".join(f"('{f}', {1 << i})" for i, f in enumerate(FILTERS)), masks=2 ** size - 1)).coalesce(1))
    cells = failure_cells(docs, labels)
    total = lambda flag, count: F.sum(F.when(F.col(flag), F.col(count)).otherwise(0)).alias
    # bounded: one row for each prefix of an order and set of failed filters
    steps = cells.join(F.broadcast(outcomes), "mask").groupBy("part", "prefix").agg(
        total("kept", "n")("kept"), total("removed", "n")("removed"), total("redundant", "n")("redundant"),
        total("alone", "n")("unique_fails"), total("removed", "good")("good_lost"), total("removed", "toxic")("toxic_lost"))
    steps = cut_lineage(steps)
    # the orders that start with a prefix, so that its step counts once for each of them
    step = F.length("prefix")
    orders = outcomes.where((step == size) & (F.col("mask") == 0)).select(F.col("prefix").alias("filter_order"))
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step")).select(
        "*", F.expr("substring(filter_order, 1, step)").alias("prefix"))
    weight = F.element_at(F.array(*(F.lit(factorial(size - i)) for i in range(1, size + 1))), step)
    last = F.expr("right(prefix, 1)")
    shapley = steps.groupBy("part", last.alias("letter")).agg(F.sum(F.col("removed") * weight).alias("shapley"))
    return (steps.withColumn("letter", last).join(shapley, ["part", "letter"]).join(F.broadcast(places), "prefix")
            .select("part", "filter_order", "step", *(F.col(c).cast("long").alias(c) for c in (*COUNTS, "shapley"))))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Effect of five quality filters in every order, for each source of the documents."""
    return audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
