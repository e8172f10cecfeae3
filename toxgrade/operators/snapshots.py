"""Cumulative snapshots of numbered rows: snapshot k holds the rows with seq < k*B.

Figures per snapshot (class counts, metrics, document frequencies, manifests)
are computed per block of B positions and summed cumulatively, so no input
row is copied once per snapshot.  Only the queries whose output *is* every
snapshot's rows expand them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxgrade.functions.labels import rule_prediction, split_side, toxicity_level
from toxgrade.functions.text import normalize_text
from toxgrade.operators.evaluate import confusion_counts, summary_metrics
from toxgrade.operators.features import term_frequencies
from toxgrade.operators.sequence import (block_of, cumulative_by_snapshot, explode_snapshots,
                                         snapshot_count)
from toxgrade.schemas import FLAGS

DEFAULT_STEP = 53190
LABEL = "toxicity_level"


def count_snapshots(numbered: DataFrame, step: int) -> int:
    return snapshot_count(numbered.count(), step)


def snapshot_rows(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """(batch_number, seq, comment_text, flags) for every snapshot."""
    return explode_snapshots(numbered, step, snapshots).select(
        F.col("batch_number").cast("int"), "seq", "comment_text", *FLAGS)


def training_rows(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """Every snapshot's labelled, normalised and split rows; a row's side never changes."""
    base = numbered.select("seq", split_side(F.col("seq")).alias("side"),
                           toxicity_level().alias(LABEL),
                           normalize_text(F.col("comment_text")).alias("comment_text"))
    return explode_snapshots(base, step, snapshots).select(
        F.col("batch_number").cast("int"), "seq", "side", LABEL, "comment_text")


def manifests(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """Size and end position of every snapshot; earlier manifests never change."""
    spark = numbered.sparkSession
    schema = ("batch_number INT, rows BIGINT, last_seq BIGINT, last_partition INT, "
              "last_offset BIGINT, partitions INT, null_labels BIGINT")
    if snapshots <= 0:
        return spark.createDataFrame([], schema)
    inside = numbered.where(F.col("seq") < snapshots * step).withColumn("block", block_of("seq", step))
    ends = inside.where((F.col("seq") + 1) % step == 0).select(
        ((F.col("seq") + 1) / step).cast("int").alias("batch_number"),
        F.col("seq").alias("last_seq"), F.col("partition").alias("last_partition"),
        F.col("offset").alias("last_offset"))
    nulls = inside.groupBy("block").agg(
        F.sum(toxicity_level().isNull().cast("long")).alias("null_labels"))
    null_cum = cumulative_by_snapshot(nulls.withColumn("_all", F.lit(1)), ["_all"],
                                      ["null_labels"], snapshots).drop("_all")
    first_block = inside.groupBy("partition").agg(F.min("block").alias("block"))
    parts = cumulative_by_snapshot(first_block.withColumn("partitions", F.lit(1)),
                                   ["partition"], ["partitions"], snapshots)
    part_counts = parts.groupBy("batch_number").agg(F.sum("partitions").cast("int").alias("partitions"))
    out = (ends.join(null_cum, "batch_number", "left").join(part_counts, "batch_number", "left"))
    return out.select("batch_number", (F.col("batch_number") * F.lit(step)).cast("long").alias("rows"),
                      "last_seq", "last_partition", "last_offset", "partitions",
                      F.coalesce("null_labels", F.lit(0)).cast("long").alias("null_labels"))


def label_counts(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """Rows per toxicity level (null its own group) in every snapshot, with share of k*B."""
    blocks = (numbered.where(F.col("seq") < snapshots * step)
              .groupBy(block_of("seq", step).alias("block"), toxicity_level().alias(LABEL))
              .agg(F.count(F.lit(1)).alias("rows")))
    cum = cumulative_by_snapshot(blocks, [LABEL], ["rows"], snapshots)
    return cum.select(F.col("batch_number").cast("int"), LABEL, F.col("rows").cast("long"),
                      (F.col("rows") / (F.col("batch_number") * F.lit(float(step)))).alias("share"))


def split_label_counts(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """Rows per (side, toxicity level) in every snapshot, with the share of that side, so each
    retraining run can be checked to see every class on both sides of its split."""
    blocks = (numbered.where(F.col("seq") < snapshots * step)
              .groupBy(block_of("seq", step).alias("block"), split_side(F.col("seq")).alias("side"),
                       toxicity_level().alias(LABEL))
              .agg(F.count(F.lit(1)).alias("rows")))
    cum = cumulative_by_snapshot(blocks, ["side", LABEL], ["rows"], snapshots)
    per_side = Window.partitionBy("batch_number", "side")
    return cum.select(F.col("batch_number").cast("int"), "side", LABEL, F.col("rows").cast("long"),
                      (F.col("rows") / F.sum("rows").over(per_side)).alias("share"))


def rule_metrics(numbered: DataFrame, step: int, snapshots: int) -> DataFrame:
    """Accuracy and weighted F1 of the rule stand-in on each snapshot's labelled test rows."""
    test = (numbered.where((F.col("seq") < snapshots * step) & (split_side(F.col("seq")) == "test"))
            .select(block_of("seq", step).alias("block"), toxicity_level().alias("label"),
                    rule_prediction().alias("prediction"))
            .where(F.col("label").isNotNull()))
    blocks = confusion_counts(test, "label", "prediction", by=("block",))
    cum = cumulative_by_snapshot(blocks, ["label", "prediction"], ["rows"], snapshots)
    metrics = summary_metrics(cum, by=("batch_number",))
    return metrics.select(F.col("batch_number").cast("int"), F.col("rows").alias("test_rows"),
                          "accuracy", "weighted_f1")


def snapshot_idf(numbered: DataFrame, step: int, snapshots: int, num_features: int = 15000) -> DataFrame:
    """IDF of every snapshot's train side at once: document frequencies per block, summed."""
    train = (numbered.where((F.col("seq") < snapshots * step) & (split_side(F.col("seq")) == "train"))
             .select("seq", normalize_text(F.col("comment_text")).alias("comment_text")))
    tf = term_frequencies(train, ["seq"], num_features)
    df_blocks = (tf.groupBy(block_of("seq", step).alias("block"), "bucket")
                 .agg(F.count(F.lit(1)).alias("doc_freq")))
    docs = (train.groupBy(block_of("seq", step).alias("block")).agg(F.count(F.lit(1)).alias("m"))
            .withColumn("_all", F.lit(1)))
    m_cum = cumulative_by_snapshot(docs, ["_all"], ["m"], snapshots).drop("_all")
    cum = cumulative_by_snapshot(df_blocks, ["bucket"], ["doc_freq"], snapshots)
    # one row per snapshot: bounded by K, broadcast
    joined = cum.join(F.broadcast(m_cum), "batch_number")
    return joined.select(F.col("batch_number").cast("int"), "bucket",
                         F.col("doc_freq").cast("long"),
                         F.log((F.col("m") + 1) / (F.col("doc_freq") + 1)).alias("idf"))


ARRIVAL_BLOCK = 1 << 16


def with_arrival_time(records: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Add ``arrival``: when a consumer can have seen the record -- the latest producer time
    of it and every earlier offset of its partition (a partition is read in offset order, so a
    record whose clock runs behind still arrives after its predecessors).

    The running maximum is taken per block of offsets: block maxima get a prefix maximum
    per partition (one small row per block), and only rows inside one block share a window.
    """
    blk = F.floor(F.col("offset") / block).cast("long")
    tagged = records.withColumn("_blk", blk)
    maxima = tagged.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_m"))
    before = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = maxima.select("topic", "partition", "_blk", F.max("_m").over(before).alias("_p"))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0)
    running = tagged.withColumn("_r", F.max("timestamp").over(inside))
    joined = running.join(prefix, ["topic", "partition", "_blk"], "left")
    arrival = F.when(F.col("_p").isNull(), F.col("_r")).otherwise(F.greatest("_r", "_p"))
    return joined.withColumn("arrival", arrival).drop("_blk", "_r", "_p")


# Arrival order on a live multi-partition topic: arrival time, then position.
ARRIVAL_ORDER = ["arrival", "partition", "offset"]
