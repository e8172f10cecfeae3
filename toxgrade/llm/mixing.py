"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from toxgrade.session import cut_lineage
from toxgrade.sources.tables import read_table

#: Weights of the sources, in the order of their names, from the start again when used up.
WEIGHTS = (3, 1, 2)
#: Tokens of the mix for each token of the input, and most copies of a document.
BUDGET, MOST_COPIES = 1.5, 2
#: Parts into which keys are dealt; only the part where a budget ends is put in exact order.
BINS = 1 << 12
#: Sources up to which their plan is sent to every task: about 10 MB.
MOST_SENT = 100_000


def text_quality(text: Column) -> Column:
    """Between 0.5 and 1: half the share of characters that are neither digits nor ASCII symbols, and a half."""
    odd = F.length(F.regexp_replace(text, r"[^\x21-\x2B\x2F-\x40\x5B-\x60\x7B-\x7E]+", ""))
    return F.lit(1.0) - 0.5 * odd / F.greatest(F.length(text), F.lit(1))


def measured(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """``docs`` as a struct column ``doc``, with source, size in words and sampling key.

    With u uniform by a hash of the document and w its quality, -ln(u) / w is exponential with rate
    w, and taking the least keys first samples by weight.  The key here is that value mapped to
    [0, 1), in the same order.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    weight = text_quality(text) if quality is None else quality
    u = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), text), 11) + 0.5) / float(1 << 53)
    key = -F.log(u) / F.greatest(F.coalesce(weight.cast("double"), F.lit(1.0)), F.lit(1e-6))
    return docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                       F.least(1 - F.exp(-key), F.lit(1 - 2.0 ** -53)).alias("key"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources share the budget by weight, and none gets over ``most`` times its size.  What is over
    goes to the others by weight, so in the end all that are not full get the same level per weight:
    the first level, in the order in which sources fill up, that fills none of those left.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("full", most * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = budget * F.sum("source_size").over(every) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    last = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(every)["level"]
    target = F.least(F.coalesce(last * F.col("weight"), F.lit(float("inf"))), (most * F.col("source_size")).cast("double"))
    return rows.select("source", "source_size", target.alias("target"))


def mixing_plan(rows: DataFrame, **shares) -> DataFrame:
    """For each source its target, whole epochs, and where the selection for the rest ends.

    ``rows`` has source, size and key of each document.  Keys are summed in ``BINS`` parts first,
    so no task sorts a whole source.
    """
    rows = rows.withColumn("bin", F.floor(F.col("key") * BINS).cast("int"))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = cut_lineage(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size")))
    by_bin = Window.partitionBy("source").orderBy("bin")
    ends = bins.withColumn("after", F.sum("size").over(by_bin)).alias("b").join(
        targets.alias("t"), F.expr("b.source <=> t.source")).where("after > rest").groupBy("b.source").agg(
        F.min(F.struct("bin", F.col("after") - F.col("size"), "rest")).alias("end")).select(
        "source", F.col("end.bin").alias("end_bin"), F.col("end.col2").alias("before"), F.col("end.rest").alias("rest"))
    ends = cut_lineage(ends)
    inside = rows.alias("r").join(ends.alias("e"), F.expr("r.source <=> e.source and r.bin = e.end_bin")).select(
        "r.source", "r.size", "r.key", "before", "rest")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = inside.withColumn("upto", upto).where("upto - size / 2 <= rest").groupBy("source").agg(F.max("key").alias("end_key"))
    return (targets.alias("t").join(ends.alias("e"), F.expr("t.source <=> e.source"), "left")
            .join(last.alias("l"), F.expr("t.source <=> l.source"), "left")
            .select("t.source", "source_size", "target", "epochs", "end_bin", "end_key"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's size and target, and the copies of each document in the mix.

    The plan has one row for each source.  Unless there are very many, every task gets it, so that
    neither the texts move nor a large source meets in one place.
    """
    plan = cut_lineage(plan)
    plan = F.broadcast(plan) if plan.count() <= MOST_SENT else plan
    bin = F.floor(F.col("key") * BINS)
    more = (bin < F.col("end_bin")) | ((bin == F.col("end_bin")) & (F.col("key") <= F.coalesce("end_key", F.lit(-1.0))))
    copies = F.col("epochs") + F.coalesce(more, F.lit(False)).cast("int")
    return rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source")).select(
        "r.*", "source_size", "target", F.least(copies, F.lit(MOST_COPIES)).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with their own columns.

    Every source gets its complete epochs first; the rest of its target is drawn by weighted
    sampling.  Whole documents are taken, so a source ends within half a document of its target.
    A null text has size 0, a null source is one of its own and comes last, repeated rows are drawn
    together, an empty table gives an empty mix, and reruns agree.
    """
    rows = measured(docs, quality)
    plan = mixing_plan(cut_lineage(rows.select("source", "size", "key")))
    return with_copies(rows, plan).select("doc", F.explode(F.expr("array_repeat(0, copies)"))).select("doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    rows = cut_lineage(measured(docs).select("doc.doc_id", "source", "size", "key"))
    return with_copies(rows, mixing_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
