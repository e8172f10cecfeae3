"""Corpus preparation: labels, normalised text, splits, class balancing, checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxgrade.functions.labels import (SPLIT_SEED, UNDERSAMPLE_SEED, hash_bucket, sort_hash,
                                       split_side, toxicity_level)
from toxgrade.functions.text import normalize_text
from toxgrade.schemas import FLAGS
from toxgrade.session import cut_lineage

log = logging.getLogger(__name__)

LABEL = "toxicity_level"


def one_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse copies: rows equal in ``key`` are identical, so any one stands for all."""
    return df.dropDuplicates([key])


def with_label(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    return df.withColumn(label_col, toxicity_level())


def label_corpus(corpus: DataFrame, key: str = "id", text_col: str = "comment_text") -> DataFrame:
    """Training rows: one per id, the toxicity level and the normalised text."""
    return one_row_per_id(corpus, key).select(
        key, toxicity_level().alias(LABEL), normalize_text(F.col(text_col)).alias(text_col))


def with_split(df: DataFrame, key: str = "id", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (0..99) and ``side`` from the md5 hash rule of ``key``."""
    return (df.withColumn("bucket", hash_bucket(F.col(key), seed))
              .withColumn("side", split_side(F.col(key), seed)))


def train_test_split(corpus: DataFrame, key: str = "id") -> DataFrame:
    """One row per id with its hash bucket and side; independent of order and partitioning."""
    return with_split(one_row_per_id(corpus, key).select(key), key).select(key, "bucket", "side")


def split_label_counts(corpus: DataFrame, key: str = "id") -> DataFrame:
    """Rows per (side, toxicity level), every row counted, with the share of its side."""
    counts = (corpus.select(split_side(F.col(key)).alias("side"), toxicity_level().alias(LABEL))
              .groupBy("side", LABEL).agg(F.count(F.lit(1)).alias("rows")))
    per_side = Window.partitionBy("side")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_side))


def labelled_side(corpus: DataFrame, side: str, key: str = "id") -> DataFrame:
    """Rows of one side (repeats kept) with a non-null toxicity level."""
    return (corpus.where(split_side(F.col(key)) == side)
            .withColumn(LABEL, toxicity_level())
            .where(F.col(LABEL).isNotNull()))


def level_counts(rows: DataFrame, label_col: str = LABEL) -> dict[float, int]:
    """Rows per level; at most one row per class, so safe to bring to the driver."""
    return {r[label_col]: r["n"] for r in
            rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def undersample(rows: DataFrame, key: str = "id", label_col: str = LABEL,
                seed: int = UNDERSAMPLE_SEED, counts: dict[float, int] | None = None) -> DataFrame:
    """Keep, from every level, the m rows with the smallest md5('<seed>:' || key).

    m is the size of the rarest level.  No level is ever gathered into one
    task: rows are binned by the first four hex digits of their hash, bin
    sizes are counted (at most 65,536 bins per level), whole bins below each
    level's cut are kept, and only the single bin that straddles the cut is
    ranked.  Rows tied on the hash are identical copies of one id, so that bin
    is ranked by distinct hash with its copies counted map-side, and the kept
    copies are made again in chunks: a heavily repeated id never lands whole
    in one task.
    """
    counts = counts if counts is not None else level_counts(rows, label_col)
    if not counts:
        return rows.select(key, label_col).limit(0)
    m = min(counts.values())
    hashed = rows.withColumn("_h", sort_hash(F.col(key), seed)).withColumn(
        "_bin", F.substring("_h", 1, 4))
    bins = hashed.groupBy(label_col, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label_col).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (bins.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_need", F.lit(m) - F.col("_before"))
            .where(F.col("_need") > 0))
    tagged = hashed.join(bins.select(label_col, "_bin", "_n", "_need"), [label_col, "_bin"])
    whole = tagged.where(F.col("_n") <= F.col("_need"))
    straddling = tagged.where(F.col("_n") > F.col("_need"))
    copies = straddling.groupBy(label_col, "_bin", "_need", "_h", key).agg(
        F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(label_col, "_bin").orderBy("_h").rowsBetween(
        Window.unboundedPreceding, -1)
    taken = (copies.withColumn("_prior", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
             .withColumn("_take", F.least(F.col("_c"), F.col("_need") - F.col("_prior")))
             .where(F.col("_take") > 0))
    cut = repeat_rows(taken.select(key, label_col, "_take"), "_take")
    return whole.select(key, label_col).unionByName(cut.select(key, label_col))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Each row ``count_col`` times (the column is dropped).

    A count is cut into chunks of at most ``chunk`` rows, and the chunks are
    spread over the cluster before they are expanded, so one large count is
    generated by many tasks.
    """
    n = F.col(count_col).cast("long")
    last_chunk = F.floor((n - 1) / F.lit(chunk)).cast("long")
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
              .withColumn("_len", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(*[c for c in df.columns if c != count_col], "_chunk")
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
            .drop(count_col, "_chunk", "_len", "_copy"))


def approx_undersample(rows: DataFrame, key: str = "id", label_col: str = LABEL,
                       seed: int = UNDERSAMPLE_SEED,
                       counts: dict[float, int] | None = None) -> DataFrame:
    """Keep each row of level l independently with probability m / c_l, in one pass."""
    counts = counts if counts is not None else level_counts(rows, label_col)
    if not counts:
        return rows.select(key, label_col).limit(0)
    m = min(counts.values())
    keep = None
    for level, c in counts.items():
        cond = F.col(label_col) == F.lit(level)
        keep = (F.when(cond, F.lit(m / c)) if keep is None else keep.when(cond, F.lit(m / c)))
    return (rows.withColumn("_p", keep.otherwise(F.lit(0.0)))
            .where(F.rand(seed) < F.col("_p")).select(key, label_col))


def random_split(corpus: DataFrame, weights=(0.8, 0.2), seed: int = SPLIT_SEED,
                 key: str = "id") -> DataFrame:
    """The trainer's random split: every row to exactly one side; depends on partitioning."""
    train, test = corpus.select(key).randomSplit(list(weights), seed=seed)
    return (train.withColumn("side", F.lit("train"))
            .unionByName(test.withColumn("side", F.lit("test"))))


BLANK_PATTERN = "^[ \\t\\n\\r\\x0B\\f\\x{00A0}]*\\z"


def corpus_problems(corpus: DataFrame, key: str = "id", text_col: str = "comment_text",
                    flags=FLAGS) -> DataFrame:
    """One row per (id, problem): repeated ids, null or blank text, null or out-of-range flags,
    and copies that differ.  Everything is a partial aggregate per id, so a heavily repeated id
    is combined map-side rather than gathered."""
    text = F.col(text_col)
    any_flag_null = F.lit(False)
    any_out_of_range = F.lit(False)
    for f in flags:
        any_flag_null = any_flag_null | F.col(f).isNull()
        any_out_of_range = any_out_of_range | (F.col(f).isNotNull() & ~F.col(f).isin(0, 1))
    whole_row = F.struct(*[F.col(c) for c in corpus.columns])
    per_id = corpus.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(text.isNull().cast("int")).alias("text_null"),
        F.max((text.isNotNull() & text.rlike(BLANK_PATTERN)).cast("int")).alias("text_blank"),
        F.max(any_flag_null.cast("int")).alias("flag_null"),
        F.max(any_out_of_range.cast("int")).alias("flag_out_of_range"),
        F.min(whole_row).alias("_lo"), F.max(whole_row).alias("_hi"))
    problems = F.array(
        F.when(F.col("copies") > 1, F.lit("id_repeated")),
        F.when(F.col("text_null") == 1, F.lit("text_null")),
        F.when(F.col("text_blank") == 1, F.lit("text_blank")),
        F.when(F.col("flag_null") == 1, F.lit("flag_null")),
        F.when(F.col("flag_out_of_range") == 1, F.lit("flag_out_of_range")),
        F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("copies_differ")))
    return per_id.select(key, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
                         "copies")


def check_corpus(corpus: DataFrame, on_problem: str = "warn", key: str = "id") -> DataFrame:
    """Check the corpus before publishing it.  ``on_problem`` is 'warn' (log and go on)
    or 'fail' (raise when any problem is found).  Returns the findings."""
    if on_problem not in ("warn", "fail"):
        raise ValueError("on_problem must be 'warn' or 'fail'")
    findings = cut_lineage(corpus_problems(corpus, key))  # one pass serves the summary and the result
    summary = findings.groupBy("problem").agg(F.count(F.lit(1)).alias("ids")).collect()
    if summary:
        text = ", ".join(f"{r['problem']}: {r['ids']}" for r in sorted(summary, key=lambda r: r[0]))
        if on_problem == "fail":
            raise ValueError(f"corpus check failed ({text})")
        log.warning("corpus check found problems (%s)", text)
    return findings
