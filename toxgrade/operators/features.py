"""Text features: tokens, stop words, hashed term counts, IDF, TF-IDF and scaling.

The tokeniser, stop-word and hashing stages are MLlib's own JVM stages, the
same ones a saved model applies, so long-form tables here agree with what a
model sees.  Sparse vectors are unpacked to (bucket, value) rows without ever
being densified.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxgrade.functions.text import (CLEAN_COL, DEFAULT_BUCKETS, FILTERED_COL, RAW_FEATURES_COL,
                                     TEXT_COL, WORDS_COL, hashing_stage, normalizer_stage,
                                     sparse_entries, stop_words_stage, tokenizer_stage)


def token_columns(df: DataFrame, text_col: str = TEXT_COL, stop_words: bool = True,
                  num_features: int | None = None) -> DataFrame:
    """Add clean text, tokens, filtered tokens and (optionally) hashed term counts."""
    stages = [normalizer_stage(text_col, CLEAN_COL), tokenizer_stage(CLEAN_COL, WORDS_COL)]
    if stop_words:
        stages.append(stop_words_stage(WORDS_COL, FILTERED_COL))
    if num_features:
        stages.append(hashing_stage(num_features, FILTERED_COL, RAW_FEATURES_COL))
    return PipelineModel(stages).transform(df)


def _positions(df: DataFrame, key: str, array_col: str) -> DataFrame:
    return df.select(key, F.posexplode(array_col).alias("position", "token")).select(
        key, F.col("position").cast("int").alias("position"), "token")


def tokens(df: DataFrame, key: str = "id", text_col: str = TEXT_COL) -> DataFrame:
    """(key, position, token) for every token of the normalised text."""
    return _positions(token_columns(df.select(key, text_col), text_col, stop_words=False),
                      key, WORDS_COL)


def filtered_tokens(df: DataFrame, key: str = "id", text_col: str = TEXT_COL) -> DataFrame:
    """(key, position, token) for tokens kept after stop-word removal, renumbered."""
    return _positions(token_columns(df.select(key, text_col), text_col), key, FILTERED_COL)


def vector_entries(df: DataFrame, vector_col: str, keep: list[str],
                   index_col: str = "bucket", value_col: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector column: keep + (index, value)."""
    unpacked = df.select(*keep, sparse_entries(F.col(vector_col)).alias("_v"))
    zipped = unpacked.select(*keep, F.inline(F.arrays_zip(
        F.col("_v.indices").alias(index_col), F.col("_v.values").alias(value_col))))
    return zipped.select(*keep, F.col(index_col).cast("int").alias(index_col),
                         F.col(value_col).alias(value_col))


def term_frequencies(df: DataFrame, keep: list[str], num_features: int = DEFAULT_BUCKETS,
                     text_col: str = TEXT_COL) -> DataFrame:
    """(keep..., bucket, tf): filtered tokens counted per hash bucket."""
    columns = keep if text_col in keep else [*keep, text_col]
    hashed = token_columns(df.select(*columns), text_col, num_features=num_features)
    return vector_entries(hashed, RAW_FEATURES_COL, keep, "bucket", "tf").withColumn(
        "tf", F.col("tf").cast("long"))


def idf_table(train_docs: DataFrame, num_features: int = DEFAULT_BUCKETS,
              text_col: str = TEXT_COL) -> tuple[DataFrame, int]:
    """(bucket, doc_freq, idf, std) of every bucket seen in training, in one pass over the texts.

    idf is ln((m + 1) / (df + 1)); std is the sample standard deviation of the TF-IDF weight.  A
    bucket's weights are its term counts times one idf, so sums of counts and of their squares are
    enough.  Each row of ``train_docs`` is one document (copies count separately).
    Returns the table (at most ``num_features`` rows) and m.
    """
    docs = train_docs.select(text_col).withColumn("_doc", F.monotonically_increasing_id())
    m = docs.count()
    tf = term_frequencies(docs, ["_doc"], num_features, text_col)
    table = (tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("_s"),
                                      F.sum(F.col("tf") * F.col("tf")).alias("_q"))
             .withColumn("idf", F.log((F.lit(m) + 1) / (F.col("doc_freq") + 1))))
    return table.select("bucket", "doc_freq", "idf", (F.col("idf") * _deviation(m)).alias("std")), m


def _deviation(n_docs: int) -> Column:
    """Sample standard deviation from the sum ``_s`` and the sum of squares ``_q``."""
    if n_docs < 2:
        return F.lit(0.0)
    var = (F.col("_q") - F.col("_s") * F.col("_s") / F.lit(float(n_docs))) / F.lit(n_docs - 1.0)
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def unseen_idf(m: int) -> float:
    """The idf of a bucket no training document has: ln(m + 1)."""
    return math.log(m + 1.0)


def tfidf(tf: DataFrame, idf: DataFrame, m: int) -> DataFrame:
    """Weight term counts by the training idf; weights of exactly 0 are kept."""
    # the idf table has at most one row per hash bucket: bounded, broadcast
    joined = tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    return joined.withColumn("weight", F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen_idf(m))))


def feature_std(train_weights: DataFrame, n_docs: int) -> DataFrame:
    """Sample standard deviation per bucket over n documents, absent entries counting as 0."""
    sums = train_weights.groupBy("bucket").agg(F.sum("weight").alias("_s"),
                                               F.sum(F.col("weight") * F.col("weight")).alias("_q"))
    return sums.select("bucket", _deviation(n_docs).alias("std"))


def scale_features(weights: DataFrame, std: DataFrame) -> DataFrame:
    """Divide each weight by its bucket's standard deviation (0 when that is 0); no centring."""
    joined = weights.join(F.broadcast(std.select("bucket", "std")), "bucket", "left")
    s = F.coalesce(F.col("std"), F.lit(0.0))
    return joined.withColumn("scaled", F.when(s > 0, F.col("weight") / s).otherwise(F.lit(0.0)))


def bucket_collisions(docs: DataFrame, bucket_counts=(10000, 15000),
                      text_col: str = TEXT_COL) -> DataFrame:
    """Hash buckets holding two or more distinct filtered tokens, per bucket count.

    Token occurrences are combined map-side per token first, so each distinct
    token is hashed once per bucket count.
    """
    toks = token_columns(docs.select(text_col), text_col).select(
        F.explode(FILTERED_COL).alias("token"))
    per_token = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    parts = []
    for n in bucket_counts:
        hashed = hashing_stage(n, "_one", "_v").transform(
            per_token.withColumn("_one", F.array("token")))
        parts.append(hashed.select(
            F.lit(n).cast("int").alias("num_buckets"),
            sparse_entries(F.col("_v")).indices.getItem(0).cast("int").alias("bucket"),
            "token", "occurrences"))
    allb = parts[0]
    for p in parts[1:]:
        allb = allb.unionByName(p)
    return (allb.groupBy("num_buckets", "bucket")
            .agg(F.count(F.lit(1)).alias("distinct_tokens"),
                 F.sum("occurrences").cast("long").alias("occurrences"))
            .where(F.col("distinct_tokens") >= 2))
