"""A live model-store folder seen as a listing table.

The listing has one row per file -- path relative to the store, size,
modification time, and the text of small text files (cards and metadata) --
the same shape the catalogue, card and load-check jobs consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def list_model_store(spark: SparkSession, base: str) -> DataFrame:
    """Every file under ``base`` as (path, size, modified_at, content).

    Only files whose names mark them as text (cards, metadata) have
    their content read; model weights are listed but never loaded.
    """
    root = _qualified(spark, base)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "length", "modificationTime"))
    rel = F.expr(f"substring(path, {len(root) + 2})")
    is_text = (F.col("path").endswith("/README.txt") | F.col("path").rlike("/metadata/part-00000[^/]*$")
               | F.col("path").endswith(".md"))
    texts = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .where(is_text)
             .select("path", F.col("content").cast("string").alias("content")))
    return (files.join(texts, "path", "left")
            .select(rel.alias("path"), F.col("length").alias("size"),
                    F.col("modificationTime").alias("modified_at"), "content"))
