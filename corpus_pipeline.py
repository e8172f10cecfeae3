"""From raw documents to a training mix, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and the folder of input
tables.  ``run`` writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.llm.decontamination import drop_contaminated
from toxgrade.llm.language_id import fit_languages, keep_languages
from toxgrade.llm.line_dedup import drop_lines, keep_first_lines
from toxgrade.llm.mixing import mix_sources
from toxgrade.llm.near_dedup import near_duplicates
from toxgrade.session import new_work_dir
from toxgrade.sources.tables import read_table

#: Least share of a document's letters in its main language.
LEAST_SHARE = 0.5


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``; null is an id like others."""
    return docs.alias("d").join(ids.select("doc_id").distinct().alias("kept"), F.expr("d.doc_id <=> kept.doc_id"), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one of the languages that the corpus names."""
    return keep_languages(docs, fit_languages(docs), LEAST_SHARE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those left without words go."""
    out = drop_lines(docs, keep_first_lines(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each class of near copies."""
    return _keep(docs, near_duplicates(docs).where("doc_id <=> class_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents by source weight, each as often as it is taken."""
    return mix_sources(docs)


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("keep one of near copies", keep_one_of_near_copies),
    ("drop benchmark documents", drop_benchmark_documents),
    ("mix sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
