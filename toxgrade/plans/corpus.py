"""Jobs over the labelled corpus table (``comment_corpus``).

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected except scalar counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.functions.labels import rule_prediction, split_side
from toxgrade.functions.text import normalize_text
from toxgrade.operators import evaluate, features, prepare
from toxgrade.operators.sequence import assign_sequence, explode_snapshots, snapshot_count
from toxgrade.schemas import CORPUS_DDL, FLAGS
from toxgrade.session import cut_lineage, new_work_dir
from toxgrade.sources import csv_files
from toxgrade.sources.tables import read_table

CORPUS = "comment_corpus"
DEFAULT_STEP = 53190
PUBLISH_ORDER = ["id", "comment_text", *FLAGS]


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def label_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id: toxicity level (count of set flags) and normalised text."""
    return prepare.label_corpus(corpus(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 80/20 md5 split of corpus ids."""
    return prepare.train_test_split(corpus(spark, data_dir))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (side, toxicity level) and the share of the side, to check class coverage."""
    return prepare.split_label_counts(corpus(spark, data_dir))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.labelled_side(corpus(spark, data_dir), "train")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level of the training side cut to the rarest level's size, exactly."""
    return prepare.undersample(_train_rows(spark, data_dir))


def approx_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass probabilistic class balancing of the training side."""
    return prepare.approx_undersample(_train_rows(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's seeded random 80/20 split, for comparison with the hash split."""
    return prepare.random_split(corpus(spark, data_dir))


def validate_corpus(spark: SparkSession, data_dir: str, on_problem: str = "warn") -> DataFrame:
    """Problems per id before publishing; warns by default, raises with ``on_problem='fail'``."""
    return prepare.check_corpus(corpus(spark, data_dir), on_problem)


def _rule_scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    test = prepare.labelled_side(corpus(spark, data_dir), "test")
    return test.withColumn("prediction", rule_prediction())


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per (label, prediction) for the rule stand-in model."""
    return evaluate.confusion_counts(_rule_scored_test(spark, data_dir), "toxicity_level")


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per level for the rule stand-in model."""
    conf = evaluate.confusion_counts(_rule_scored_test(spark, data_dir), "toxicity_level")
    return evaluate.per_class(conf)


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n held-out rows with the smallest ids: text (untruncated), level and prediction."""
    rows = _rule_scored_test(spark, data_dir)
    first = rows.select("id").distinct().orderBy("id").limit(n)  # only ids are shuffled to find them
    rows = rows.join(F.broadcast(first), "id", "left_semi").dropDuplicates(["id"])
    return (rows.select("id", normalize_text(F.col("comment_text")).alias("comment_text"),
                        "toxicity_level", "prediction")
            .orderBy("id").limit(n))


def _distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.one_row_per_id(corpus(spark, data_dir)).select("id", "comment_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, position, token) as the model's tokenizer splits the normalised text."""
    return features.tokens(_distinct_ids(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, position, token) after English stop-word removal."""
    return features.filtered_tokens(_distinct_ids(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str, num_features: int = 15000) -> DataFrame:
    """(id, bucket, tf): filtered tokens counted per MurmurHash3 bucket."""
    return features.term_frequencies(_distinct_ids(spark, data_dir), ["id"], num_features)


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets shared by distinct tokens for 10,000 and 15,000 buckets."""
    return features.bucket_collisions(corpus(spark, data_dir))


def idf_fit(spark: SparkSession, data_dir: str, num_features: int = 15000) -> DataFrame:
    """Document frequency and idf per bucket over the training side (copies included)."""
    train = corpus(spark, data_dir).where(split_side(F.col("id")) == "train")
    table, _ = features.idf_table(train, num_features)
    return table.select("bucket", "doc_freq", "idf")


def _tfidf(spark: SparkSession, data_dir: str, num_features: int):
    c = corpus(spark, data_dir)
    train = c.where(split_side(F.col("id")) == "train")
    fitted, m = features.idf_table(train, num_features)
    tf = features.term_frequencies(prepare.one_row_per_id(c).select("id", "comment_text"),
                                   ["id"], num_features)
    fitted = cut_lineage(fitted)  # one row per hash bucket, read by two joins
    return features.tfidf(tf, fitted, m), fitted


def tfidf(spark: SparkSession, data_dir: str, num_features: int = 15000) -> DataFrame:
    """(id, bucket, tf, weight) with training-side idf; unseen buckets weigh ln(m + 1)."""
    weights, _ = _tfidf(spark, data_dir, num_features)
    return weights.select("id", "bucket", "tf", "weight")


def scale_features(spark: SparkSession, data_dir: str, num_features: int = 15000) -> DataFrame:
    """TF-IDF weights divided by their training-side sample standard deviation."""
    weights, fitted = _tfidf(spark, data_dir, num_features)
    return features.scale_features(weights, fitted).select("id", "bucket", "scaled")


def numbered_corpus(corpus_df: DataFrame) -> DataFrame:
    """Corpus rows, copies included, numbered in publishing order (id, then the rest)."""
    return assign_sequence(corpus_df, PUBLISH_ORDER)


def cumulative_snapshots(spark: SparkSession, data_dir: str, step: int = DEFAULT_STEP) -> DataFrame:
    """(batch_number, seq, id): snapshot k holds the first k*B rows in publishing order."""
    numbered = numbered_corpus(corpus(spark, data_dir))
    k = snapshot_count(numbered.count(), step)
    return explode_snapshots(numbered, step, k).select(
        F.col("batch_number").cast("int"), "seq", "id")


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the corpus as CSV with a header and read it back with the declared schema."""
    target = out_dir or new_work_dir(spark, "corpus-csv")
    csv_files.write_csv(corpus(spark, data_dir), target)
    return csv_files.read_csv(spark, target, CORPUS_DDL)

