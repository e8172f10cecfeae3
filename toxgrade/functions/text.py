"""Text normalisation and the tokeniser / stop-word stages of the model."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_COL = "comment_text"
CLEAN_COL = "clean_text"
WORDS_COL = "words"
FILTERED_COL = "filtered_words"
RAW_FEATURES_COL = "raw_features"
FEATURES_COL = "features"
DEFAULT_BUCKETS = 15000


def normalize_text(col: Column) -> Column:
    """Null becomes ''; else lower-cased with leading/trailing U+0020 spaces removed.

    Spark's ``trim`` strips only the space character, so tabs, line breaks
    and no-break spaces at the ends stay, as in the trainer.
    """
    return F.coalesce(F.trim(F.lower(col)), F.lit(""))


def normalizer_stage(input_col: str = TEXT_COL, output_col: str = CLEAN_COL) -> SQLTransformer:
    """The normalisation as a model stage, so that saved models clean text themselves."""
    return SQLTransformer(
        statement=(f"SELECT *, coalesce(trim(lower(`{input_col}`)), '') AS `{output_col}` "
                   f"FROM __THIS__"))


def tokenizer_stage(input_col: str = CLEAN_COL, output_col: str = WORDS_COL) -> Tokenizer:
    """Lower-case and split at every single whitespace character (trailing empties dropped)."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_stage(input_col: str = WORDS_COL, output_col: str = FILTERED_COL) -> StopWordsRemover:
    """Drop English stop words, case-insensitively, keeping order and empty tokens."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                            caseSensitive=False, locale="en")


def hashing_stage(num_features: int = DEFAULT_BUCKETS, input_col: str = FILTERED_COL,
                  output_col: str = RAW_FEATURES_COL) -> HashingTF:
    """Term counts per MurmurHash3 (seed 42) bucket; colliding tokens add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def sparse_entries(vector: Column) -> Column:
    """(indices, values) of an ML vector column, without densifying it."""
    return F.unwrap_udt(vector)
