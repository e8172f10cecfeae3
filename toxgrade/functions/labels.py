"""Column expressions for labels and the repeatable hash split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from toxgrade.schemas import FLAGS

SPLIT_SEED = 42
TRAIN_SHARE_PERCENT = 80
UNDERSAMPLE_SEED = 7


def toxicity_level(flags=FLAGS) -> Column:
    """Sum of the annotator flags as a double; null when any flag is null.

    Flags are added as they are (not checked to be 0/1); a flag that cannot
    be read as a number counts as null.
    """
    return reduce(lambda a, b: a + b, [F.col(f).try_cast("double") for f in flags])


def rule_prediction() -> Column:
    """Deterministic stand-in for a model: toxic + severe_toxic + obscene + insult."""
    cols = ("toxic", "severe_toxic", "obscene", "insult")
    return reduce(lambda a, b: a + b, [F.col(c).try_cast("double") for c in cols])


def hash_bucket(key: Column, seed: int = SPLIT_SEED, buckets: int = 100) -> Column:
    """First eight hex digits of md5('<seed>:' || key), unsigned, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_side(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_SHARE_PERCENT) -> Column:
    """'train' when the key's hash bucket is below ``train_percent``, else 'test'."""
    return F.when(hash_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def sort_hash(key: Column, seed: int = UNDERSAMPLE_SEED) -> Column:
    """md5 hex of '<seed>:' || key: a repeatable pseudo-random order of keys."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
