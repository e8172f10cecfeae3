"""CSV and message round trips keep awkward text intact; sampling jobs keep their laws."""

import math
from collections import Counter

import pytest

from tests.compare import data_dir
from toxgrade.plans import corpus
from toxgrade.schemas import FLAGS

COLS = ["id", "comment_text", *FLAGS]


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_csv_roundtrip(spark, scale):
    folder = data_dir(scale)
    source = corpus.corpus(spark, folder)
    want = Counter(tuple(None if (c == "comment_text" and r[c] == "") else r[c] for c in COLS)
                   for r in source.collect())
    assert _rows(corpus.corpus_csv_roundtrip(spark, folder), COLS) == want


def test_random_split_law(spark):
    folder = data_dir("sf0.01")
    n = corpus.corpus(spark, folder).count()
    out = corpus.random_split(spark, folder)
    assert out.count() == n
    test_rows = out.where("side = 'test'").count()
    assert abs(test_rows - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_undersample_law(spark, scale):
    folder = data_dir(scale)
    exact = corpus.undersample(spark, folder)
    counts = Counter(r.toxicity_level for r in
                     corpus._train_rows(spark, folder).select("toxicity_level").collect())
    m = min(counts.values())
    kept = Counter(r.toxicity_level for r in corpus.approx_undersample(spark, folder).collect())
    for level, c in counts.items():
        assert abs(kept.get(level, 0) - m) <= 4 * math.sqrt(m * (1 - m / c)) + 1
        if c == m:
            assert kept[level] == m
    assert Counter(r.toxicity_level for r in exact.collect()) == {lv: m for lv in counts}


def _brute_undersample(rows, seed=7):
    """Keep, per level, the m rows with the smallest md5('<seed>:' || id)."""
    import hashlib
    by_level = {}
    for rid, level in rows:
        by_level.setdefault(level, []).append(rid)
    m = min(len(v) for v in by_level.values())
    digest = lambda rid: hashlib.md5(f"{seed}:{rid}".encode("utf-8")).hexdigest()
    return Counter((rid, level) for level, ids in by_level.items()
                   for rid in sorted(ids, key=digest)[:m])


def test_undersample_with_a_heavily_repeated_id(spark):
    from toxgrade.operators import prepare
    # one id repeated far beyond the rarest level's size, so its bin straddles the cut
    rows = ([("hot", 0.0)] * 300 + [(f"a{i}", 0.0) for i in range(40)]
            + [(f"b{i}", 1.0) for i in range(25)] + [("hot", 2.0)] * 30 + [("c1", 2.0)] * 3)
    df = spark.createDataFrame(rows, "id STRING, toxicity_level DOUBLE").repartition(5)
    got = Counter(tuple(r) for r in prepare.undersample(df).select("id", "toxicity_level").collect())
    assert got == _brute_undersample(rows)


def test_repeat_rows_spreads_large_counts_in_chunks(spark):
    from toxgrade.operators import prepare
    df = spark.createDataFrame([("x", 0), ("y", 1), ("z", 7), ("w", 23)], "id STRING, n INT")
    got = Counter(r.id for r in prepare.repeat_rows(df, "n", chunk=5).collect())
    assert got == {"y": 1, "z": 7, "w": 23}
