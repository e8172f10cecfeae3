"""Tokens, stop words, hashed counts, IDF, TF-IDF and scaling on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import data_dir
from toxgrade.functions.text import normalize_text
from toxgrade.operators import features
from toxgrade.plans import corpus

EDGE_CASES = [
    (None, "", [""], [""]),
    ("   ", "", [""], [""]),
    ("\n", "\n", [], []),
    ("  Red  FOX ", "red  fox", ["red", "", "fox"], ["red", "", "fox"]),
    ("a\n\nb\n", "a\n\nb\n", ["a", "", "b"], ["", "b"]),
    ("\tTab", "\ttab", ["", "tab"], ["", "tab"]),
    ("The cat, the END.", "the cat, the end.", ["the", "cat,", "the", "end."], ["cat,", "end."]),
    ("Don't stop", "don't stop", ["don't", "stop"], ["stop"]),
    ("ÄRGER Été", "ärger été", ["ärger", "été"], ["ärger", "été"]),
    ("no break", "no break", ["no break"], ["no break"]),
]


def _edge_frame(spark):
    rows = [(str(i), text) for i, (text, *_) in enumerate(EDGE_CASES)]
    return spark.createDataFrame(rows, "id STRING, comment_text STRING")


def test_normalised_text(spark):
    got = {r.id: r.t for r in _edge_frame(spark).select(
        "id", normalize_text(F.col("comment_text")).alias("t")).collect()}
    assert [got[str(i)] for i in range(len(EDGE_CASES))] == [c[1] for c in EDGE_CASES]


def _grouped(df):
    out = {}
    for r in df.orderBy("id", "position").collect():
        out.setdefault(r.id, []).append(r.token)
    return out


def test_tokens_and_stop_words(spark):
    toks = _grouped(features.tokens(_edge_frame(spark)))
    kept = _grouped(features.filtered_tokens(_edge_frame(spark)))
    for i, (_, _, want_tokens, want_kept) in enumerate(EDGE_CASES):
        assert toks.get(str(i), []) == want_tokens
        assert kept.get(str(i), []) == want_kept


def test_bucket_checks():
    assert [brute.bucket(t) for t in ["", "red", "fox", "scum", "idiot", "pathetic", "été"]] == \
        [3372, 10052, 10193, 910, 10096, 11480, 8461]
    assert brute.bucket("red", 10000) == 52 and brute.bucket("fox", 10000) == 193


def test_term_frequencies_match_murmur(spark):
    docs = spark.createDataFrame([("a", "red red fox"), ("b", "été  idiot"), ("c", None)],
                                 "id STRING, comment_text STRING")
    got = {(r.id, r.bucket): r.tf for r in features.term_frequencies(docs, ["id"]).collect()}
    want = {}
    for key, text in [("a", "red red fox"), ("b", "été  idiot"), ("c", None)]:
        kept = [t for t in brute.tokenize(text)]
        for t in kept:
            want[(key, brute.bucket(t))] = want.get((key, brute.bucket(t)), 0) + 1
    assert got == want


def test_idf_three_documents(spark):
    docs = spark.createDataFrame([("red red fox",), ("red",), ("red scum",)], "comment_text STRING")
    table, m = features.idf_table(docs)
    got = {r.bucket: (r.doc_freq, r.idf) for r in table.collect()}
    assert m == 3
    assert got[brute.bucket("red")] == (3, 0.0)
    assert got[brute.bucket("fox")][1] == pytest.approx(math.log(2))
    assert got[brute.bucket("scum")][1] == pytest.approx(math.log(2))
    assert features.unseen_idf(3) == pytest.approx(math.log(4))


def test_scaler_std_of_raw_counts(spark):
    docs = spark.createDataFrame([(0, "red red fox"), (1, "red"), (2, "red scum")],
                                 "doc LONG, comment_text STRING")
    tf = features.term_frequencies(docs, ["doc"]).withColumn("weight", F.col("tf").cast("double"))
    std = {r.bucket: r.std for r in features.feature_std(tf, 3).collect()}
    assert std[brute.bucket("red")] == pytest.approx(0.577350, abs=1e-6)


def test_hashing_tf_whole_table_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {(r.id, r.bucket): r.tf for r in corpus.hashing_tf(spark, folder).collect()}
    rows = corpus.corpus(spark, folder).dropDuplicates(["id"]).collect()
    stop = set(features.stop_words_stage().getStopWords())
    want = {}
    for r in rows:
        for t in brute.tokenize(r.comment_text):
            if t.lower() in stop:
                continue
            k = (r.id, brute.bucket(t))
            want[k] = want.get(k, 0) + 1
    assert got == want


def test_tfidf_and_idf_whole_table(spark):
    folder = data_dir("sf0.01")
    idf_rows = {r.bucket: (r.doc_freq, r.idf) for r in corpus.idf_fit(spark, folder).collect()}
    weights = corpus.tfidf(spark, folder).collect()
    train = corpus.corpus(spark, folder).where(
        F.conv(F.substring(F.md5(F.concat(F.lit("42:"), "id")), 1, 8), 16, 10).cast("long") % 100 < 80)
    m = train.count()
    for r in weights[:2000]:
        df_, w = idf_rows.get(r.bucket, (0, math.log(m + 1.0)))
        assert r.weight == pytest.approx(r.tf * (w if r.bucket in idf_rows else math.log(m + 1.0)))
    for b, (d, w) in list(idf_rows.items())[:500]:
        assert w == pytest.approx(brute.idf(m, d))
