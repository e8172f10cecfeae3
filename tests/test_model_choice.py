"""Jobs that choose, inspect and retrain classifiers, on made-up comments."""

import csv
import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from toxgrade.functions.text import hashing_stage, sparse_entries
from toxgrade.operators import training
from toxgrade.plans import training as jobs
from toxgrade.schemas import CORPUS_DDL, FLAGS

BAD = ["idiot", "moron", "clown"]


def _corpus(n=240):
    """Made-up comments; a telling word sets some flags, and a few rows lack a flag or a text."""
    rows = []
    for i in range(n):
        level = i % 4 if i % 3 == 0 else 0
        text = f"{BAD[level - 1] if level else 'kind'} word{i % 11} The other{i % 5}"
        flags = [int(level > k) for k in range(6)]
        if i % 40 == 7:
            flags[2] = None
        rows.append((hashlib.md5(str(i).encode()).hexdigest()[:16], None if i % 50 == 3 else text, *flags))
    return rows + rows[:6]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_corpus(), CORPUS_DDL).write.parquet(f"{root}/comment_corpus.parquet")
    return root


def test_tuning_ignores_test_rows(spark, folder, tmp_path):
    train, test = (jobs.labelled(spark, folder, side) for side in ("train", "test"))
    rows = jobs.tune_classifier(spark, folder, f"{tmp_path}/models").orderBy("penalty").collect()
    assert [r.penalty for r in rows] == [0.0, 0.01, 0.1] and {r.validation_rows for r in rows} == {train.count()}
    best = min(rows, key=lambda r: (-r.validation_f1, r.penalty))
    assert [r for r in rows if r.chosen] == [best] and all((r.test_f1 is None) != r.chosen for r in rows)
    saved = os.listdir(f"{tmp_path}/models")
    model = [m for m in saved if m.startswith("Logistic_Regression_")]
    assert len(model) == 1 and os.path.isfile(f"{tmp_path}/models/{model[0]}/README.txt")
    # one candidate's figure, with a model of its own for each fold
    scores, config = [], training.ModelConfig(reg_param=0.01)
    for fold in range(3):
        own = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), "id")), 1, 8), 16, 10).cast("long") % 3 == fold
        model = training.fit(train.where(~own), config)
        scores.append(training.evaluate(training.score(model, train.where(own), [jobs.LABEL]), jobs.LABEL)["weighted_f1"])
    assert rows[1].validation_f1 == pytest.approx(sum(scores) / 3, abs=0.03)
    # wrong labels on the test side change the test's result only
    wrong = spark.read.parquet(f"{folder}/comment_corpus.parquet").join(test.select("id").distinct().withColumn("t", F.lit(1)), "id", "left")
    wrong.select("id", "comment_text", *[F.when(F.col("t") == 1, 1 - F.col(f)).otherwise(F.col(f)).alias(f) for f in FLAGS]).write.parquet(
        f"{tmp_path}/comment_corpus.parquet")
    again = jobs.tune_classifier(spark, str(tmp_path), f"{tmp_path}/others").orderBy("penalty").collect()
    assert [r.chosen for r in again] == [r.chosen for r in rows]


def test_tuning_hashes_texts_once(spark, folder, tmp_path, monkeypatch):
    fit, given = training.fit_penalties, []
    monkeypatch.setattr(training, "fit_penalties", lambda rows, *a: given.append(rows.columns) or fit(rows, *a))
    jobs.tune_classifier(spark, folder, f"{tmp_path}/models", (0.0, 0.1))
    assert len(given) == jobs.FOLDS and not any("comment_text" in columns for columns in given)


def test_level_terms(spark, folder):
    train = jobs.labelled(spark, folder, "train")
    model = training.fit(train, training.ModelConfig(num_features=12))  # few buckets, so words collide
    stop = set(model.stages[2].getStopWords())
    found = Counter(w for r in train.collect() for w in {w for w in (r.comment_text or "").lower().strip(" ").split(" ")} - stop - {""})
    frame = hashing_stage(12, "one", "v").transform(spark.createDataFrame([(w, [w]) for w in found], "word STRING, one ARRAY<STRING>"))
    bucket = {r.word: r.b for r in frame.select("word", sparse_entries(F.col("v")).indices[0].alias("b")).collect()}
    effect = model.stages[-1].coefficientMatrix.toArray() * model.stages[-2].idf.toArray()
    want = []
    for level, row in enumerate(effect - effect.mean(axis=0)):
        ranked = sorted(found, key=lambda w: (-row[bucket[w]], -found[w], w.encode()))[:7]
        want += [(level, i, w, bucket[w], pytest.approx(row[bucket[w]]), found[w]) for i, w in enumerate(ranked, 1)]
    assert sorted(tuple(r) for r in jobs.terms_by_level(train, model, 7).collect()) == want
    assert len(set(bucket.values())) < len(bucket)


def test_training_from_any_csv(spark, tmp_path):
    path = f"{tmp_path}/any name.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file)
        out.writerow(["extra", *reversed(FLAGS), "comment_text"])  # another order, and a column of no use
        for i, (_, text, *flags) in enumerate(_corpus()):
            flags = [f"{f}.0" if f is not None and i % 2 else f for f in flags]
            out.writerow([i, *reversed(flags), f' {text}, "quoted"\nnext line'])
        for odd in ("NaN", "yes", ""):
            out.writerow(["x", odd, *[0] * 5, "dropped"])
    run = jobs.train_from_csv(spark, path, f"{tmp_path}/models").first()
    rows = _corpus()
    dropped = 3 + sum(None in r[2:] for r in rows)
    assert (run.file_rows, run.dropped_rows) == (len(rows) + 3, dropped) and run.file_rows == dropped + run.train_rows + run.test_rows
    n = run.train_rows + run.test_rows
    assert abs(run.test_rows - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1 and 0 <= run.weighted_f1 <= 1
    assert len(run.examples) == 5 and all(e.comment_text.endswith('"quoted"\nnext line') for e in run.examples)
    texts = spark.createDataFrame(run.examples)
    model = training.PipelineModel.load(run.model_path)
    assert all(r.prediction == r.before for r in training.score(model, texts.withColumnRenamed("prediction", "before"), ["before"]).collect())
    assert os.path.isfile(f"{run.model_path}/README.txt")


def test_flag_models(spark, folder, tmp_path):
    rows = {r.flag: r for r in jobs.train_flag_models(spark, folder, f"{tmp_path}/models").collect()}
    assert set(rows) == set(FLAGS) and len([m for m in os.listdir(f"{tmp_path}/models") if m.startswith("Flag_")]) == 6
    assert rows["toxic"].train_rows > rows["obscene"].train_rows
    for r in rows.values():
        assert r.precision * r.predicted_positives == pytest.approx(r.recall * r.test_positives)
    assert rows["toxic"].recall == 1 and rows["toxic"].auc == 1
    never = rows["identity_hate"]  # no comment has it
    assert (never.train_positives, never.predicted_positives, never.precision, never.auc) == (0, 0, 0, None)


def test_label_errors(spark, tmp_path):
    rows = [list(r) for r in _corpus()[:240]]
    wrong = rows[6]  # says the worst and is labelled harmless
    wrong[1:] = [f"{BAD[1]} word1 The other2", 0, 0, 0, 0, 0, 0]
    spark.createDataFrame([tuple(r) for r in rows], CORPUS_DDL).write.parquet(f"{tmp_path}/comment_corpus.parquet")
    found = {r.id: r for r in jobs.find_label_errors(spark, str(tmp_path)).collect()}
    assert found[wrong[0]].likely_level == 2 and found[wrong[0]].comment_text == wrong[1] and len(found) < 10
    assert all(r.likely_probability >= r.threshold and r.likely_level != r.toxicity_level for r in found.values())
