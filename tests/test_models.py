"""Training, evaluation, saving, the version catalogue and scoring by version."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from toxgrade.operators import training

MARKERS = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf"]


def _marker_rows(spark, copies=12):
    # made-up comments: each level has its own marker word
    rows = [(f"{lvl}-{i}", f"{MARKERS[lvl]} text number {i}", float(lvl))
            for lvl in range(7) for i in range(copies)]
    return spark.createDataFrame(rows, "id STRING, comment_text STRING, toxicity_level DOUBLE")


def test_separable_levels_are_learned_and_saved(spark):
    rows = _marker_rows(spark)
    model = training.fit(rows.where(~F.col("id").endswith("-0")), training.ModelConfig(num_features=256))
    held = rows.where(F.col("id").endswith("-0"))
    scored = training.score(model, held, ["id", "toxicity_level"]).collect()
    assert all(r.prediction == r.toxicity_level for r in scored)
    for r in scored:
        assert len(r.probability) == 7 and math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
        assert r.prediction == float(np.argmax(r.probability))
    lr = training.classifier_of(model)
    coef = training.coefficients(spark, model)
    assert coef.where(F.col("bucket").isNull()).count() == 7
    # probabilities are the softmax of the linear scores
    feats = model.transform(held).select("features", "probability").collect()
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    for r in feats:
        z = w @ r.features.toArray() + b
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert np.allclose(p, r.probability.toArray(), atol=1e-12)


def test_null_label_is_rejected(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("b", "y", None)],
                                 "id STRING, comment_text STRING, toxicity_level DOUBLE")
    with pytest.raises(ValueError):
        training.fit(rows)


def test_single_class_and_gap_classes(spark):
    rows = spark.createDataFrame([(f"t{i}", f"w{i}", 0.0 if i % 2 else 3.0) for i in range(20)],
                                 "id STRING, comment_text STRING, toxicity_level DOUBLE")
    model = training.fit(rows, training.ModelConfig(num_features=64))
    assert len(training.score(model, rows, ["id"]).first().probability) == 4


def _store_with_three_models(spark):
    root = tempfile.mkdtemp(prefix="store-")
    rows = _marker_rows(spark, copies=4)
    model = training.fit(rows, training.ModelConfig(num_features=128))
    at = dt.datetime(2024, 11, 11, 16, 23, 20)
    paths = [training.save_model(model, f"{root}/models", at=at + dt.timedelta(hours=h))[0]
             for h in range(3)]
    return root, paths, model


def test_saving_never_overwrites(spark):
    root, paths, model = _store_with_three_models(spark)
    with pytest.raises(FileExistsError):
        training.save_model(model, f"{root}/models", at=dt.datetime(2024, 11, 11, 16, 23, 20))


def test_coefficients_without_arrow(spark):
    model = training.fit(_marker_rows(spark, copies=4), training.ModelConfig(num_features=64))
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        assert training.coefficients(spark, model).where("bucket is null").count() > 1
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")


def test_named_pipelines_with_and_without_scaler(spark):
    rows = _marker_rows(spark, copies=6)
    train = rows.where(~F.col("id").endswith("-0"))
    test = rows.where(F.col("id").endswith("-0"))
    configs = {"plain": training.ModelConfig(num_features=128),
               "scaled": training.ModelConfig(num_features=128, scale_features=True)}
    models, metrics = training.train_pipelines(train, test, configs)
    assert set(models) == {"plain", "scaled"}
    assert any(type(s).__name__ == "StandardScalerModel" for s in models["scaled"].stages)
    got = {r.name: r for r in metrics.collect()}
    assert got["plain"].accuracy == 1.0 and got["scaled"].accuracy == 1.0
    assert got["plain"].test_rows == 7 and got["plain"].train_rows == 35
