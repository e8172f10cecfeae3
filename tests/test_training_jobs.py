"""Laws of the training and scoring jobs over the corpus tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.compare import data_dir
from toxgrade.operators import prepare
from toxgrade.operators import training as ops
from toxgrade.plans import training


def _softmax_rows(rows):
    for r in rows:
        p = r.probability
        assert all(0 <= x <= 1 for x in p)
        assert abs(sum(p) - 1) < 1e-9
        best = max(range(len(p)), key=lambda i: (p[i], -i))
        assert r.prediction == float(best)


def test_holdout_predictions_laws(spark):
    folder = data_dir("sf0.01")
    out = training.holdout_predictions(spark, folder).collect()
    top = training.labelled(spark, folder, "train").agg(F.max("toxicity_level")).first()[0]
    assert all(len(r.probability) == int(top) + 1 for r in out)
    _softmax_rows(out)
    test_ids = training._test_ids(spark, folder).count()
    assert len(out) == test_ids == len({r.id for r in out})


def test_fit_classifier_beats_the_zero_model(spark):
    folder = data_dir("sf0.01")
    train = training.labelled(spark, folder, "train")
    model = ops.fit(train)
    coef = training.fit_classifier(spark, folder)
    classes = coef.where(F.col("bucket").isNull()).count()
    assert classes == int(train.agg(F.max("toxicity_level")).first()[0]) + 1
    scored = model.transform(train).select("toxicity_level", "probability").collect()
    loss = -np.mean([math.log(max(r.probability[int(r.toxicity_level)], 1e-300)) for r in scored])
    assert loss < math.log(classes)


def test_conversation_scores(spark):
    folder = data_dir("sf0.01")
    out = training.score_conversations(spark, folder)
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    assert out.count() == turns.count()
    rows = out.join(turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role"]).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text, set()).add((r.toxicity_score, tuple(r.probability_scores)))
    assert all(len(v) == 1 for v in by_text.values())
    _softmax_rows([type("R", (), {"probability": r.probability_scores, "prediction": r.toxicity_score})
                   for r in rows])


def test_saved_model_is_catalogued_and_scores_conversations(spark, tmp_path):
    from toxgrade.operators import registry
    from toxgrade.sources.model_store import list_model_store
    folder = data_dir("sf0.01")
    root = str(tmp_path / "store")
    out = training.model_save_reload(spark, folder, models_dir=f"{root}/models").collect()
    assert all(r.prediction_before == r.prediction_after and r.max_probability_difference == 0
               for r in out)
    catalog = registry.model_catalog(list_model_store(spark, root)).collect()
    assert [c.version for c in catalog] == ["v1.0"]
    assert registry.load_check(list_model_store(spark, root),
                               registry.catalog_table(list_model_store(spark, root))).first().loadable
    scored = training.score_conversations(spark, folder, store_root=root, version="v1.0")
    assert scored.count() == spark.read.parquet(f"{folder}/conversations.parquet").count()


def test_undersampled_rows_have_their_own_texts(spark):
    folder = data_dir("odd")
    train = training.labelled(spark, folder, "train")
    rows = training._undersampled_train(spark, folder).collect()
    texts = {(r.id, r.comment_text) for r in train.collect()}
    assert rows and all((r.id, r.comment_text) in texts for r in rows)
    want = sorted(tuple(r) for r in prepare.undersample(train).collect())
    assert sorted((r.id, r.toxicity_level) for r in rows) == want
