"""Fitting, scoring and saving the toxicity-level classifier.

The model is one MLlib pipeline: text normalisation (a SQL stage, so a saved
model cleans raw text itself), tokeniser, stop words, hashed term counts,
IDF and logistic regression.  Feature vectors stay sparse throughout.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.functions.text import (CLEAN_COL, FEATURES_COL, FILTERED_COL, RAW_FEATURES_COL,
                                     TEXT_COL, WORDS_COL, hashing_stage, normalizer_stage,
                                     stop_words_stage, tokenizer_stage)
from toxgrade.operators import cards
from toxgrade.operators.evaluate import evaluate
from toxgrade.session import (default_parallelism, list_dir, path_exists, read_text_file, rename,
                              write_text_file)

log = logging.getLogger(__name__)

MODEL_NAME = "Logistic_Regression"
LABEL = "toxicity_level"
#: Held-out rows kept with each run.
EXAMPLES = 5


@dataclass(frozen=True)
class ModelConfig:
    """Settings of one training run; defaults are the published 15,000-bucket model."""
    num_features: int = 15000
    family: str = "multinomial"
    max_iter: int = 10
    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    tol: float = 1e-6
    standardization: bool = True
    min_doc_freq: int = 0
    label_col: str = LABEL
    text_col: str = TEXT_COL
    scale_features: bool = False


DEFAULT_CONFIG = ModelConfig()
UNDERSAMPLED_CONFIG = replace(DEFAULT_CONFIG, num_features=10000, family="auto")


def build_pipeline(config: ModelConfig = DEFAULT_CONFIG) -> Pipeline:
    """Normaliser, tokenizer, stop words, hashing, IDF, optional scaler, logistic regression.

    The scaler (divide by the training standard deviation, no centring) is
    off by default, as in the published models.
    """
    features_col = "scaled_features" if config.scale_features else FEATURES_COL
    lr = LogisticRegression(labelCol=config.label_col, featuresCol=features_col,
                            maxIter=config.max_iter, family=config.family,
                            regParam=config.reg_param, elasticNetParam=config.elastic_net_param,
                            tol=config.tol, standardization=config.standardization)
    stages = [
        normalizer_stage(config.text_col, CLEAN_COL),
        tokenizer_stage(CLEAN_COL, WORDS_COL),
        stop_words_stage(WORDS_COL, FILTERED_COL),
        hashing_stage(config.num_features, FILTERED_COL, RAW_FEATURES_COL),
        IDF(inputCol=RAW_FEATURES_COL, outputCol=FEATURES_COL, minDocFreq=config.min_doc_freq),
    ]
    if config.scale_features:
        stages.append(StandardScaler(inputCol=FEATURES_COL, outputCol=features_col,
                                     withStd=True, withMean=False))
    return Pipeline(stages=[*stages, lr])


def _stages(config: ModelConfig) -> tuple[list, list]:
    """The pipeline's stages that only read the text, and those that learn from its term counts."""
    stages = build_pipeline(config).getStages()
    learned = next(i for i, stage in enumerate(stages) if isinstance(stage, IDF))
    return stages[:learned], stages[learned:]


def hash_texts(rows: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the hashed term counts of each text.  They are the same for every model with this number
    of buckets, so keep them where several are fitted."""
    hashed = PipelineModel(_stages(config)[0]).transform(rows)
    return hashed.select(*rows.columns, RAW_FEATURES_COL)


def fit_hashed(rows: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Fit on labelled rows from ``hash_texts``, which are read several times and best persisted.

    The model takes raw text, as any other.
    """
    text_stages, learned = _stages(config)
    return PipelineModel([*text_stages, *Pipeline(stages=learned).fit(rows).stages])


def fit(train: DataFrame, config: ModelConfig = DEFAULT_CONFIG, partitions: int | None = None) -> PipelineModel:
    """Fit the pipeline on rows with a label; a null label is an error, so drop them first.

    Rows are dealt evenly over ``partitions``, by default one for each core, since text tables
    often arrive as a few large files; give more where those would not fit in memory.
    """
    rows = train.select(config.text_col, F.col(config.label_col).cast("double")).repartition(
        partitions or default_parallelism(train.sparkSession))
    rows = hash_texts(rows, config).select(config.label_col, RAW_FEATURES_COL).persist()
    try:
        # this pass also fills the cache that the IDF and regression passes then read
        if rows.where(F.col(config.label_col).isNull()).count() > 0:
            raise ValueError("training rows hold a null label; drop them before fitting")
        return fit_hashed(rows, config)
    finally:
        rows.unpersist()


def fit_penalties(rows: DataFrame, penalties: list[float], config: ModelConfig = DEFAULT_CONFIG) -> dict[float, PipelineModel]:
    """One model for each regularisation strength, from rows of ``hash_texts``; their idf is fitted once for all."""
    text_stages, (*learned, classifier) = _stages(config)
    weighting = Pipeline(stages=learned).fit(rows)
    ready = weighting.transform(rows).select(config.label_col, classifier.getFeaturesCol()).persist()
    try:
        return {p: PipelineModel([*text_stages, *weighting.stages, classifier.copy({classifier.regParam: p}).fit(ready)]) for p in penalties}
    finally:
        ready.unpersist()


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """keep + prediction (arg-max class) + probability (softmax of the linear scores)."""
    scored = model.transform(df)
    return scored.select(*keep, F.col("prediction"),
                         vector_to_array(F.col("probability")).alias("probability"))


def train_pipelines(train: DataFrame, test: DataFrame,
                    configs: dict[str, ModelConfig]) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Fit each named pipeline on ``train``, score ``test`` and evaluate it.

    Returns the fitted models and one metrics row per name (train rows, test
    rows, accuracy, weighted F1).  The split is persisted once and shared.
    """
    spark = train.sparkSession
    train, test = train.persist(), test.persist()
    models, rows = {}, []
    try:
        for name, config in configs.items():
            model = fit(train, config)
            metrics = evaluate(score(model, test, [config.label_col]), config.label_col)
            models[name] = model
            rows.append((name, config.num_features, train.count(), metrics["rows"],
                         metrics["accuracy"], metrics["weighted_f1"]))
    finally:
        train.unpersist()
        test.unpersist()
    return models, spark.createDataFrame(
        rows, "name STRING, num_features INT, train_rows BIGINT, test_rows BIGINT, "
              "accuracy DOUBLE, weighted_f1 DOUBLE")


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(class, bucket, coefficient) for non-zero weights, plus (class, null, intercept).

    The coefficient matrix is the model itself (classes x buckets), already on
    the driver.
    """
    lr = classifier_of(model)
    if lr.numClasses > 2 or lr.getFamily() == "multinomial":
        matrix = lr.coefficientMatrix.toArray()
        intercepts = list(lr.interceptVector.toArray())
        classes = list(range(matrix.shape[0]))
    else:
        matrix = lr.coefficients.toArray().reshape(1, -1)
        intercepts = [lr.intercept]
        classes = [1]
    rows = []
    for weights, c in zip(matrix, classes):
        nonzero = weights.nonzero()[0]
        rows += zip([c] * len(nonzero), nonzero.tolist(), weights[nonzero].tolist())
    rows += zip(classes, [None] * len(classes), map(float, intercepts))
    return spark.createDataFrame(rows, "class INT, bucket INT, coefficient DOUBLE")


def model_dir_name(name: str, at: dt.datetime) -> str:
    return f"{name}_{at.strftime('%Y%m%d_%H%M%S')}"


def save_model(model: PipelineModel, models_dir: str, name: str = MODEL_NAME,
               at: dt.datetime | None = None, marker: dict | None = None) -> tuple[str, dt.datetime]:
    """Save under ``<models_dir>/<name>_<YYYYMMDD_HHMMSS>`` (UTC) and never overwrite.
    A taken name is an error if the time is given; the present time moves on to the next free
    second.  Returns (path, save time).

    The model is written under ``<models_dir>/_incomplete/`` first, with ``marker`` (if given)
    as ``run.json``, and then moved into place in one rename, so a crash never leaves a
    half-written model where catalogues look.
    """
    spark = SparkSession.builder.getOrCreate()
    when = (at or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0, tzinfo=None)
    while path_exists(spark, f"{models_dir}/{model_dir_name(name, when)}"):
        if at is not None:
            raise FileExistsError(f"{models_dir}/{model_dir_name(name, when)}")
        when += dt.timedelta(seconds=1)
    final = f"{models_dir}/{model_dir_name(name, when)}"
    staging = f"{models_dir}/_incomplete/{model_dir_name(name, when)}-{uuid.uuid4().hex[:8]}"
    model.write().save(staging)
    if marker is not None:
        write_text_file(spark, f"{staging}/run.json", json.dumps(marker))
    rename(spark, staging, final)
    return final, when


def train_and_save(train: DataFrame, test: DataFrame, models_dir: str, config: ModelConfig = DEFAULT_CONFIG,
                   name: str = MODEL_NAME, at: dt.datetime | None = None) -> dict:
    """Fit on ``train``, save the model with its card, and evaluate the saved model on ``test``.

    Rows that come from ``hash_texts`` are fitted by their term counts.  Returns what ``evaluate_saved`` does.
    """
    model = (fit_hashed if RAW_FEATURES_COL in train.columns else fit)(train, config)
    path, when = save_model(model, models_dir, name, at)
    return evaluate_saved(path, when, train, test, config, name)


def evaluate_saved(path: str, when: dt.datetime, train: DataFrame, test: DataFrame, config: ModelConfig = DEFAULT_CONFIG,
                   name: str = MODEL_NAME) -> dict:
    """Evaluate a saved model on ``test`` and write its card, if it has none yet.

    Returns train_rows, test_rows, accuracy, weighted_f1 (null without test rows), saved_on,
    model_path, card_text and up to five held-out examples (text, level, prediction).  Rows that come
    from ``hash_texts`` are scored by their term counts.
    """
    spark, model = train.sparkSession, load_model(path)
    if RAW_FEATURES_COL in test.columns:
        model = PipelineModel(model.stages[len(_stages(config)[0]):])
    scored = score(model, test, [config.text_col, config.label_col])
    metrics = evaluate(scored, config.label_col)
    text = cards.card_string(name, when, metrics["accuracy"] or 0.0, metrics["weighted_f1"] or 0.0)
    if not path_exists(spark, f"{path}/README.txt"):
        cards.write_card(spark, path, text)
    examples = scored.select(config.text_col, config.label_col, "prediction").take(EXAMPLES)
    return {"train_rows": train.count(), "test_rows": metrics["rows"], "accuracy": metrics["accuracy"],
            "weighted_f1": metrics["weighted_f1"], "saved_on": when.replace(tzinfo=dt.timezone.utc), "model_path": path,
            "card_text": text, "examples": [tuple(e) for e in examples]}


def find_saved_run(spark: SparkSession, models_dir: str, marker: dict) -> tuple[str, dt.datetime] | None:
    """A model already saved with exactly this ``marker`` (see ``save_model``), if any."""
    for entry in list_dir(spark, models_dir):
        path = f"{models_dir}/{entry}"
        if entry.startswith("_") or not path_exists(spark, f"{path}/run.json"):
            continue
        if json.loads(read_text_file(spark, f"{path}/run.json")) == marker:
            stamp = entry.rsplit("_", 2)
            return path, dt.datetime.strptime(f"{stamp[-2]}_{stamp[-1]}", "%Y%m%d_%H%M%S")
    return None


_LOADED: dict[str, PipelineModel] = {}


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline once per process and path."""
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]
