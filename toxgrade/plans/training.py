"""Training, evaluation and scoring jobs over the labelled corpus."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxgrade.functions.labels import hash_bucket, split_side, toxicity_level
from toxgrade.functions.text import FILTERED_COL, RAW_FEATURES_COL, hashing_stage, normalize_text, sparse_entries
from toxgrade.operators import cards, evaluate, prepare, training
from toxgrade.operators.features import token_columns
from toxgrade.operators.scoring import score_texts, score_with_version
from toxgrade.operators.weights import StackedVersions, weights_of_model
from toxgrade.schemas import FLAGS
from toxgrade.session import cut_lineage, default_parallelism, new_work_dir
from toxgrade.sources.csv_files import read_csv
from toxgrade.sources.model_store import list_model_store
from toxgrade.sources.tables import read_table

CORPUS = "comment_corpus"
CONVERSATIONS = "conversations"
LABEL = "toxicity_level"
#: Regularisation strengths to choose from, and parts of the training rows to judge them on.
PENALTIES = (0.0, 0.01, 0.1)
FOLDS = 3
#: Words listed for each level.
TERMS = 20


def labelled(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Rows of one side of the hash split (copies kept) with a non-null level."""
    corpus = read_table(spark, data_dir, CORPUS)
    return prepare.labelled_side(corpus, side).select("id", "comment_text", LABEL)


def fit_on_train(spark: SparkSession, data_dir: str,
                 config: training.ModelConfig = training.DEFAULT_CONFIG):
    return training.fit(labelled(spark, data_dir, "train"), config)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights (non-zero) and intercepts of the model fitted on the training side."""
    return training.coefficients(spark, fit_on_train(spark, data_dir))


def _test_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = read_table(spark, data_dir, CORPUS)
    return (prepare.one_row_per_id(corpus).where(split_side(F.col("id")) == "test")
            .select("id", "comment_text", toxicity_level().alias(LABEL)))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted level and class probabilities for every held-out id (null labels included)."""
    model = fit_on_train(spark, data_dir)
    return training.score(model, _test_ids(spark, data_dir), ["id", LABEL])


def _evaluate_on_test(model, test: DataFrame) -> dict:
    scored = training.score(model, test, [LABEL])
    return evaluate.evaluate(scored, LABEL)


def _undersampled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled(spark, data_dir, "train")
    kept = cut_lineage(prepare.undersample(train))
    texts = prepare.one_row_per_id(train.join(kept, "id", "left_semi")).select("id", "comment_text")
    return kept.join(texts, "id").select("id", "comment_text", LABEL)


def train_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published settings side by side on one split: held-out accuracy and weighted F1."""
    test = labelled(spark, data_dir, "test").persist()
    variants = [("undersampled_10k", _undersampled_train(spark, data_dir), training.UNDERSAMPLED_CONFIG),
                ("full_15k", labelled(spark, data_dir, "train"), training.DEFAULT_CONFIG)]
    rows = []
    for name, train, config in variants:
        train = train.persist()
        model = training.fit(train, config)
        m = _evaluate_on_test(model, test)
        rows.append((name, config.num_features, train.count(), m["rows"], m["accuracy"],
                     m["weighted_f1"]))
        train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "variant STRING, num_features INT, train_rows BIGINT, "
                                       "test_rows BIGINT, accuracy DOUBLE, weighted_f1 DOUBLE")


def train_undersampled_model(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                             saved_at: dt.datetime | None = None) -> DataFrame:
    """Train the 10,000-bucket model on class-balanced rows, save it with an
    'Undersampling' card, and report held-out accuracy and weighted F1."""
    train = _undersampled_train(spark, data_dir).persist()
    model = training.fit(train, training.UNDERSAMPLED_CONFIG)
    m = _evaluate_on_test(model, labelled(spark, data_dir, "test"))
    target = models_dir or f"{new_work_dir(spark, 'store')}/models"
    path, when = training.save_model(model, target, at=saved_at)
    cards.write_card(spark, path, cards.card_string(training.MODEL_NAME, when, m["accuracy"],
                                                    m["weighted_f1"], undersampled=True))
    n = train.count()
    train.unpersist()
    return spark.createDataFrame([(n, m["rows"], m["accuracy"], m["weighted_f1"])],
                                 "train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, weighted_f1 DOUBLE")


def model_save_reload(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                      saved_at: dt.datetime | None = None) -> DataFrame:
    """Save a fitted model, load it back, and compare both models' scores per held-out id."""
    model = fit_on_train(spark, data_dir)
    target = models_dir or f"{new_work_dir(spark, 'store')}/models"
    path, _ = training.save_model(model, target, at=saved_at)
    reloaded = training.PipelineModel.load(path)
    test = _test_ids(spark, data_dir).select("id", "comment_text")
    before = training.score(model, test, ["id"]).select(
        "id", F.col("prediction").alias("prediction_before"), F.col("probability").alias("_pb"))
    after = training.score(reloaded, test, ["id"]).select(
        "id", F.col("prediction").alias("prediction_after"), F.col("probability").alias("_pa"))
    diff = F.array_max(F.zip_with("_pb", "_pa", lambda x, y: F.abs(x - y)))
    return before.join(after, "id").select("id", "prediction_before", "prediction_after",
                                           diff.alias("max_probability_difference"))


def score_conversations(spark: SparkSession, data_dir: str, store_root: str | None = None,
                        version: str | None = None) -> DataFrame:
    """Every conversation turn scored by a model trained on the labelled corpus, or by a named
    loadable version of the store at ``store_root``."""
    turns = read_table(spark, data_dir, CONVERSATIONS).select(
        "conv_id", "turn", "role", F.col("text").alias("comment_text"))
    keep = ["conv_id", "turn", "role"]
    if version is not None:
        listing = list_model_store(spark, store_root)
        scored = score_with_version(turns, listing, store_root, version, keep)
    else:
        scored = score_texts(turns, fit_on_train(spark, data_dir), "", "", keep)
    return scored.select("conv_id", "turn", "role", "toxicity_score", "probability_scores")


def fold_of(key: Column) -> Column:
    """A row's part of the training rows, the same for all its copies."""
    return hash_bucket(key, "fold", FOLDS)


def tune_classifier(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                    penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Choose the regularisation by cross-validation on the training side, then test the choice once.

    Every fold's models, their idf included, are fitted on the other folds, and all candidates judge
    it in one pass.  The best mean weighted F1 wins, the smaller penalty if several have it; that
    model is fitted anew on all training rows, saved with its card, and tested on the held-out side.
    Texts are hashed once for all of that.
    """
    dealt = labelled(spark, data_dir, "train").repartition(default_parallelism(spark))
    train = training.hash_texts(dealt).select(fold_of(F.col("id")).alias("fold"), LABEL, RAW_FEATURES_COL).persist()
    judged, scores = 0, {p: [] for p in penalties}
    for fold in range(FOLDS):
        own = train.where(F.col("fold") == fold)
        models = training.fit_penalties(train.where(F.col("fold") != fold), list(penalties))
        names = {str(p): p for p in penalties}
        stacked = StackedVersions(spark, [weights_of_model(n, "", models[p]) for n, p in names.items()])
        rows = stacked.with_margins_of_counts(own, RAW_FEATURES_COL).withColumn("version", F.explode(F.array(*map(F.lit, names))))
        confusion = evaluate.confusion_counts(stacked.scores_of_margins(rows, ["version", LABEL]), LABEL, "toxicity_score", ("version",))
        metrics = evaluate.summary_metrics(cut_lineage(confusion), ("version",)).collect()
        for m in metrics:
            scores[names[m["version"]]].append(m["weighted_f1"])
        judged += metrics[0]["rows"] if metrics else 0
    mean = {p: sum(f) / len(f) for p, f in scores.items()}
    best = min(mean, key=lambda p: (-mean[p], p))
    run = training.train_and_save(train, labelled(spark, data_dir, "test"), models_dir or f"{new_work_dir(spark, 'store')}/models",
                                  replace(training.DEFAULT_CONFIG, reg_param=best))
    train.unpersist()
    return spark.createDataFrame(
        [(p, judged, mean[p], p == best, *((run["accuracy"], run["weighted_f1"]) if p == best else (None, None))) for p in penalties],
        "penalty DOUBLE, validation_rows BIGINT, validation_f1 DOUBLE, chosen BOOLEAN, test_accuracy DOUBLE, test_f1 DOUBLE")


def terms_by_level(train: DataFrame, model: training.PipelineModel, top: int = TERMS) -> DataFrame:
    """The ``top`` words of the training rows that push a comment most towards each level.

    A word acts through its hash bucket: its weight is the bucket's coefficient times its idf, less
    the mean of that over all levels.  Words are counted once each before they are looked up in the
    table of buckets, and each task keeps only its own best words of a level before they are ranked.
    """
    spark, weights = train.sparkSession, weights_of_model("", "", model).weights
    size = weights.shape[1]
    effects = weights - weights.mean(axis=0)
    # one row for each bucket
    buckets = spark.createDataFrame([(b, effects[:, b].tolist()) for b in range(size)], "bucket INT, effects ARRAY<DOUBLE>")
    terms = token_columns(train).select(F.explode(F.array_distinct(FILTERED_COL)).alias("term")).where("term <> ''")
    terms = terms.groupBy("term").agg(F.count("*").alias("documents"))
    hashed = hashing_stage(size, "_one", "_v").transform(terms.withColumn("_one", F.array("term"))).select(
        "term", "documents", sparse_entries(F.col("_v")).indices.getItem(0).cast("int").alias("bucket"))
    rows = hashed.join(F.broadcast(buckets), "bucket").select("*", F.posexplode("effects").alias("class", "weight"))
    order = Window.partitionBy("class").orderBy(F.desc("weight"), F.desc("documents"), "term")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "class", "rank", "term", "bucket", "weight", "documents")


def level_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that push a comment most strongly towards each toxicity level."""
    train = labelled(spark, data_dir, "train")
    return terms_by_level(train, training.fit(train))


RUN_DDL = ("file_rows BIGINT, dropped_rows BIGINT, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, weighted_f1 DOUBLE, "
           "model_path STRING, examples ARRAY<STRUCT<comment_text: STRING, toxicity_level: DOUBLE, prediction: DOUBLE>>")


def train_from_csv(spark: SparkSession, path: str, models_dir: str | None = None, seed: int = 42,
                   config: training.ModelConfig = training.DEFAULT_CONFIG) -> DataFrame:
    """Train, evaluate and save a classifier from a labelled CSV file, or a folder of them.

    The header names the columns: ``comment_text`` and the six flags in any order, others are
    ignored.  A row with a flag that is not a number is dropped and counted.  About a fifth of the
    others is held out at random.  Returns one row for the run, with up to five held-out examples
    and what the saved model predicts for them.
    """
    number = lambda c: F.when(F.abs(F.col(c).try_cast("double")) < float("inf"), F.col(c).try_cast("double")).alias(c)
    rows = read_csv(spark, path).select(normalize_text(F.col("comment_text")).alias("comment_text"), *map(number, FLAGS))
    # kept as drawn: reading the file again could deal its rows anew
    rows = cut_lineage(rows.select("comment_text", toxicity_level().alias(LABEL), (F.rand(seed) < 0.8).alias("train")))
    kept = rows.where(F.col(LABEL).isNotNull())
    run = training.train_and_save(kept.where("train"), kept.where("not train"), models_dir or f"{new_work_dir(spark, 'store')}/models", config)
    total = rows.count()
    run |= {"file_rows": total, "dropped_rows": total - run["train_rows"] - run["test_rows"]}
    return spark.createDataFrame([tuple(run[c.split(" ")[0]] for c in RUN_DDL.split(", ")[:8])], RUN_DDL)


def train_flag_models(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """One two-class model for each annotator flag, saved with its card, and how well it finds the flag.

    Rows whose flag is neither 0 nor 1 are left out of that flag's model only.
    """
    target = models_dir or f"{new_work_dir(spark, 'store')}/models"
    corpus = read_table(spark, data_dir, CORPUS).withColumn("side", split_side(F.col("id"))).persist()
    out = []
    for flag in FLAGS:
        rows = corpus.where(F.col(flag).isin(0, 1)).select("comment_text", "side", F.col(flag).cast("double").alias(LABEL))
        train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
        run = training.train_and_save(train, test, target, name=f"Flag_{flag}")
        scored = training.score(training.load_model(run["model_path"]), test, [LABEL]).select(
            LABEL, F.coalesce(F.get("probability", F.lit(1)), F.lit(0.0)).alias("risk"))
        scored = cut_lineage(scored)
        positive, alert = F.col(LABEL) == 1, F.col("risk") > 0.5
        found = scored.agg(F.count("*"), F.count_if(positive), F.count_if(alert), F.count_if(positive & alert)).first()
        rows_, positives, predicted, right = found
        auc = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="risk", numBins=0).evaluate(scored) if 0 < positives < rows_ else None
        out.append((flag, run["train_rows"], train.where(positive).count(), rows_, positives, predicted,
                    right / predicted if predicted else 0.0, right / positives if positives else 0.0, auc))
    corpus.unpersist()
    return spark.createDataFrame(out, "flag STRING, train_rows BIGINT, train_positives BIGINT, test_rows BIGINT, test_positives BIGINT, "
                                      "predicted_positives BIGINT, precision DOUBLE, recall DOUBLE, auc DOUBLE")


def find_label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose level is probably wrong, judged by models that never saw them.

    Each comment is scored by a model of the other folds.  It is listed if its most probable level is
    not its label and is at least as probable as that level is on average where it is the label.
    """
    rows = (prepare.one_row_per_id(read_table(spark, data_dir, CORPUS))
            .select("id", "comment_text", toxicity_level().alias(LABEL), fold_of(F.col("id")).alias("fold")).where(F.col(LABEL).isNotNull()).persist())
    scored = None
    for fold in range(FOLDS):
        own = rows.where(F.col("fold") == fold)
        if own.isEmpty():
            continue
        part = training.score(training.fit(rows.where(F.col("fold") != fold)), own, ["id", "comment_text", LABEL])
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return spark.createDataFrame([], "id STRING, comment_text STRING, toxicity_level DOUBLE, label_probability DOUBLE, "
                                         "likely_level DOUBLE, likely_probability DOUBLE, threshold DOUBLE")
    likely = F.array_max("probability")
    scored = cut_lineage(scored.select(
        "id", "comment_text", LABEL, F.coalesce(F.get("probability", F.col(LABEL).cast("int")), F.lit(0.0)).alias("label_probability"),
        (F.array_position("probability", likely) - 1).cast("double").alias("likely_level"), likely.alias("likely_probability")))
    rows.unpersist()
    # one row for each level
    usual = scored.groupBy(F.col(LABEL).alias("likely_level")).agg(F.avg("label_probability").alias("threshold"))
    return (scored.join(F.broadcast(usual), "likely_level").where((F.col("likely_level") != F.col(LABEL)) & (F.col("likely_probability") >= F.col("threshold")))
            .select("id", "comment_text", LABEL, "label_probability", "likely_level", "likely_probability", "threshold"))
