"""The model store: version catalogue, cards, settings and load checks.

Everything works on a *listing* of the store -- one row per file with path,
size, modification time and the text of small files -- so the same code
serves a live folder (see ``sources.model_store.list_model_store``) and an
exported listing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_PREFIX = "Logistic_Regression_"
TIMESTAMP_PATTERN = r"\d{8}_\d{6}"
# Spark 3 names a metadata file part-00000; Spark 4 adds a write id and extension.
METADATA_FILE = r"metadata/part-00000(-[0-9a-f-]+-c000\.txt)?"
CARD_FIELDS = {"Model": "model", "Saved on": "saved_on", "Accuracy": "accuracy",
               "F1 Score": "f1", "Training approach": "training_approach"}


def _parts(listing: DataFrame, root: str = "models") -> DataFrame:
    parts = F.split(F.col("path"), "/")
    return listing.where(F.col("path").startswith(root + "/")).select(
        "*", parts.getItem(1).alias("_name"), F.size(parts).alias("_depth"))


def saved_at(timestamp: Column) -> Column:
    """The save time (UTC) in a model's name."""
    return F.try_to_timestamp(F.concat(timestamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def model_catalog(listing: DataFrame, root: str = "models", prefix: str = MODEL_PREFIX) -> DataFrame:
    """Model directories directly below the root, numbered v1.0, v1.1, ... in save order.

    A directory counts when its name starts with ``prefix`` and embeds a
    YYYYMMDD_HHMMSS timestamp; it is numbered whether or not it can be loaded,
    so a broken model never renumbers the later ones.
    """
    dirs = (_parts(listing, root).where((F.col("_depth") >= 3) & F.col("_name").startswith(prefix))
            .select("_name").distinct()
            .withColumn("timestamp", F.regexp_extract("_name", TIMESTAMP_PATTERN, 0))
            .where(F.col("timestamp") != ""))
    # one row per saved model: a small table, ranked in one window
    order = Window.orderBy("timestamp", "_name")
    return dirs.select(
        F.concat(F.lit("v1."), (F.row_number().over(order) - 1).cast("string")).alias("version"),
        F.concat(F.lit(root + "/"), F.col("_name")).alias("path"),
        "timestamp",
        saved_at(F.col("timestamp")).alias("saved_at"))


def catalog_table(listing: DataFrame, root: str = "models", prefix: str = MODEL_PREFIX) -> DataFrame:
    """``model_catalog`` resolved once into a small local table (one row per saved model), so
    the card, load-check and settings jobs that join against it do not re-plan it each time."""
    spark = listing.sparkSession
    rows = [tuple(r) for r in model_catalog(listing, root, prefix).collect()]
    return spark.createDataFrame(rows, "version STRING, path STRING, timestamp STRING, saved_at TIMESTAMP")


def _files_of_catalog(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listing rows inside catalogued directories, with the path relative to the directory."""
    parts = F.split(F.col("path"), "/")
    files = listing.where(F.size(parts) >= 3).select(
        F.concat_ws("/", F.slice(parts, 1, 2)).alias("path"),
        F.concat_ws("/", F.slice(parts, 3, 1 << 20)).alias("rel"), "content")
    return catalog.select("version", "path").join(files, "path")


def model_cards(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse each version's README.txt card into a row; versions without a card give none."""
    cards = _files_of_catalog(listing, catalog).where(F.col("rel") == "README.txt")
    lines = cards.select("version", "path",
                         F.explode(F.split(F.coalesce("content", F.lit("")), "\n")).alias("line"))
    strip = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    fields = (lines.where(F.col("line").contains(": "))
              .select("version", "path",
                      strip(F.substring_index("line", ": ", 1)).alias("name"),
                      strip(F.expr("substring(line, instr(line, ': ') + 2)")).alias("value")))
    pick = lambda name: F.max(F.when(F.col("name") == name, F.col("value")))
    parsed = fields.groupBy("version", "path").agg(
        *[pick(name).alias(col) for name, col in CARD_FIELDS.items()])
    base = cards.select("version", "path").join(parsed, ["version", "path"], "left")
    return base.select(
        "version", "path", "model",
        F.try_to_timestamp(F.concat("saved_on", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")).alias("saved_on"),
        F.col("accuracy").try_cast("double").alias("accuracy"),
        F.col("f1").try_cast("double").alias("f1"),
        "training_approach")


def load_check(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether each version's saved pipeline has every part a load needs.

    Required: the pipeline metadata, every stage folder's metadata, and a data
    file for the fitted stages (IDF, logistic regression).
    """
    files = _files_of_catalog(listing, catalog)
    stage_dirs = (files.where(F.col("rel").rlike("^stages/[^/]+/"))
                  .select("version", F.regexp_extract("rel", "^(stages/[^/]+)/", 1).alias("stage"))
                  .distinct())
    kind = F.regexp_replace(F.regexp_extract("stage", "^stages/(.*)$", 1), r"^[0-9]+_", "")
    needs_data = kind.startswith("IDF") | kind.startswith("LogisticRegression")
    required = (stage_dirs.select("version", F.concat("stage", F.lit("/metadata/part-00000")).alias("part"),
                                  F.concat(F.lit("^"), F.col("stage"), F.lit("/" + METADATA_FILE + "$"))
                                  .alias("pattern"))
                .unionByName(stage_dirs.where(needs_data).select(
                    "version", F.concat("stage", F.lit("/data/")).alias("part"),
                    F.concat(F.lit("^"), F.col("stage"), F.lit("/data/part-[^/]*$")).alias("pattern")))
                .unionByName(catalog.select("version", F.lit("metadata/part-00000").alias("part"),
                                            F.lit("^" + METADATA_FILE + "$").alias("pattern"))))
    present = files.select(F.col("version").alias("p_version"), F.col("rel").alias("p_rel"))
    # a version has a few dozen files: the semi-join runs per version key
    found = required.join(present, (F.col("version") == F.col("p_version"))
                          & F.expr("p_rel rlike pattern"), "left_semi")
    missing = required.select("version", "part").subtract(found.select("version", "part"))
    missing_list = missing.groupBy("version").agg(F.sort_array(F.collect_list("part")).alias("missing"))
    stage_count = stage_dirs.groupBy("version").agg(F.count(F.lit(1)).cast("int").alias("stages"))
    out = (catalog.select("version", "path").join(stage_count, "version", "left")
           .join(missing_list, "version", "left"))
    stages = F.coalesce("stages", F.lit(0)).cast("int")
    miss = F.coalesce("missing", F.array().cast("array<string>"))
    return out.select("version", "path", stages.alias("stages"),
                      ((F.size(miss) == 0) & (stages > 0)).alias("loadable"), miss.alias("missing"))


def settings(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Model settings read from saved stage metadata, one row per version."""
    files = _files_of_catalog(listing, catalog)
    meta = files.where(F.col("rel").rlike("^stages/[^/]+/" + METADATA_FILE + "$"))
    kind = F.element_at(F.split(F.get_json_object("content", "$.class"), r"\."), -1)
    param = lambda name: F.get_json_object("content", f"$.paramMap.{name}")
    staged = meta.select("version", kind.alias("kind"), "content")
    pick = lambda k, name: F.max(F.when(F.col("kind") == k, param(name)))
    per_version = staged.groupBy("version").agg(
        pick("HashingTF", "numFeatures").cast("int").alias("num_features"),
        pick("IDFModel", "minDocFreq").cast("int").alias("min_doc_freq"),
        pick("LogisticRegressionModel", "family").alias("family"),
        pick("LogisticRegressionModel", "maxIter").cast("int").alias("max_iter"),
        pick("LogisticRegressionModel", "labelCol").alias("label_col"),
        pick("StopWordsRemover", "locale").alias("stop_locale"))
    spark_version = (files.where(F.col("rel").rlike("^" + METADATA_FILE + "$"))
                     .groupBy("version").agg(F.max(F.get_json_object("content", "$.sparkVersion"))
                                             .alias("spark_version")))
    return (catalog.select("version").join(per_version, "version", "left")
            .join(spark_version, "version", "left")
            .select("version", "num_features", "min_doc_freq", "family", "max_iter", "label_col",
                    "stop_locale", "spark_version"))


def versions_overview(listing: DataFrame) -> DataFrame:
    """Catalogue joined with load status, card metrics and settings, every version listed."""
    catalog = catalog_table(listing)
    checks = load_check(listing, catalog).select("version", "loadable")
    cards = model_cards(listing, catalog).select("version", "accuracy", "f1", "training_approach")
    conf = settings(listing, catalog).select("version", "num_features", "family")
    return (catalog.select("version", "timestamp").join(checks, "version", "left")
            .join(cards, "version", "left").join(conf, "version", "left")
            .select("version", "timestamp", "loadable", "accuracy", "f1", "training_approach",
                    "num_features", "family"))


def loadable_versions(listing: DataFrame) -> DataFrame:
    """(version, path, timestamp) of catalogued versions whose pipeline is complete."""
    catalog = catalog_table(listing)
    ok = load_check(listing, catalog).where("loadable").select("version")
    return catalog.join(ok, "version").select("version", "path", "timestamp")


def loadable_version_table(listing: DataFrame) -> DataFrame:
    """``loadable_versions`` resolved once into a small local table.

    One row per saved model, so it is brought to the driver and handed back
    as a literal table: jobs that broadcast it against large inputs then do
    not re-plan the catalogue and load checks inside their own plans.
    """
    spark = listing.sparkSession
    rows = [tuple(r) for r in loadable_versions(listing).collect()]
    return spark.createDataFrame(rows, "version STRING, path STRING, timestamp STRING")
