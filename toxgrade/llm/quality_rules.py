"""Quality rules as one projection of column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxgrade.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Very common words; prose in these languages holds some of them.
STOP_WORDS = {
    "en": "the of and to in is that it was for on with as be by at this are",
    "fr": "le la les de des et un une en que qui dans pour pas sur est",
    "de": "der die das und in den von zu mit sich des auf ist im nicht ein eine",
    "es": "el la los las de que y en un una por con para se del es",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``metric`` lies between the limits; a null limit is open."""

    metric: str
    least: float | None = None
    most: float | None = None


#: Applied to every document that passes the base rules.
RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_ratio", least=0.02),
    Rule("repeated_line_ratio", most=0.5),
    Rule("repeated_word_ratio", most=0.5),
)


def measures(text: Column) -> dict[str, Column]:
    """Arrays and counts that the metrics are made of,."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return {
        "_text": text,
        "_words": F.filter(F.split(text, f"{WHITE}+"), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, f"{WHITE}+", "") != ""),
    }


def _repeated_words(words: str) -> Column:
    """Words inside three-word windows that the text has twice or more.

    Each window's hash is sorted with its place; neighbours with one hash are repeats.
    """
    return F.expr(f"""
        array_sort(transform(slice({words}, 3, size({words})), (w, i) ->
            struct(xxhash64({words}[i], {words}[i + 1], w) as h, i as i)))""")


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, counts, ratios, ``base_failed`` and ``kept`` of every document.

    ``base_failed`` is fewer than 50 words, or more than half of the words in repeated three-word
    windows; ``kept`` also needs every rule to hold.  The rule table is compiled into one projection
    without user functions or shuffles.  A null or blank text has no words and fails, repeated rows
    are each judged, an empty table gives no rows, and other columns are ignored.
    """
    stop = sorted({w for ws in STOP_WORDS.values() for w in ws.split()})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(c.alias(n) for n, c in measures(docs["text"]).items()))
    rows = rows.select("doc_id", "_text", "_words", "_lines", F.when(
        F.size("_words") >= 3, _repeated_words("_words")).otherwise(F.expr("array()")).alias("_windows"))
    repeats = F.expr("""
        array_distinct(flatten(transform(filter(
            zip_with(_windows, slice(_windows, 2, size(_windows)), (a, b) -> if(a.h = b.h, array(a.i, b.i), null)),
            p -> p is not null), p -> array(p[0], p[0] + 1, p[0] + 2, p[1], p[1] + 1, p[1] + 2))))""")
    n_words = F.size("_words").cast("long")
    counted = rows.select(
        "doc_id", n_words.alias("n_words"),
        F.length(F.regexp_replace("_text", f"{WHITE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_windows") > 1, F.size(repeats)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(stop))).alias("_n_stop"))
    words = F.greatest("n_words", F.lit(1))
    metrics = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("_n_stop") / words,
        "repeated_line_ratio": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeated_word_ratio": F.col("n_repeat_words") / words,
    }
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed &= metrics[rule.metric] >= rule.least
        if rule.most is not None:
            passed &= metrics[rule.metric] <= rule.most
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & passed).alias("kept"),
                          *(metrics[m].alias(m) for m in metrics if m != "n_words"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    return score_quality(read_table(spark, sf_dir, "documents"))
