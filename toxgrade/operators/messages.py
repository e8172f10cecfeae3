"""Topic records: deduplication, decoding, quarantine and per-partition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxgrade.functions.payload import decode_payloads
from toxgrade.operators.sequence import assign_sequence
from toxgrade.schemas import FLAGS

RECORD_KEY = ["topic", "partition", "offset"]
SEQ_ORDER = ["partition", "offset", "topic"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """Records equal in (topic, partition, offset) are copies: keep one.

    Copies collapse in the map-side partial aggregation, so even a record
    re-read many times costs one row per task before the shuffle.
    """
    return messages.dropDuplicates(RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null for good records), the decoded fields and payload defects."""
    return decode_payloads(records, "value")


def good_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def bad_records(decoded: DataFrame) -> DataFrame:
    """Records set aside: partition, offset, reason, value length in bytes, timestamp."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason",
        F.length("value").cast("int").alias("value_bytes"), "timestamp")


def number_good_records(decoded: DataFrame) -> DataFrame:
    """Good records numbered seq = 0, 1, ... in (partition, offset) order."""
    return assign_sequence(good_records(decoded), SEQ_ORDER)


def payload_rows(numbered: DataFrame) -> DataFrame:
    """The decode_topic view of numbered good records."""
    return numbered.select("partition", "offset", "seq",
                           F.col("key").cast("string").alias("message_key"),
                           "comment_text", *FLAGS, "timestamp")


def payload_quality(decoded: DataFrame) -> DataFrame:
    """Distinct records per outcome ('good' or the bad reason) and per payload defect."""
    # one pass over the records: each contributes its outcome and, when good, its defects
    categories = F.concat(F.array(F.coalesce("reason", F.lit("good"))),
                          F.coalesce("defects", F.array().cast("array<string>")))
    return (decoded.select(F.explode(categories).alias("category")).groupBy("category")
            .agg(F.count(F.lit(1)).alias("records")))


def partition_summary(decoded: DataFrame) -> DataFrame:
    """Per topic partition: records, bad records, offset range, gaps and time range."""
    agg = decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("bad_records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    return agg.select("topic", "partition", "records", "bad_records", "first_offset", "last_offset",
                      (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                      .alias("missing_offsets"),
                      "first_timestamp", "last_timestamp")


def delivery_report(reports: DataFrame) -> DataFrame:
    """Producer callbacks per (topic, partition, outcome): counts, offset and time ranges."""
    outcome = F.when(F.col("error").isNull(), F.lit("delivered")).otherwise(F.col("error"))
    return reports.groupBy("topic", "partition", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"))


RECONCILIATION_STATUSES = ("present", "key_mismatch", "missing", "failed", "unreported")


def delivery_reconciliation(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Match delivery reports with topic records; count each status (all five listed).

    Successful reports are first counted per (record, reported key), so a
    record reported many times is one row on its side of the full outer join
    and no join key can pile up in one task; the counts are summed afterwards.
    """
    spark = reports.sparkSession
    ok = (reports.where(F.col("error").isNull())
          .groupBy(*RECORD_KEY, F.col("key").alias("report_key"))
          .agg(F.count(F.lit(1)).alias("_reports")))
    failed = (reports.where(F.col("error").isNotNull())
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.lit("failed").alias("status"), "messages"))
    records = distinct_records(messages).select(
        *RECORD_KEY, F.col("key").cast("string").alias("record_key"), F.lit(1).alias("_present"))
    matched = ok.join(records, RECORD_KEY, "full")
    status = (F.when(F.col("_reports").isNull(), F.lit("unreported"))
              .when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("report_key").eqNullSafe(F.col("record_key")), F.lit("present"))
              .otherwise(F.lit("key_mismatch")))
    weight = F.coalesce(F.col("_reports"), F.lit(1))
    counts = (matched.groupBy(status.alias("status")).agg(F.sum(weight).alias("messages"))
              .unionByName(failed))
    names = spark.createDataFrame([(s,) for s in RECONCILIATION_STATUSES], "status STRING")
    return (names.join(counts, "status", "left")
            .select("status", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))
