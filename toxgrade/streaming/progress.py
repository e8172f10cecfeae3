"""Per-partition progress of a topic read as a stream.

Records are deduplicated on (topic, partition, offset) by streaming state, so
a record delivered twice -- in one batch, in two, or after a restart --
counts once.  The running aggregate (one row per topic partition) is
rewritten to a small table after every batch; the checkpoint carries both
states across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toxgrade.operators import messages
from toxgrade.session import path_exists

PROGRESS_DDL = ("topic STRING, partition INT, records BIGINT, bad_records BIGINT, "
                "last_offset BIGINT, last_timestamp TIMESTAMP")


def start_progress(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    records = messages.decode_records(stream.dropDuplicates(messages.RECORD_KEY))
    progress = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("bad_records"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_timestamp"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # complete output: one row per topic partition
        batch.write.mode("overwrite").parquet(table)

    writer = (progress.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], PROGRESS_DDL)
    return spark.read.schema(PROGRESS_DDL).parquet(table)
