"""Streams equal their batch results however the input is cut, after a restart and a replay."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from toxgrade.operators.training import ModelConfig
from toxgrade.schemas import FLAGS
from toxgrade.streaming import  progress

SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


SCHEMA_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestampType INT")


def _record(offset, text, toxic=0, partition=0):
    payload = {"comment_text": text, **{f: 0 for f in FLAGS}}
    payload["toxic"] = toxic
    return {"key": str(offset).encode(), "value": json.dumps(payload).encode(),
            "topic": "comment", "partition": partition, "offset": offset,
            "timestamp": 1_700_000_000_000_000 + offset, "timestampType": 0}


def _write_files(folder, groups):
    for i, group in enumerate(groups):
        pq.write_table(pa.Table.from_pylist(group, schema=SCHEMA), f"{folder}/part-{i:03d}.parquet")


def _ten_records():
    # made-up comments for the test
    return [_record(i, f"comment number {i}", toxic=i % 2) for i in range(10)]


def _snapshot_sets(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.batch_number, set()).add((r.seq, r.comment_text))
    return out


def test_progress_counts_each_record_once(spark):
    recs = _ten_records() + [_record(10, None, partition=1)]
    topic_dir = tempfile.mkdtemp(prefix="topic-")
    _write_files(topic_dir, [recs[:6], recs[3:], recs[:2]])
    out = tempfile.mkdtemp(prefix="progress-")
    stream = spark.readStream.schema("key BINARY, value BINARY, topic STRING, partition INT, "
                                     "offset BIGINT, timestamp TIMESTAMP, timestampType INT") \
        .option("maxFilesPerTrigger", "1").parquet(topic_dir)
    progress.start_progress(stream, f"{out}/t", f"{out}/c").awaitTermination()
    rows = {r.partition: (r.records, r.bad_records, r.last_offset)
            for r in progress.read_progress(spark, f"{out}/t").collect()}
    assert rows == {0: (10, 0, 9), 1: (1, 0, 10)}
