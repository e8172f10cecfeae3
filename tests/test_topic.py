"""Decoding topic records, numbering, snapshots and partition reports."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from toxgrade.functions.json_text import field, kind, with_parsed_object
from toxgrade.functions.payload import decode_payloads, request_bodies
from tests.brute import decode_one, parse_request_body
from toxgrade.operators import snapshots
from toxgrade.operators.sequence import (assign_sequence, cumulative_by_snapshot,
                                         explode_snapshots)

FLAG_NAMES = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]


def test_reference_decoder_cases():
    ok = decode_one(b'{"comment_text": "hi \\u00e9", "toxic": 1, "severe_toxic": 0, "obscene": 0,'
                    b' "threat": 0, "insult": 0, "identity_hate": 0}')
    assert ok == (None, "hi é", 1, 0, 0, 0, 0, 0, [])
    odd = decode_one(b'{"comment_text": NaN, "toxic": 1.0, "severe_toxic": NaN, "obscene": "1",'
                     b' "threat": 0, "insult": 2.5, "id": "x"}')
    assert odd[0] is None and odd[1] is None
    assert odd[2:8] == (1, None, 1, 0, None, None)
    assert set(odd[8]) == {"text_null", "flag_absent", "flag_null", "flag_as_string",
                           "flag_with_fraction_syntax", "extra_field"}
    assert decode_one(None)[0] == "null_value"
    assert decode_one(b"\xff\xfe{}")[0] == "not_utf8"
    assert decode_one(b"{bad")[0] == "not_json_object"
    assert decode_one(b'{"comment_text": "cut')[0] == "not_json_object"
    assert decode_one(b"[1, 2]")[0] == "not_json_object"
    assert decode_one(b"NaN")[0] == "not_json_object"
    assert decode_one(b'{"comment_text": 5}')[8] == ["text_not_string", "flag_absent"]


def test_reference_body_cases():
    assert parse_request_body('{"text": "a", "x": 1}') == (True, "a", True, None, False)
    assert parse_request_body('{"text": 5}')[2] is False
    assert parse_request_body('{"comments": ["a", "b"]}')[3:] == (["a", "b"], True)
    assert parse_request_body('{"comments": ["a", null]}')[4] is False
    assert parse_request_body('{"comments": "a"}')[4] is False
    assert parse_request_body("{bad")[0] is False
    assert parse_request_body("")[0] is False


def _brute_decoded(folder):
    table = pq.read_table(f"{folder}/comment_messages.parquet").to_pylist()
    seen = {}
    for r in table:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


def test_assign_sequence_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    numbered = assign_sequence(df.repartition(7), ["k"], num_partitions=5)
    rows = sorted((r.seq, r.k) for r in numbered.collect())
    assert [s for s, _ in rows] == list(range(5000))
    assert [k for _, k in rows] == sorted(k for _, k in rows)


@pytest.mark.parametrize("n,sizes", [(2, []), (3, [3]), (10, [3, 6, 9])])
def test_snapshot_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "seq")
    k = n // 3
    out = explode_snapshots(df, 3, k).groupBy("batch_number").count().orderBy("batch_number").collect()
    assert [r["count"] for r in out] == sizes


def test_cumulative_sums_equal_exploded_rows(spark):
    rows = [(i, i % 4 if i % 5 else None) for i in range(23)]
    df = spark.createDataFrame(rows, "seq LONG, level INT")
    step, k = 4, 5
    blocks = (df.where(F.col("seq") < k * step)
              .groupBy(F.floor(F.col("seq") / step).cast("int").alias("block"), "level").count())
    got = {(r.batch_number, r.level): r["count"] for r in
           cumulative_by_snapshot(blocks, ["level"], ["count"], k).collect()}
    want = {}
    for r in explode_snapshots(df, step, k).collect():
        want[(r.batch_number, r.level)] = want.get((r.batch_number, r.level), 0) + 1
    assert got == want


def _decode_frame(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value BINARY")
    return decode_payloads(frame).select("i", F.struct("reason", "comment_text", *FLAG_NAMES,
                                                       "defects").alias("d"))


def _spark_decoded(df):
    return {r.i: (r.d.reason, r.d.comment_text, *[r.d[f] for f in FLAG_NAMES],
                  None if r.d.defects is None else sorted(r.d.defects)) for r in df.collect()}


def _python_decoded(values):
    out = {}
    for i, v in enumerate(values):
        d = decode_one(v)
        out[i] = (*d[:8], None if d[8] is None else sorted(d[8]))
    return out


# made-up payloads covering every decoding rule
AWKWARD = [b'{"comment_text": "a: NaN, \\"q\\" NaN", "toxic": NaN, "severe_toxic": 1.0, '
           b'"obscene": "1", "threat": 1e0, "insult": 10000000000, "id": 3}',
           b'{"comment_text": NaN}', b"NaN", b"[1]", b"{bad", b'{"comment_text": "cut',
           b'{"comment_text": "\\ud83d\\ude00 \\u00e9", "toxic": 2.5, "obscene": -1}',
           b'{"comment_text": null, "toxic": true, "threat": "x1", "insult": " 1"}',
           b'  {"comment_text": 5, "toxic": 0}  ', b"\xff\xfe{}", None, b"", b"{}",
           b'{"comment_text": "tab\\there\\r\\n", "toxic": -0.0, "obscene": 1E2}']


def test_spark_decoder_matches_reference_on_awkward_payloads(spark):
    assert _spark_decoded(_decode_frame(spark, AWKWARD)) == _python_decoded(AWKWARD)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_spark_decoder_matches_reference_on_topic(spark, scale):
    values = [r["value"] for r in pq.read_table(f"{data_dir(scale)}/comment_messages.parquet",
                                                columns=["value"]).to_pylist()]
    assert _spark_decoded(_decode_frame(spark, values)) == _python_decoded(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spark_body_parser_matches_reference(spark, scale):
    bodies = [r["body"] for r in pq.read_table(f"{data_dir(scale)}/score_requests.parquet",
                                               columns=["body"]).to_pylist()]
    bodies += ['{"text": "a", "x": NaN}', '{"comments": []}', '{"comments": ["a", null]}',
               '{"comments": "a"}', '{"text": 5}', '{"text": "a"} trailing', "", "[]"]
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i INT, body STRING")
    df = request_bodies(frame, "body", "b")
    got = {r.i: (r.b.is_object, r.b.text, r.b.text_ok, r.b.comments, r.b.comments_ok)
           for r in df.collect()}
    want = {i: parse_request_body(b) for i, b in enumerate(bodies)}
    want = {i: (w[0], w[1], w[2], w[3], w[4]) for i, w in want.items()}
    assert got == want


def test_arrival_time_keeps_partition_order(spark):
    import datetime as dt
    base = dt.datetime(2024, 11, 1)
    # made-up records: offset 2 of partition 0 has a clock hours behind its predecessors
    rows = [("comment", 0, 0, base), ("comment", 0, 1, base + dt.timedelta(minutes=5)),
            ("comment", 0, 2, base - dt.timedelta(hours=3)), ("comment", 0, 3, base + dt.timedelta(minutes=6)),
            ("comment", 1, 0, base + dt.timedelta(minutes=1))]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    out = {(r.partition, r.offset): r.arrival for r in snapshots.with_arrival_time(df, block=2).collect()}
    assert out[(0, 2)] == base + dt.timedelta(minutes=5)
    assert out[(0, 3)] == base + dt.timedelta(minutes=6)
    order = [(r.partition, r.offset) for r in
             assign_sequence(snapshots.with_arrival_time(df, block=2), snapshots.ARRIVAL_ORDER)
             .orderBy("seq").collect()]
    assert order == [(0, 0), (1, 0), (0, 1), (0, 2), (0, 3)]


def test_exactly_one_json_object(spark):
    # made-up bodies: text after the object, a second object, and an integer beyond 64 bits
    texts = ['{"a":1}', ' {"a":NaN}\n', '{"a":1}}', '{"a":1} {"b":1}', '{"a":1},{"b":1}', '[{"a":1}]', '{"a":99999999999999999999}']
    rows = with_parsed_object(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING"), "t", "o", ("a",))
    got = rows.select("i", F.col("o").isNotNull().alias("ok"), kind(field(F.col("o"), "a")).alias("kind")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, True, False, False, False, False, True]
    assert got[6].kind == "integer"


def test_objects_that_repeat_a_key_keep_its_last_value(spark):
    values = {'{"comment_text":"a","comment_text":"b","toxic":0,"toxic":1.0}': (None, "b", 1),
              '{"toxic":0,"toxic":1,"other":{"x":1,"x":2}}': (None, None, 1), '{"toxic":1,"toxic":NaN}': (None, None, None),
              '{"toxic":0,"toxic":1} {}': ("not_json_object", None, None), '{"toxic":0,"toxic":1},{"toxic":0}': ("not_json_object", None, None),
              '{"toxic":0,"toxic":1}],[{"toxic":0}': ("not_json_object", None, None)}
    df = decode_payloads(spark.createDataFrame([(v.encode(),) for v in values], "value BINARY"))
    assert {r.value.decode(): (r.reason, r.comment_text, r.toxic) for r in df.collect()} == values
    bodies = spark.createDataFrame([('{"text":1,"text":"b"}',), ('{"comments":["a"],"comments":["c",1]}',)], "body STRING")
    assert {(r._b.text, r._b.text_ok, r._b.comments_ok) for r in request_bodies(bodies).collect()} == {("b", True, False), (None, False, False)}
