"""Property tests: round trips on generated text, split stability, snapshot prefixes."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from toxgrade.functions.payload import decode_payloads, encode_payload
from toxgrade.operators import prepare
from toxgrade.operators.sequence import assign_sequence, explode_snapshots
from toxgrade.schemas import FLAGS

# any Unicode text except lone surrogates, which UTF-8 cannot carry
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)
FLAG = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROW = st.tuples(st.one_of(st.none(), TEXT), *[FLAG] * 6)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
PAYLOAD_DDL = ", ".join(["comment_text STRING"] + [f"{f} INT" for f in FLAGS])


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_json_payload_round_trip(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i INT, " + PAYLOAD_DDL)
    encoded = df.select("i", encode_payload().alias("value"))
    back = {r.i: (r.comment_text, *[r[f] for f in FLAGS]) for r in
            decode_payloads(encoded).where(F.col("reason").isNull()).collect()}
    assert back == dict(enumerate(rows))


@SETTINGS
@given(ids=st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_hash_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id STRING")
    one = {r.id: r.side for r in prepare.train_test_split(df.coalesce(1)).collect()}
    many = {r.id: r.side for r in prepare.train_test_split(df.repartition(parts)).collect()}
    assert one == many and set(one) == set(ids)


@SETTINGS
@given(n=st.integers(0, 60), step=st.integers(1, 9))
def test_snapshot_prefix_laws(spark, n, step):
    df = assign_sequence(spark.range(n).select((F.col("id") * 7 % 11).alias("k"), "id"), ["k", "id"])
    k = n // step
    snaps = {}
    for r in explode_snapshots(df, step, k).collect():
        snaps.setdefault(r.batch_number, set()).add(r.seq)
    assert sorted(snaps) == list(range(1, k + 1))
    for b, seqs in snaps.items():
        assert seqs == set(range(b * step))
