"""The pipeline on odd documents: every stage works on what the one before it kept."""

import pytest

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    # made-up documents: copies, a benchmark passage, null and empty texts, a null source and id
    prose = {k: " ".join(f"word{chr(97 + (i * k) % 23)}{chr(97 + i % 19)}" for i in range(120)) for k in range(1, 9)}
    leaked = " ".join(f"question{chr(97 + i)}" for i in range(20))
    rows = [(k, t, "en", "s1" if k % 2 else None, len(t)) for k, t in prose.items()]
    rows += [(20, prose[3], "en", "s1", 1), (21, prose[4] + " more", "en", "s2", 1), (22, f"{prose[5][::-1]} {leaked}", "en", "s2", 1),
             (23, None, "en", "s1", None), (24, "", None, None, 0), (25, "12 34", "en", "s1", 5), (None, "an own text without any id", "en", "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id LONG, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, done = [], docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, done, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        done = spark.read.parquet(f"{tmp_path}/{number}")
        assert done.columns == docs.columns
        kept.append({r.doc_id for r in done.select("doc_id").collect()})
    clean = {None, *prose}
    assert kept[0] == clean | {20, 21, 22}
    assert kept[1] == clean | {21, 22}
    assert kept[2] == clean | {22}
    assert kept[3] == clean
    assert kept[4] and kept[4] <= clean


@pytest.mark.parametrize("number", range(5))
def test_stages_accept_an_empty_table(spark, tmp_path, number):
    spark.createDataFrame([], "item_id LONG, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    assert corpus_pipeline.STAGES[number][1](spark, docs, str(tmp_path)).count() == 0
