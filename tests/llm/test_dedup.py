"""Deduplication operators against brute force, on small made-up documents with odd rows."""

import random
from hashlib import sha256

import numpy as np
import pytest

from toxgrade.llm import line_dedup, near_dedup, repeats, substring_dedup, suffix_dedup

SCHEMA = "doc_id LONG, text STRING, block STRING, kept INT, size INT, source STRING"
WHITE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages, copies, ties, periodic, blank, null and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    texts = [None, "", " \n ", "x", "ab" * 300, "ab" * 200, "=" * 3000, "x" + "=" * 5000 + "abc" * 900, "- " * 900, "abc" * 700 + "- " * 30, passage, passage, "Same line here\n" * 3, " same LINE here\nother"]
    for i in range(60):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80)))]
        parts.insert(rng.randint(0, 1), passage[rng.randint(0, 60):]) if i % 3 else None
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts.append(" ".join(rng.choice(words) for _ in range(30_000)))
    return list(enumerate(texts))


@pytest.fixture(params=[None, 2000])
def small_blocks(request, monkeypatch):
    if request.param:
        whole = repeats.in_blocks
        for module in (repeats, line_dedup):
            monkeypatch.setattr(module, "in_blocks", lambda docs, total: whole(docs, total, request.param))
        monkeypatch.setattr(repeats, "GROUP_BYTES", 3000)
        monkeypatch.setattr(repeats, "STEP", 1500)
        monkeypatch.setattr(line_dedup, "RANGE_BYTES", 3000)


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "b", 1, 2, None) for i, t in rows], SCHEMA).repartition(3)


def _covered(items, size, first):
    cover = bytearray(len(items))
    for p in range(len(items) - size + 1):
        if first(tuple(items[p:p + size]), p):
            cover[p:p + size] = b"\1" * size
    return cover


def test_repeated_bytes(spark, rows, small_blocks):
    seen, want = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        cover = _covered(data, 50, lambda k, p: seen.setdefault(k, i) < i)
        kept = bytes(b for b, c in zip(data, cover) if not c)
        runs = sum(c and not (p and cover[p - 1]) for p, c in enumerate(cover))
        want[i] = (len(data), len(data) - len(kept), runs, kept)
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_dedup.remove_repeated_bytes(_frame(spark, rows)).collect()}
    assert got == want


def test_repeated_passages(spark, rows, small_blocks):
    seen, want = {}, {}
    for i, text in rows:
        words = (text or "").encode().split()
        cover = _covered(words, 20, lambda k, p: seen.setdefault(k, (i, p)) < (i, p))
        want[i] = (len(words), sum(cover), b" ".join(w for w, c in zip(words, cover) if not c))
    got = {r[0]: (r[1], r[2], bytes(r[3])) for r in substring_dedup.remove_repeated_passages(_frame(spark, rows)).collect()}
    assert got == want


def test_repeated_lines(spark, rows, small_blocks):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))

    owners = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        want[i] = [len(key(x)) < 10 or owners[key(x)] == i for x in lines]
    frame = _frame(spark, rows)
    for r in line_dedup.keep_first_lines(frame).collect():
        assert line_dedup.kept_lines(r.keep, r.n_lines).tolist() == want[r.doc_id]
        assert r.n_dropped == want[r.doc_id].count(False)
    kept = line_dedup.drop_lines(frame, line_dedup.keep_first_lines(frame))
    assert kept.columns == frame.columns
    for r in kept.collect():
        lines = (dict(rows)[r.doc_id] or "").split("\n")
        assert r.text == "\n".join(x for x, k in zip(lines, want[r.doc_id]) if k) and r.block == "b"
    for r in line_dedup.keep_first_lines(frame, output="digest").collect():
        kept = "\n".join(x for x, k in zip((dict(rows)[r.doc_id] or "").split("\n"), want[r.doc_id]) if k)
        assert r.kept_sha256 == sha256(kept.encode()).hexdigest()


def test_periodic_text_is_one_stretch():
    """Made-up padding of 5 MB takes a few runs, whatever its period."""
    for unit in (b"=", b"ab", b"0123456789"):
        text = np.frombuffer(unit * ((5 << 20) // len(unit)), np.uint8)
        runs = repeats.runs_of(text, np.array([0, len(text)]), np.array([1]), 50, 20)
        assert len(runs.key) < 30
        assert (runs.count * (runs.copies + 1)).sum() == len(text) - 49


def test_near_copies(spark):
    rng = random.Random(3)
    rows, classes = [], {}
    for group in range(12):  # made-up groups of a text with one or two words changed in each copy
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(90, 200))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            classes.setdefault(group, []).append(len(rows))
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "two words"), (1004, "Two  words"), (1004, "two words"), (None, "alone here")]
    got = [(r.doc_id, r.class_id) for r in near_dedup.near_duplicates(_frame(spark, rows)).collect()]
    want = [(i, ids[0]) for ids in classes.values() for i in ids]
    want += [(1000, 1000), (1001, 1001), (1002, 1002), (1003, 1003), (1004, 1003), (1004, 1003), (None, None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, 60), (60, 70), (50, 70)]
    found = {r.id: r.class_id for r in near_dedup.components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 60: 50, 70: 50}


def test_empty_tables_and_null_ids(spark):
    for run in (suffix_dedup.remove_repeated_bytes, substring_dedup.remove_repeated_passages,
                line_dedup.keep_first_lines, near_dedup.near_duplicates):
        assert run(_frame(spark, [])).count() == 0
    text = "A line that is long enough to compare with the others in this test, word by word, and then some more of it"
    rows = [(None, text), (1, text), (1, text)]
    got = sorted((r.doc_id or 0, r.n_removed > 0) for r in suffix_dedup.remove_repeated_bytes(_frame(spark, rows)).collect())
    assert got == [(0, False), (1, True), (1, True)]


def test_edited_copies_meet_through_their_origin(spark):
    """Made-up copies that each differ from the origin in two places, and from each other in four."""
    rng = random.Random(3)
    origin = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = []
    for i in range(80):
        copy = list(origin)
        for place in rng.sample(range(10, 140), 2):
            copy[place] = f"edit{i}"
        texts.append(copy)
    texts.append(origin)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_dedup.near_duplicates(_frame(spark, rows)).collect()
    assert {r.class_id for r in got} == {0}


@pytest.mark.parametrize("part", [512, 20])
def test_outlying_copies_meet_in_large_buckets(spark, monkeypatch, part):
    """Made-up copies: the last text resembles only the one before it, and they meet only where 60 others are."""
    rng = random.Random(8458)
    origin = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [origin, *([*origin[:100 + 2 * i], f"edit{i}", *origin[101 + 2 * i:]] for i in range(80)),
             origin[:20] + origin[72:], origin[68:]]
    monkeypatch.setattr(near_dedup, "PART", part)
    got = near_dedup.near_duplicates(_frame(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert len(got) == 83 and {r.class_id for r in got} == {0}


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "a line that repeats\nb", 5, "x", None), (2, "a line that repeats\nc", 6, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, _keep INT, keep STRING, n_lines INT")
    out = line_dedup.drop_lines(docs, line_dedup.keep_first_lines(docs))
    assert sorted(tuple(r) for r in out.collect()) == [rows[0], (2, "c", 6, None, 7)] and out.schema == docs.schema
