"""The filter audit, fingerprint classes and collocations against brute force, on small made-up documents."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from toxgrade.llm import collocations, filter_audit, fingerprint_dedup

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n INT, id INT, mask INT, print INT, tile INT, phrase INT, f INT, part INT"
WORD = r"[^\x20\x09-\x0D]+"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, set phrases, symbols, capitals, blank, null and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdéÉZ") for _ in range(rng.randint(1, 6))) for _ in range(50)]
    texts = [None, "", " \n\t", "one", "One two three", "x" * 5000, "A B C D E F", "cost: $5 & more"]
    base = [rng.choice(words) for _ in range(200)]
    for i in range(40):
        edited = list(base)
        edited[rng.randrange(200)] = rng.choice(words)
        texts.append(" ".join(edited) if i % 2 else " ".join(rng.choice(words) for _ in range(rng.randint(40, 160))))
    texts += ["New York City, new york\nnew york city! of of of of of"] * 60 + ["the new york " * 30] * 2
    texts.append(" ".join(rng.choice(words) for _ in range(20_000)))
    rng.shuffle(texts)
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "", None])) for i, t in enumerate(texts)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, *[1] * 8) for r in rows], SCHEMA).repartition(3)


def test_filter_audit(spark, rows):
    odd = [*rows, (None, "one", "en", "a"), (3, rows[3][1], "en", "b")]  # a null id and a repeated one
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 3)] + [(1, None, None), (None, 1, 1)]
    quality, toxic = {i: q == 1 for i, q, _ in labels if i is not None}, {i: t == 1 for i, _, t in labels if i is not None}
    first = {}
    for i, text, *_ in odd:
        first[text or ""] = min(first.get(text or "", 1 << 60), -1 if i is None else i)
    cells = Counter()
    for i, text, _, source in odd:
        text = text or ""
        words = re.findall(WORD, text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < (-1 if i is None else i)}
        cells[source or "", frozenset(f for f in failed if failed[f]), quality.get(i, False), toxic.get(i, False)] += 1
    want, shapley = {}, Counter()
    for order, step in itertools.product(map("".join, itertools.permutations("ABCDE")), range(1, 6)):
        last, before = order[step - 1], set(order[:step - 1])
        for (part, failed, good, bad), n in cells.items():
            row = want.setdefault((part, order, step), [0] * 6)
            gone = last in failed and not failed & before
            for at, counts in enumerate((not failed & (before | {last}), gone, last in failed and failed & before,
                                         failed == {last}, gone and good, gone and bad)):
                row[at] += n if counts else 0
            shapley[part, last] += n * gone
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(
        _frame(spark, odd), spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT")).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.mark.parametrize("tile", [None, 20])
def test_fingerprint_classes(spark, rows, tile, monkeypatch):
    if tile:
        monkeypatch.setattr(fingerprint_dedup, "TILE", tile)
        monkeypatch.setattr(fingerprint_dedup, "STRIP", 3)
        monkeypatch.setattr(fingerprint_dedup, "STEP", 7)
    prints = {}
    for i, text, *_ in rows:
        words = re.findall(WORD, _lower(text))
        hashes = [xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    changed = True
    while changed:
        near = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        changed, least = near != least, near
    got = fingerprint_dedup.fingerprint_duplicates(_frame(spark, rows)).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", least[i]) for i in prints} and len(got) == len(rows)
    assert len(set(least.values())) < len(set(prints.values()))


def test_fingerprints_of_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e", "en", "a"), (7, "a b c d e", "en", "a"), (7, "quite another text", "en", "a"), (9, "quite another text", "en", "a")]
    got = fingerprint_dedup.fingerprint_duplicates(_frame(spark, rows)).collect()
    assert len(got) == 4 and {r.component_id for r in got} == {None}


@pytest.mark.parametrize("step", [None, 500])
def test_collocations(spark, rows, step, monkeypatch):
    if step:
        monkeypatch.setattr(collocations, "STEP", step)
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    # few phrases of the small table occur a hundred times
    monkeypatch.setattr(collocations, "LEAST", 20)
    want = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 20}
        inside = {q[i:i + n] for q, b in found.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if b >= found[q[i:i + n]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want |= {(lang, i, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:5], 1)}
    assert {tuple(r) for r in collocations.find_collocations(_frame(spark, rows), top=5).collect()} == want and len(want) > 5


def test_empty_tables(spark):
    empty = _frame(spark, [])
    labels = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    assert filter_audit.audit_filters(empty, labels).count() == 0
    assert fingerprint_dedup.fingerprint_duplicates(empty).count() == 0
    assert collocations.find_collocations(empty).count() == 0
