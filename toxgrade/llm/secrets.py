"""Finding credentials in text by fixed forms and by reading assignments."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from toxgrade.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Parts of a name that speak for a secret, with their weight.
SENSITIVE_NAMES = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3,
                   "credentials": 3, "apikey": 3, "token": 2, "auth": 2, "bearer": 2, "private": 2,
                   "access": 1, "key": 1, "signing": 1, "encryption": 1}
#: Values that stand in for a secret.
PLACEHOLDERS = re.compile(r"(?i)example|change_?me|placeholder|dummy|redacted|your[_-]|xxx|\*\*\*|<.*>|^\$?\{.*\}$")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
OPERATOR = re.compile(r":=|=>|[:=](?!=)")
VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9_$@%!#^&*+/.~=-]+))""")
JOINED = re.compile(r"[ \t]*\+(?!\+)")
NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-.")
#: Score from which a literal counts as a secret.
THRESHOLD = 5.0


def _name_before(text: str, end: int) -> str:
    """The name that an operator at ``end`` assigns to, in source, JSON, YAML or INI form."""
    while end and text[end - 1] in " \t":
        end -= 1
    while end and text[end - 1] in "\"']":
        end -= 1
    start = end
    while start and text[start - 1] in NAME_CHARS:
        start -= 1
    return text[start:end]


@dataclass(eq=False)
class Value:
    """What is known of an assigned value without its text, which joined constants can make huge."""

    length: int = 0
    counts: Counter = field(default_factory=Counter)
    placeholder: bool = False
    literal: tuple[int, int] | None = None
    parts: list[Value] = field(default_factory=list)

    def add_text(self, text: str) -> None:
        self.length += len(text)
        self.counts.update(text)
        self.placeholder |= bool(PLACEHOLDERS.search(text))

    def add(self, part: Value) -> None:
        self.length += part.length
        self.counts.update(part.counts)
        self.placeholder |= part.placeholder
        self.parts.append(part)
        if self.length >> 64:  # doubled over and over; only the proportions matter from here
            self.counts = Counter({c: n >> 32 for c, n in self.counts.items()})
            self.length = self.counts.total()


def assignments(text: str) -> Iterator[tuple[str, Value, tuple[int, int]]]:
    """(name, value, span) of each assigned literal; names of earlier constants are resolved.

    Quoted literals may be joined by ``+``.  The span is that of the assigned expression, without outer
    quotes; the literals of the constants in it are found through the value's parts.
    """
    constants: dict[str, Value] = {}
    done = 0
    for operator in OPERATOR.finditer(text):
        if operator.start() < done or not (name := _name_before(text, operator.start())):
            continue
        made, literal, start, at = Value(), False, None, operator.end()
        while value := VALUE.match(text, at):
            kind = value.lastindex
            if kind == 3 and value[kind] in constants:
                made.add(constants[value[kind]])
            else:
                made.add_text(value[kind])
                literal = True
            start, done = value.start(kind) if start is None else start, value.end(kind)
            at = value.end()
            if not (more := JOINED.match(text, at)):
                break
            at = more.end()
        if start is not None:
            made.literal = (start, done) if literal else None
            constants[name] = made
            yield name, made, (start, done)


def secrecy(name: str, value: Value) -> float:
    """How likely an assigned value is a secret: a sensitive name, then length, variety and mixture."""
    parts = {p.lower() for p in NAME_PART.findall(name)} | {name.lower().replace("_", "").replace("-", "")}
    by_name = sum(SENSITIVE_NAMES.get(p, 0) for p in parts)
    if by_name < 2 or value.length < 8 or value.placeholder or any(c.isspace() for c in value.counts):
        return 0.0
    bits = -sum(n / value.length * math.log2(n / value.length) for n in value.counts.values() if n / value.length)
    letters = "".join(value.counts)
    classes = sum(bool(re.search(c, letters)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(by_name, 4) + (classes - 1) + (bits - 3) + (value.length >= 16)


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of values that sensitive names get, and of the literals behind the constants in them."""
    found, seen = set(), set()
    for name, value, span in assignments(text):
        if secrecy(name, value) < THRESHOLD:
            continue
        found.add(span)
        left = list(value.parts)
        while left:  # each constant is followed once, however many secrets share it
            part = left.pop()
            if id(part) not in seen:
                seen.add(id(part))
                found |= {part.literal} - {None}
                left += part.parts
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    found += [(a, "literal", b) for a, b in assigned_secrets(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document; spans are structs of kind, start and end in characters.

    Kinds: ``assign`` (a telling name with a value of 12 or more characters), ``access`` (AKIA keys),
    ``hex`` (16 or more hexadecimal digits) and ``literal`` (a value that an assignment gives to a
    sensitive name, judged by ``secrecy``, and the literals of constants in it).  Null and empty texts have no spans, repeated rows are
    each scanned, an empty table gives no rows, and other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")]
                     for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, pa.list_(span))})

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind string, start long, end long>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    def listed(spans) -> str:
        return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["spans"].to_pylist()
            base = [[s for s in spans if s["kind"] != "literal"] for spans in found]
            counts = {f"n_{k}": pa.array([sum(s["kind"] == k for s in spans) for spans in base], pa.int64())
                      for k in KINDS[:3]}
            digests = pa.array([sha256(listed(spans).encode()).hexdigest() for spans in base], pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "base_sha256": digests,
                                   "spans": pa.array(map(listed, found), pa.string())})

    return scan_secrets(read_table(spark, sf_dir, "documents")).mapInArrow(
        count, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
