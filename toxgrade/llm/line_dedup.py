"""Removal of lines that an earlier document already has."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from toxgrade.llm.blocks import in_blocks, pack, read_block, table_of, text_bytes, unpack
from toxgrade.sources.tables import read_table

#: Bytes of text whose line hashes form one range.
RANGE_BYTES = 32 << 20
WHITE = b" \t\n\x0b\x0c\r"


def _keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A hash of each line that is long enough to compare."""
    keys = (line.strip(WHITE).lower() for line in text.split(b"\n"))
    return [xxh3_128_digest(k) if len(k) >= min_chars and (
        len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars) else None for k in keys]


def _signed(number: int) -> int:
    return number - (number >> 63 << 64)


def keep_first_lines(docs: DataFrame, min_chars: int = 10, output: str = "bitmap") -> DataFrame:
    """Mark the lines to keep: a line stays only in the smallest doc_id that has it.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case; those
    under ``min_chars`` characters always stay.  Each block of documents hashes its lines and sends
    every hash once, with the smallest id that has it.  Hashes are uniform, so equal ranges of them
    make equal partitions; sorted by hash and document, the first occurrence passes first and
    every later document of the run loses the line.

    Returns doc_id, n_lines, n_dropped and, by ``output``, the zstandard-compressed bits of the
    lines to keep (``keep``) with Spark's xxhash64 of the text (``was``), or the SHA-256 of the
    remaining text (``kept_sha256``).  A null
    text is one empty line, a null id sorts first, rows with one id take nothing from each other,
    an empty table gives no rows, and other columns are ignored.
    """
    total = text_bytes(docs)
    blocks = in_blocks(docs, total)
    ranges = max(1, math.ceil(total / RANGE_BYTES))

    def first_in_block(table: pa.Table) -> tuple[list, list, list, dict[bytes, int]]:
        ids, order, texts = read_block(table)
        keys, first = [_keys(t, min_chars) for t in texts], {}
        for i, found in zip(order.tolist(), keys):
            for k in found:
                if k is not None:
                    first.setdefault(k, i)
        return ids, texts, keys, first

    def hashes(table: pa.Table) -> pa.Table:
        first = first_in_block(table)[3]
        part = [int.from_bytes(k[:8], "big") * ranges >> 64 for k in first]
        return pa.table({"part": pa.array(part, pa.int64()), "hash": pa.array(list(first), pa.binary()),
                         "doc": pa.array(first.values(), pa.int64()),
                         "block": pa.array([table["block"][0].as_py()] * len(first), pa.int64())})

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, owner = None, None
        for batch in batches:
            out = []
            for k, doc, block in zip(*(batch[c].to_pylist() for c in ("hash", "doc", "block"))):
                if k != run:
                    run, owner = k, doc
                elif doc != owner:
                    out.append((block, k))
            yield pa.record_batch([pa.array([r[0] for r in out], pa.int64()),
                                   pa.array([r[1] for r in out], pa.binary())], names=["block", "hash"])

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts, keys, first = first_in_block(table)
        gone = set(found["hash"].to_pylist())
        order = read_block(table)[1].tolist()
        rows = []
        for i, at, text, own in zip(ids, order, texts, keys):
            keep = [k is None or (k not in gone and first[k] == at) for k in own]
            row = (i, len(keep), len(keep) - sum(keep))
            if output == "bitmap":
                rows.append((*row, pack(np.packbits(keep)), _signed(xxh64_intdigest(text, 42))))
            else:
                left = text if all(keep) else b"\n".join(x for x, k in zip(text.split(b"\n"), keep) if k)
                rows.append((*row, sha256(left).hexdigest()))
        names = ("doc_id", "n_lines", "n_dropped")
        return table_of(rows, pa.schema(
            [*((n, pa.int64()) for n in names), (column, pa.binary() if output == "bitmap" else pa.string()),
             *[("was", pa.int64())] * (output == "bitmap")]))

    column = {"bitmap": "keep", "digest": "kept_sha256"}[output]
    sent = blocks.groupBy("block").applyInArrow(hashes, "part long, hash binary, doc long, block long")
    dropped = (sent.repartition("part").sortWithinPartitions("hash", "doc")
               .mapInArrow(later, "block long, hash binary"))
    return blocks.groupBy("block").cogroup(dropped.groupBy("block")).applyInArrow(
        finish, f"doc_id long, n_lines long, n_dropped long, {column} {'binary' if output == 'bitmap' else 'string'}"
                + ", was long" * (output == "bitmap"))


def kept_lines(bitmap: bytes, n_lines: int) -> np.ndarray:
    """A flag for each line, from a ``keep`` bitmap."""
    return np.unpackbits(unpack([bitmap], np.uint8), count=n_lines).astype(bool)


def drop_lines(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``marks``, from ``keep_first_lines``, keeps; a null text gets empty."""
    marks = marks.dropDuplicates(["doc_id", "was"])
    # the row travels as one column, so no name of its own can clash
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    same = rows["row"]["doc_id"].eqNullSafe(marks["doc_id"]) & (F.xxhash64(F.coalesce(rows["row"]["text"], F.lit(""))) == marks["was"])
    marked = rows.join(marks, same).select("row", "n_lines", "keep")
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["row"].flatten()
            texts = [(t or "").split("\n") for t in columns[at].to_pylist()]
            kept = map(kept_lines, batch["keep"].to_pylist(), batch["n_lines"].to_pylist())
            columns[at] = pa.array(["\n".join(x for x, k in zip(t, keep.tolist()) if k) for t, keep in zip(texts, kept)], pa.string())
            yield pa.record_batch(columns, names=names)

    return marked.mapInArrow(cut, docs.schema)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document after lines known from earlier ones go."""
    return keep_first_lines(read_table(spark, sf_dir, "documents"), output="digest")
