"""Documents dealt into blocks of bounded size, and small binary columns between Spark stages.

Operators that compare every text with every other work on blocks: whole documents, dealt by a
hash of their id and text, so that neither a source nor a group of copies gathers in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one block, and so about what one Python call holds.
BLOCK_BYTES = 6 << 20
#: Where a null id sorts: before every other.
NULL_ID = -(1 << 63)


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, total: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(block, doc_id, text) of every document; repeated rows share a block."""
    n = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))
    return docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))


def read_block(table: pa.Table) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """Ids as given, ids for ordering, and texts of a block, always in the same order."""
    rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()),
                  key=lambda r: (NULL_ID if r[0] is None else r[0], r[1] or b""))
    ids = [r[0] for r in rows]
    order = np.array([NULL_ID if i is None else i for i in ids], np.int64)
    return ids, order, [r[1] or b"" for r in rows]


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([list(c) for c in zip(*rows)] or [[]] * len(schema), schema=schema)


def other_columns():
    """All columns but the text as the struct ``other``, to go with the text through a Python stage."""
    return F.struct("*").dropFields("text").alias("other")


def as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of ``text`` and ``other``."""
    return found.select(*(F.col("text").cast("string").alias(c) if c.lower() == "text" else F.col("other").getField(c).alias(c)
                          for c in docs.columns))


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpack(cells: list[bytes], dtype) -> np.ndarray:
    """The arrays of several cells, one after another."""
    reader = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(reader.decompress(c) for c in cells), dtype)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the given spans, span by span."""
    ends = np.cumsum(lengths)
    out = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    full = lengths > 0
    starts, lengths, ends = starts[full], lengths[full], ends[full]
    if len(starts):
        out[0] = starts[0]
        out[ends[:-1]] = starts[1:] - starts[:-1] - lengths[:-1] + 1
    return np.cumsum(out)
