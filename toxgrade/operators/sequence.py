"""Gap-free row numbering and cumulative snapshot arithmetic.

Numbering avoids a global window (which would pull every row into one
task): rows are range-partitioned on the order key and sorted within each
partition, each partition's size is counted, and a prefix sum over those
sizes -- one small row per partition -- gives every partition its start.

Cumulative snapshots never copy input rows once per snapshot: counts are
taken per block of ``step`` positions, and running sums over the blocks
give each snapshot's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxgrade.session import cut_lineage

_PART = "_seq_part"
_ROW = "_seq_row"


def assign_sequence(df: DataFrame, order_by: list[str | Column], seq_col: str = "seq",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``seq``: the zero-based, gap-free position of each row in ``order_by`` order.

    Rows that tie on the whole order key must be interchangeable (identical
    copies), otherwise their relative numbering is arbitrary.  The numbered
    rows are checkpointed so that a recomputation can never renumber them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # one row per Spark partition: a bounded table, safe to broadcast
    numbered = ranged.join(F.broadcast(starts), _PART)
    local_row = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return numbered.withColumn(seq_col, (F.col("_start") + local_row).cast("long")).drop(
        _PART, _ROW, "_start")


def snapshot_count(rows: int, step: int) -> int:
    """K = floor(N / B): the number of complete cumulative snapshots."""
    if step <= 0:
        raise ValueError("snapshot step must be a positive integer")
    return rows // step


def explode_snapshots(df: DataFrame, step: int, snapshots: int, seq_col: str = "seq",
                      out_col: str = "batch_number") -> DataFrame:
    """One copy of each row per snapshot that holds it: k = seq div B + 1 .. K.

    Rows at or beyond K*B (the remainder) are in no snapshot.  The output is
    inherently B*K*(K+1)/2 rows; use the block helpers below for figures.
    """
    seq = F.col(seq_col)
    first = (F.floor(seq / F.lit(step)) + 1).cast("int")
    return (df.where(seq < F.lit(snapshots * step))
            .withColumn(out_col, F.explode(F.sequence(first, F.lit(snapshots).cast("int")))))


def block_of(seq_col: str, step: int) -> Column:
    """Zero-based block number of a position: rows of block j first appear in snapshot j+1."""
    return F.floor(F.col(seq_col) / F.lit(step)).cast("int")


def cumulative_by_snapshot(block_values: DataFrame, keys: list[str], values: list[str],
                           snapshots: int, block_col: str = "block",
                           out_col: str = "batch_number") -> DataFrame:
    """Running sums of per-block values for every snapshot k = 1..K.

    ``block_values`` holds ``(block, *keys, *values)`` with blocks below K.
    The result has one row per (k, key) where the key occurs in some block
    below k, with each value summed over those blocks.
    """
    if snapshots <= 0:
        schema = ", ".join([f"{out_col} INT"]
                           + [f"`{k}` {dict(block_values.dtypes)[k]}" for k in keys]
                           + [f"`{v}` {dict(block_values.dtypes)[v]}" for v in values])
        return block_values.sparkSession.createDataFrame([], schema)
    base = block_values.where(F.col(block_col) < snapshots)
    data_rows = base.select(*keys, *values, (F.col(block_col) * 2).alias("_o"),
                            F.lit(None).cast("int").alias(out_col))
    firsts = base.groupBy(*keys).agg(F.min(block_col).alias("_first"))
    grid = firsts.select(*keys, F.explode(F.sequence(F.col("_first") + 1, F.lit(snapshots)))
                         .alias(out_col))
    grid_rows = grid.select(*keys, *[F.lit(0).cast(dict(block_values.dtypes)[v]).alias(v)
                                     for v in values],
                            (F.col(out_col) * 2 - 1).alias("_o"), out_col)
    running = Window.partitionBy(*keys).orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    both = data_rows.unionByName(grid_rows)
    summed = both.select(*keys, out_col, *[F.sum(v).over(running).alias(v) for v in values])
    return summed.where(F.col(out_col).isNotNull()).select(out_col, *keys, *values)
