"""Dense, stable numbering without a single-task global window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable.  These helpers
number rows in two levels instead: rows are grouped into blocks of a bounded
number of consecutive keys, block totals (a table that is 2**block_bits times
smaller than the data) get their running offsets, and each block numbers its
own rows.  Every group a window sees is bounded by construction.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Wide rows that a task can sort in a small executor's memory.
ROWS_PER_TASK = 100_000
#: Up to this number of tasks, Spark deals rows straight into files; for more, it sorts them first.
DEALT_UNSORTED = 200

_BLOCK = "__blk"
_BLOCK_BEFORE = "__blk_before"


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Into how many tasks to deal rows that are to be sorted, so that none has to sort on disk.

    Left to itself, Spark sizes tasks by their compressed data, which takes many times the room when sorted.
    """
    n = df.count()
    busy = min(df.sparkSession.sparkContext.defaultParallelism, ceil(20 * n / rows_per_task))
    return max(1, busy, min(ceil(n / rows_per_task), DEALT_UNSORTED), ceil(n / rows_per_task / 4))


def block_offsets(counts: DataFrame, key: str, weight: str, out: str,
                  block_bits: int = 12) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows with a smaller ``key``.

    ``key`` must be a non-negative long that is unique per row of ``counts``;
    each block then holds at most 2**block_bits rows.
    """
    blk = F.shiftright(F.col(key), block_bits)
    with_blk = counts.withColumn(_BLOCK, blk)
    totals = with_blk.groupBy(_BLOCK).agg(F.sum(weight).alias("__blk_total"))
    # The block table is small (data size / 2**block_bits rows): one ordered pass.
    running = totals.withColumn(
        _BLOCK_BEFORE,
        F.coalesce(
            F.sum("__blk_total").over(
                Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__blk_total")
    within = Window.partitionBy(_BLOCK).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_blk.join(running, _BLOCK, "left")
        .withColumn(out, (F.col(_BLOCK_BEFORE) + F.coalesce(F.sum(weight).over(within), F.lit(0))).cast("long"))
        .drop(_BLOCK, _BLOCK_BEFORE)
    )


def rank_unique(df: DataFrame, key: str, out: str, start: int | Column = 0,
                block_bits: int = 16) -> DataFrame:
    """Add ``out``: the 0-based rank of a unique long ``key``, plus ``start``.

    Keys may have gaps and be negative: an arithmetic shift keeps blocks in
    key order either way.
    """
    ranked = block_offsets(df.withColumn("__one", F.lit(1)), key, "__one", "__r", block_bits)
    start_c = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(out, (F.col("__r") + start_c).cast("long")).drop("__one", "__r")


def rank_positions(df: DataFrame, key: str, out: str) -> DataFrame:
    """``rank_unique`` for positions, which seldom have gaps.

    Without gaps and repeats a position's rank is its distance from the first, so the
    rows stay where they are.  A bitmap of the positions tells; only that column is read for it.
    """
    at = F.col(key)
    seen = df.groupBy(F.bitmap_bucket_number(at).alias(_BLOCK)).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(at))).alias("__distinct"),
        F.count(F.lit(1)).alias("__n"), F.min(at).alias("__lo"), F.max(at).alias("__hi"))
    lo, hi, n, distinct = seen.agg(F.min("__lo"), F.max("__hi"), F.sum("__n"), F.sum("__distinct")).first()
    if lo is None or not n == distinct == hi - lo + 1:
        return rank_unique(df, key, out)
    return df.withColumn(out, (at - F.lit(lo)).cast("long"))


def number_by_batch(df: DataFrame, batch: str, order: list[Column], out: str,
                    start: int | Column = 0, block_bits: int = 12) -> DataFrame:
    """Number rows from ``start`` + 1 ordered by (``batch``, ``order``...).

    ``batch`` is a non-negative long; rows sharing a batch are numbered by a
    window over that batch only, and batches are offset by the running count
    of earlier batches.  Suited to tables with a bounded number of rows per
    batch, such as the new dimension keys a 100-line batch introduces.
    """
    counts = df.groupBy(batch).agg(F.count(F.lit(1)).alias("__n"))
    offsets = block_offsets(counts, batch, "__n", "__before", block_bits).drop("__n")
    w = Window.partitionBy(batch).orderBy(*order)
    start_c = start if isinstance(start, Column) else F.lit(start)
    return (
        df.join(offsets, batch, "left")
        .withColumn(out, (start_c + F.col("__before") + F.row_number().over(w)).cast("long"))
        .drop("__before")
    )
