"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers (``SCALE`` steps to a unit), so sums over any number of rows are
exact and rows are equal or not.  The rows are centred and laid out in blocks: the transposed
blocks times the blocks give the scatter matrix, whose eigenvectors the driver computes, and the
blocks times the whitening matrix give every row's coordinates.  Repeated vectors count once in
the statistics but each row gets its coordinates.

Spark deals the blocks of a product over a grid, and a matrix of one block column would keep only
the square root of the tasks busy.  The projected blocks therefore stand in a square grid, and the
whitening matrix is repeated along the diagonal.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.session import checkpoint_dir, cut_lineage, remove_at_end

SCALE = 256
BLOCK_ROWS = 4096
#: Blocks that one task multiplies and adds up at a time.
BLOCKS_A_TASK = 16
#: Directions with less than this share of the variance are numerical noise and are left out.
LEAST_SHARE = 1e-12

_MATRIX = MatrixUDT.sqlType()
_ARROW_MATRIX = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()),
                           ("colPtrs", pa.list_(pa.int32())), ("rowIndices", pa.list_(pa.int32())),
                           ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])


@dataclass
class Whitened:
    """``rows`` has the input's columns, ``deviation`` and ``whitened``; the other fields describe the fit."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def fixed_point(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows as (row, x): the whole row, and its vector in whole steps of 1 / ``SCALE``.

    Null and empty vectors, those with a null, infinite or NaN entry, and those shorter than
    the longest vector are dropped.
    """
    whole = F.forall(column, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = embeddings.where(F.col(column).isNotNull() & (F.size(column) > 0) & whole)
    length = rows.agg(F.max(F.size(column))).first()[0]
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    kept = [c for c in embeddings.columns if c.lower() not in ("deviation", "whitened")]
    return rows.where(F.size(column) == F.lit(length)).select(F.struct(*kept).alias("row"), x.alias("x"))


def _matrix(values: np.ndarray) -> dict:
    return {"type": 1, "numRows": values.shape[0], "numCols": values.shape[1], "colPtrs": None, "rowIndices": None,
            "values": values.ravel("F"), "isTransposed": False}


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distances of n * x from the sums; None beyond 64 bits."""
    far = int(np.abs(x).max(initial=0)) * n + int(np.abs(sums).max())
    if far * far * len(sums) < 1 << 63:
        return ((x * n - sums) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def _centred_blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Rows (row, x, first) as blocks (first, rows, deviations, matrix) of up to ``BLOCK_ROWS`` rows."""
    fields = rows.select("row").schema["row"].dataType
    schema = T.StructType([T.StructField("first", T.BooleanType()), T.StructField("rows", T.ArrayType(fields)),
                           T.StructField("deviations", T.ArrayType(T.LongType())), T.StructField("matrix", _MATRIX)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table, first: bool) -> pa.RecordBatch:
            row = table["row"].combine_chunks()
            x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(row), -1)
            rows = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
            return pa.RecordBatch.from_arrays(
                [pa.array([first]), rows, pa.array([_deviation(x, n, sums)], pa.list_(pa.int64())),
                 pa.array([_matrix(x - sums / n)], _ARROW_MATRIX)], schema.names)

        waiting = {True: [], False: []}
        for batch in batches:
            for first, parts in waiting.items():
                parts.append(batch.filter(pc.equal(batch["first"], first)))
                if sum(map(len, parts)) >= BLOCK_ROWS:
                    table = pa.Table.from_batches(parts)
                    full = len(table) // BLOCK_ROWS * BLOCK_ROWS
                    for start in range(0, full, BLOCK_ROWS):
                        yield block(table.slice(start, BLOCK_ROWS), first)
                    parts[:] = table.slice(full).to_batches()
        for first, parts in waiting.items():
            if sum(map(len, parts)):
                yield block(pa.Table.from_batches(parts), first)

    return rows.mapInArrow(run, schema)


def _stored(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` written to the shared folder, read with ``matrix`` as a matrix and as its plain stored form."""
    path = f"{checkpoint_dir(df.sparkSession)}/aerostar-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    remove_at_end(df.sparkSession, path)

    def read(kind: T.DataType) -> DataFrame:
        fields = [T.StructField(f.name, kind if f.name == "matrix" else f.dataType) for f in df.schema.fields]
        return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)

    return read(MatrixUDT()), read(_MATRIX)


def _block_matrix(blocks: DataFrame, row: F.Column, column: F.Column, height: int, width: int, columns: int) -> BlockMatrix:
    """The blocks' matrices as one, each at its block ``row`` and ``column``."""
    placed = blocks.select(F.struct(row.cast("long").alias("_1"), column.cast("long").alias("_2")), "matrix")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", placed, BLOCK_ROWS, columns, height * BLOCK_ROWS,
                                     width * columns), BLOCK_ROWS, columns)


def _scatter(blocks: DataFrame, height: int, columns: int) -> np.ndarray:
    """The blocks' matrix, transposed, times itself; tasks add up ``BLOCKS_A_TASK`` blocks each."""
    tall = _block_matrix(blocks, F.col("k"), F.lit(0), height, 1, columns)
    product = tall.transpose()._java_matrix_wrapper.call(
        "multiply", tall._java_matrix_wrapper._java_model, max(1, height // BLOCKS_A_TASK))
    return BlockMatrix(product, columns, columns).toLocalMatrix().toArray()


def _projected(blocks: DataFrame, height: int, matrix: np.ndarray) -> DataFrame:
    """(k, matrix): every block times ``matrix``."""
    side = math.isqrt(height - 1) + 1
    columns, out = matrix.shape
    values = matrix.ravel("F").tolist()
    diagonal = blocks.sparkSession.sparkContext.range(side).map(
        lambda j: ((j, j), DenseMatrix(columns, out, values)))
    grid = _block_matrix(blocks, F.floor(F.col("k") / side), F.col("k") % side, side, side, columns)
    found = grid.multiply(BlockMatrix(diagonal, columns, out, side * columns, side * out))
    found = callMLlibFunc("getMatrixBlocks", found._java_matrix_wrapper._java_model)
    return found.toDF("at", "matrix").select((F.col("at._1") * side + F.col("at._2")).alias("k"), "matrix")


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = 4) -> Whitened:
    """Every usable row's coordinates along the directions of largest variance, each scaled to variance 1.

    ``deviation`` is the exact squared distance of n times the row's vector from the sum of the n
    distinct vectors, in squared steps; null beyond 64 bits.  ``whitened`` has up to ``components``
    entries: fewer where the vectors vary in fewer directions.  Rows that ``fixed_point`` drops
    are absent, and an empty table gives an empty result.
    """
    rows = cut_lineage(fixed_point(embeddings, column).withColumn("at", F.monotonically_increasing_id()))
    firsts = rows.groupBy("x").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    rows = cut_lineage(rows.join(firsts, "at", "left").select("row", "x", F.coalesce("first", F.lit(False)).alias("first")))
    distinct = rows.where("first")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not sums:
        return Whitened(rows.selectExpr("row.*", "0L AS deviation", "array(0D) AS whitened"), 0, [], 0.0)
    n, sums = sums[0][2], np.array([s[1] for s in sums], np.int64)

    blocks = _centred_blocks(rows, n, sums).withColumn("id", F.monotonically_increasing_id())
    blocks, _ = _stored(blocks)
    # An id is a task's number and, in its lowest 33 bits, the block's number in the task.
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    tasks, places = blocks.agg(F.max(task) + 1, F.max(place) + 1).first()
    blocks, height = blocks.withColumn("k", task * places + place), tasks * places

    covariance = _scatter(blocks.where("first"), height, len(sums)) / n
    values, vectors = np.linalg.eigh(covariance)
    total = values.sum()
    best = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * total > 0]
    if not best:
        return Whitened(rows.where("false").selectExpr("row.*", "0L AS deviation", "array(0D) AS whitened"), n, [], 0.0)
    projected, coordinates = _stored(_projected(blocks, height, vectors[:, best] / np.sqrt(values[best])))
    marked = projected.join(blocks.select("k", "first"), "k")
    found = _scatter(marked.where("first"), height, len(best)) / n
    error = float(np.abs(found - np.eye(len(best))).max())

    joined = blocks.select("k", "rows", "deviations").join(coordinates, "k")
    cells = F.transform(F.sequence(F.lit(0), F.lit(len(best) - 1)),
                        lambda c: F.col("matrix.values")[c * F.col("matrix.numRows") + F.col("i")])
    out = joined.select("*", F.posexplode("rows").alias("i", "row")).select(
        "row.*", F.col("deviations")[F.col("i")].alias("deviation"), cells.alias("whitened"))
    return Whitened(out, n, [float(values[i] / total) for i in best], error)
