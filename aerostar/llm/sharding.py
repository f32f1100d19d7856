"""Sharding by extendible hashing: only shards that exceed the byte limit are split on another hash bit.

The directory is built from a histogram of bytes by hash prefix, so deciding the splits
takes one pass over small rows.  Adding documents later splits only the shards that they
overfill; all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.session import cut_lineage

SHARD_BYTES = 16 * 1024 * 1024
#: Hash bits that one histogram resolves.
STEP = 16
STEPS = 3


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of a document's 48-bit hash."""
    return F.shiftrightunsigned("hash", STEP * STEPS - bits)


def directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(cell_bits, cell, depth) from (hash, bytes): hashes in the cell belong to the shard of their first ``depth`` bits.

    Each histogram covers the cells that the one before could not make fit.  A shard of one
    document, or of equal hashes, is final even if it exceeds the limit.
    """
    found, rest = None, sizes
    for step in range(1, STEPS + 1):
        bits = step * STEP
        cells = cut_lineage(rest.groupBy(_prefix(bits).alias("cell")).agg(F.sum("bytes").alias("bytes")))
        depths = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(bits - STEP), F.lit(bits))).alias("depth"))
        shard = F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
        fits = (depths.groupBy("depth", shard.alias("shard")).agg(F.sum("bytes").alias("total"))
                .where((F.col("total") <= limit) | F.lit(step == STEPS) & (F.col("depth") == bits)))
        closed = cut_lineage(depths.withColumn("shard", shard).join(fits, ["depth", "shard"])
                             .groupBy("cell").agg(F.min("depth").alias("depth"))
                             .select(F.lit(bits).alias("cell_bits"), "cell", "depth"))
        found = closed if found is None else found.unionAll(closed)
        full = cells.join(closed, "cell", "left_anti").select("cell")
        if full.isEmpty():
            break
        rest = cut_lineage(rest.withColumn("cell", _prefix(bits)).join(full, "cell", "left_semi").drop("cell"))
    return found


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - STEP * STEPS)


def _shard(hashed: Column, depth: Column) -> Column:
    """The name of the shard that shares the hash's first ``depth`` bits."""
    prefix = F.call_function("shiftrightunsigned", hashed, F.lit(STEP * STEPS) - depth)
    return F.when(depth == 0, "all").otherwise(F.lpad(F.conv(prefix.cast("string"), 10, 2), depth, F.lit("0")))


def _sizes(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
                                   _hash().alias("hash")))


def _placed(docs: DataFrame, limit: int) -> DataFrame:
    """(doc_id, bytes, hash, shard, depth) for every row."""
    sizes = _sizes(docs)
    cells = cut_lineage(directory(sizes, limit))
    placed = None
    for (bits,) in cells.select("cell_bits").distinct().orderBy("cell_bits").collect():
        part = sizes.withColumn("cell", _prefix(bits)).join(cells.where(F.col("cell_bits") == bits), "cell")
        placed = part if placed is None else placed.unionAll(part)
    if placed is None:
        placed = sizes.withColumn("depth", F.lit(0))
    return placed.select("doc_id", "bytes", "hash", _shard(F.col("hash"), F.col("depth")).alias("shard"),
                         F.col("depth").cast("int").alias("depth"))


def assign(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, bytes, shard, depth, shard_bytes) for every row of (doc_id, text).

    ``shard`` is written as the hash bits that its documents share ("all" without any).  Null
    texts have 0 bytes.  Equal rows stay together.
    """
    placed = _placed(docs, limit)
    return placed.join(placed.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "bytes", "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet files in one subfolder for each shard.

    The directory is sent to all tasks, so texts are shuffled once.
    """
    cells = cut_lineage(directory(_sizes(docs), limit))
    docs, columns, depths = docs.drop("shard"), [c for c in docs.columns if c != "shard"], []
    for (bits,) in cells.select("cell_bits").distinct().orderBy("cell_bits").collect():
        part = cells.where(F.col("cell_bits") == bits).select(
            F.col("cell").alias(f"__cell{bits}"), F.col("depth").alias(f"__depth{bits}"))
        prefix = F.shiftrightunsigned(_hash(), STEP * STEPS - bits)
        docs = docs.join(F.broadcast(part), prefix == F.col(f"__cell{bits}"), "left")
        depths.append(F.col(f"__depth{bits}"))
    docs = docs.select(*columns, _shard(_hash(), F.coalesce(*depths, F.lit(0))).alias("shard"))
    docs.repartition("shard").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """(doc_id, bytes, shard, depth, shard_bytes) for every document in the written files; ``schema`` is the documents'."""
    fields = [schema["doc_id"], schema["text"], T.StructField("shard", T.StringType())]
    rows = spark.read.schema(T.StructType(fields)).parquet(folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), "shard",
        F.when(F.col("shard") == "all", 0).otherwise(F.length("shard")).alias("depth"))
    sizes = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return rows.join(F.broadcast(sizes), "shard").select("doc_id", "bytes", "shard", "depth", "shard_bytes")
