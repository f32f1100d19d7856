"""SimHash near-duplicates: exact comparison of fingerprint tiles by exclusive-or and bit counts.

Only distinct fingerprints are compared, so exact copies cost nothing.  Two
fingerprints that differ in at most ``radius`` bits agree in one of ``radius + 1``
equal blocks of bits; comparing within groups that share a block's leading bits
therefore misses no pair, and keeps the work near-linear.  Inside a group the
fingerprints are sorted by population count and cut into tiles; a pair of tiles whose
counts lie further apart than the radius cannot hold a match and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerostar.llm.components import components
from aerostar.llm.words import slices
from aerostar.session import cut_lineage

SHINGLE = 3
RADIUS = 3
SEED = 42
GROUP_ROWS = 4_096
TILE = 512


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the hashes of the text's word shingles; 0 without any word."""
    words = (text or "").encode().lower().split()  # both act on ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint's 64 bits are held in a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def link_tiles(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its cluster's first, after joining all that lie within the radius.

    The values must come sorted by population count.
    """
    root, count = np.arange(len(values)), np.bitwise_count(values).astype(np.int64)
    starts = range(0, len(values), TILE)
    for i in starts:
        for j in range(i, len(values), TILE):
            if count[j] - count[min(i + TILE, len(values)) - 1] > radius:
                break
            near = np.bitwise_count(values[i:i + TILE, None] ^ values[None, j:j + TILE]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root[root] != root).any():
                    root = root[root]
    return root


def links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within the radius, directly or in steps.

    A group that is too large for one task is dealt into cells, and each pair of cells is a task.
    """
    blocks, width = radius + 1, 64 // (radius + 1)
    bits = min(width, max(0, ceil(log2(max(values.count(), 1) / GROUP_ROWS))))
    key = F.array(*(F.shiftrightunsigned("fingerprint", width * k + width - bits).bitwiseAND((1 << bits) - 1)
                    * blocks + k for k in range(blocks)))
    grouped = values.select("fingerprint", F.explode(key).alias("block"))
    cells = grouped.groupBy("block").agg(F.ceil(F.count("*") / (4 * GROUP_ROWS)).cast("int").alias("cells"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).cast("int")
    dealt = (grouped.join(cells, "block").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("block", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint"))

    def run(table: pa.Table) -> pa.Table:
        found = table["fingerprint"].to_numpy().view(np.uint64)
        found = found[np.lexsort([found, np.bitwise_count(found)])]
        root = link_tiles(found, radius)
        moved = root != np.arange(len(root))
        return pa.table({"a": found[moved].view(np.int64), "b": found[root[moved]].view(np.int64)})

    return dealt.groupBy("block", "x", "y").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, text).

    The component holds all documents that can be reached over links, and is named by
    its smallest id.  Null, empty and blank texts share fingerprint 0 and link like any
    other.  Repeated rows stay; rows without an id get their component's id.
    """
    found = cut_lineage(fingerprints(docs, shingle))
    values = cut_lineage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    member = components(links(values.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    linked = member.join(values, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(smallest, "root").select("fingerprint", "component_id")
    named = values.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id, with all its columns.

    Of rows that repeat an id one stays.  Rows without an id have nothing to be chosen by and stay.
    """
    other = near_duplicates(docs, shingle, radius).where("doc_id != component_id").select("doc_id").distinct()
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0)))
    return (docs.join(other, "doc_id", "left_anti").select(*docs.columns, turn.alias("__turn"))
            .where("__turn = 1 or doc_id is null").drop("__turn"))
