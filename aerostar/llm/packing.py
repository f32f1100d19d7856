"""Packing tokenized documents into sequences of a fixed length with little padding.

Each task packs its own documents, a group of about ``GROUP_WINDOWS`` sequences at a time, by
Karmarkar-Karp differencing: every piece starts as a partition of its own, with one filled window
and empty others, and the two partitions with the largest imbalances are merged, fullest windows
with emptiest, until one is left.  Its windows are nearly equal.  There are more of them whenever
the pieces exceed their capacity together; what a single window has above it is cut off and goes to
the windows with most room.

Documents longer than a sequence first fill whole sequences.  What is left of a task's last group
is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerostar.llm import bpe
from aerostar.llm.words import slices

CAPACITY = 4096
GROUP_WINDOWS = 128
#: Places left free in a sequence on average, so that nearly equal windows fit.
SLACK = 4
END_ID = 2


@dataclass
class Piece:
    """``length`` ids of a document from ``start``; ``ids`` holds all of the document's, as 32-bit integers."""

    doc_id: object
    ids: bytes
    start: int
    length: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, length=at), replace(self, start=self.start + at, length=self.length - at)


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """The window of every size, so that the windows' sums are nearly equal."""
    heap = [(-size, k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    sums = [np.array([size] + [0] * (windows - 1)) for size in sizes]  # in falling order, the least being 0
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order] - both[order[-1]]
        merged.append((a, b, order))
        heapq.heappush(heap, (-int(both[0]), len(sums)))
        sums[a] = sums[b] = None
        sums.append(both)
    # Going back, each partition learns in which final windows its own windows ended.
    final = {len(sums) - 1: np.arange(windows)}
    for whole, (a, b, order) in zip(range(len(sums) - 1, len(sizes) - 1, -1), reversed(merged)):
        place = np.empty(windows, np.int64)
        place[order] = final.pop(whole)
        final[a], final[b] = place, place[::-1]
    return np.array([final[k][0] for k in range(len(sizes))], np.int64)


def take(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` ids of the pieces, and the rest; one piece is cut if need be."""
    for k, piece in enumerate(pieces):
        if length < piece.length:
            head, tail = piece.cut(length)
            return pieces[:k] + [head] * (length > 0), [tail] + pieces[k + 1:]
        length -= piece.length
    return pieces, []


def balanced(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """The pieces in nearly equal windows within the capacity, in as many as their ids need."""
    windows = -(-sum(p.length for p in pieces) // capacity)
    found, above = [[] for _ in range(windows)], []
    for piece, window in zip(pieces, differencing([p.length for p in pieces], windows)):
        found[window].append(piece)
    for k, window in enumerate(found):
        found[k], rest = take(window, capacity)
        above += rest
    for window in sorted(found, key=lambda w: sum(p.length for p in w)):
        if not above:
            break
        fitting, above = take(above, capacity - sum(p.length for p in window))
        window += fitting
    return found


def sequences(pieces: Iterator[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """All pieces in sequences of at most ``capacity`` ids."""
    waiting, length, fill = [], 0, capacity - SLACK * capacity // CAPACITY
    for piece in pieces:
        while piece.length >= capacity:
            full, piece = piece.cut(capacity)
            yield [full]
        if piece.length:
            waiting.append(piece)
            length += piece.length
        if length >= GROUP_WINDOWS * fill:
            group, waiting = take(waiting, GROUP_WINDOWS * fill)
            length -= GROUP_WINDOWS * fill
            yield from balanced(group, capacity)
    group, waiting = take(waiting, length // fill * fill)
    if group:
        yield from balanced(group, capacity)
    length %= fill
    while length:
        part = 1 << length.bit_length() - 1
        sequence, waiting = take(waiting, part)
        yield sequence
        length -= part


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in their sequences.

    One row for each piece: doc_id, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  A document's ids end with ``end_id``; null and empty texts have it alone.  Equal
    rows are packed each.  Sequences are numbered within their task, whose number is in the high bits.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in [
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType())])])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kinds = bpe.codec(tokenizer_path), None

        def pieces() -> Iterator[Piece]:
            nonlocal kinds
            for batch in slices(batches):
                kinds = [batch["doc_id"].type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), bpe.encode_texts(batch["text"], own)):
                    yield Piece(doc_id, ids + end, 0, len(ids) // 4 + 1)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema.names)

        found, first = [], TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(sequences(pieces(), capacity), first):
            offset = 0
            for p in sequence:
                found.append((p.doc_id, p.start, p.length, p.ids[4 * p.start:4 * (p.start + p.length)], len(p.ids) // 4,
                              number, offset))
                offset += p.length
            if len(found) >= 1000:
                yield rows(found)
                found = []
        if found:
            yield rows(found)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
