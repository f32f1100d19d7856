"""Word hashing over whole Arrow batches: numpy works on the batch's UTF-8 bytes, never on single words.

A byte's class comes from a 256-entry table.  A word is a longest run of bytes
of one class other than 0, and class 0 separates words.  Classes never split a
UTF-8 character, because all bytes from 0x80 up share one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

WHITESPACE = np.ones(256, np.uint8)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = 0

#: Letters, digits and non-ASCII bytes form words; runs of ASCII punctuation form words of their own.
WORDS_AND_MARKS = WHITESPACE * 2
WORDS_AND_MARKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """The words of some texts in order: a 64-bit hash and the text's index for each; ``texts`` counts the texts."""

    hashes: np.ndarray
    text_of: np.ndarray
    texts: int


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row; memory then has a bound."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (with the total length last); nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which any span's polynomial hash follows by one subtraction, and the powers to scale it by."""
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * inverse[:len(data)], out=sums[1:])
    return sums, power


def rolling_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """The hash of every ``window`` bytes that follow one another."""
    sums, power = _prefix_sums(data)
    return mix((sums[window:] - sums[:-window]) * power[window - 1:len(data)])


def hash_words(texts: pa.Array, classes: np.ndarray = WHITESPACE, lower: bool = False) -> Words:
    """Hash every word of the texts; equal words have equal hashes wherever they stand."""
    data, at = utf8(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), len(texts))
    kind = classes[data]
    cut = np.empty(len(data) + 1, bool)
    cut[0] = cut[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[at] = True
    edges = np.flatnonzero(cut)
    full = kind[edges[:-1]] > 0
    start, stop = edges[:-1][full], edges[1:][full]
    sums, power = _prefix_sums(LOWER[data] if lower else data)
    hashes = mix((sums[stop] - sums[start]) * power[stop - 1] + (stop - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(at, start, "right") - 1, len(texts))
