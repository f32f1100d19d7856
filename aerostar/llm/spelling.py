"""Grouping spelling variants of words.

Two words are near when one inserted, deleted or replaced character turns one into the other.
Seen as multisets of letters they differ in at most two places, so they are found by
partition-and-enumerate signatures: letters are dealt into ``PARTS`` parts, and a signature holds
a word's letters in all parts but two.  Near words share at least one signature exactly, whichever
letters differ.  An equi-join on signatures brings candidates together, and an exact comparison
in the join's condition decides.

A multiset forgets the order of letters, and many words share theirs.  A signature therefore also
holds one half of the word as written: one change leaves the other half alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.words import LOWER, SLICE_BYTES, mix, slices, utf8
from aerostar.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word's standard form occurs at least this many times as often.
FORM_RATIO = 10
PARTS = 4

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters A-Z, a-z and U+00C0 to U+00FF (0xC3 and the byte after it)."""
    found = _LETTER[data]
    found[1:] |= data[:-1] == 0xC3
    return found


def pieces(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with their texts' bytes, and where each text starts, in parts of about ``most`` bytes.

    A longer text comes in several parts, each with its row, that end between words.  Only a
    single word can make a part much longer.
    """
    for batch in slices(batches, most=most):
        data, at = utf8(batch["text"])
        start = 0
        while start < len(data):
            end = min(start + most, len(data)) if len(batch) == 1 else len(data)
            while end < len(data):
                free = np.flatnonzero(~letters(data[end - 1:end + most])[1:] & ((data[end:end + most] & 0xC0) != 0x80))
                end += int(free[0]) if len(free) else most
                if len(free):
                    break
            yield batch, data[start:end], at[:-1] if len(batch) > 1 else at[:1]
            start = end


def runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of letters start and stop in texts that start at ``at``."""
    inside = letters(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = at[at < len(data)]
    first[begins] = inside[begins]
    ends = begins[begins > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every word of at least ``LEAST_LETTERS`` letters in the texts, A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at in pieces(batches):
            start, stop = runs(data, at)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = characters[stop] - characters[start] >= LEAST_LETTERS
            start, stop = start[long], stop[long]
            edge = np.zeros(len(data) + 1, np.int8)
            edge[start] = 1
            edge[stop] -= 1
            kept = LOWER[data[np.cumsum(edge[:-1], dtype=np.int8) > 0]]
            offsets = np.concatenate([[0], np.cumsum(stop - start)]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(kept))
            counts = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every word next to words at least as long, and next to words at least as short.

    Both are arrays of one row for each word.  The halves are those of the shorter word, so a word
    has two sets next to shorter ones: for its own length and for one character less.
    """
    lengths = np.array([len(w) for w in words])
    code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    place = np.arange(len(code)) - np.repeat(starts, lengths)
    to_end = np.repeat(lengths, lengths) - place

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    letter = mix(code)
    in_part = [sums(np.where(code % np.uint64(PARTS) == part, letter, np.uint64(0))) for part in range(PARTS)]
    in_part = [total[ends] - total[starts] for total in in_part]
    from_start = sums(mix(code << np.uint64(32) | place.astype(np.uint64)))
    from_end = sums(mix(code << np.uint64(32) | to_end.astype(np.uint64) | np.uint64(1 << 31)))

    def keys(shorter: np.ndarray) -> list[np.ndarray]:
        half = shorter // 2
        halves = [from_start[starts + half] - from_start[starts], from_end[ends] - from_end[ends - (shorter - half)]]
        return [mix(mix(side + shorter.astype(np.uint64)) + sum(in_part[p] for p in kept) + np.uint64(number))
                for side in halves for number, kept in enumerate(combinations(range(PARTS), PARTS - 2))]

    own = keys(lengths)
    return np.stack(own, 1), np.stack(own + keys(np.maximum(lengths - 1, 0)), 1)


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b) for every two near words of (word, n), once: ``a`` is shorter, or as long and smaller."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for keys in _signatures(batch["word"].to_pylist()):
                flat = pa.array(keys.view(np.int64).ravel())
                found.append(pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["word", "n", "longer", "shorter"])

    signed = cut_lineage(words.select("word", "n").mapInArrow(
        run, "word string, n long, longer array<long>, shorter array<long>"))
    left = signed.select(F.explode("longer").alias("signature"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = signed.select(F.explode("shorter").alias("signature"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.char_length("a") < F.char_length("b")) | (F.char_length("a") == F.char_length("b")) & (F.col("a") < F.col("b"))
    pairs = left.join(right, (left["signature"] == right["signature"]) & once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms.

    A form is several times as frequent as its word, so chains are short and have no circles.
    Each round doubles how far a word sees.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n), whose words are distinct.

    ``form`` is the word's most frequent near word (of equals, the first in code-point order) if
    it occurs ``FORM_RATIO`` times as often, else null.  ``root`` is the end of the chain of
    forms: the word itself if it has none.  An empty table gives an empty result.
    """
    pairs = cut_lineage(near_words(words))
    near = pairs.unionAll(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "near", "near_n")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = cut_lineage(best.select(
        "word", "n_near", *[F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"), value).alias(name)
                            for name, value in [("form", F.col("best.near")), ("form_n", -F.col("best.less"))]]))
    return words.join(found, "word", "left").join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` of the texts' words that occur at least ``LEAST_COUNT`` times; null texts have none."""
    return group_variants(cut_lineage(word_counts(docs).where(F.col("n") >= LEAST_COUNT)))
