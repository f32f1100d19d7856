"""I-Match document fingerprints: hashes of the terms that are neither too common nor too rare.

The lexicon holds the terms whose inverse document frequency lies within a band.  It has
fixed randomised subsets of nine sizes, from a half of the terms down to a 512th.  A
fingerprint has one hash for each subset, over all of the text's distinct terms in it, in
sorted order.  Texts that differ in a few terms agree in most subsets; texts that share
half of their terms still agree in small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.words import WORDS_AND_MARKS, hash_words, mix, slices

#: Inverse document frequency (natural logarithm) of the lexicon's terms.
IDF_BAND = (2.0, 7.0)
#: Each draw makes one subset of every size: the k-th holds a share 2^-k of the lexicon.
DRAWS = 11
SIZES = 9
SUBSETS = DRAWS * SIZES
DIGITS = 2
TERMS = np.where(WORDS_AND_MARKS == 1, 1, 0).astype(np.uint8)
#: Terms that a task counts before it passes them on.
COUNTED = 2_000_000


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms as (text's index, term's hash), sorted."""
    words = hash_words(texts, TERMS, lower=True)
    order = np.lexsort([words.hashes, words.text_of])
    text, term = words.text_of[order], words.hashes[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    return text[first], term[first]


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, df) over all texts; tasks count before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            term, place = np.unique(np.concatenate(terms), return_inverse=True)
            return term, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        def out() -> Iterator[pa.RecordBatch]:
            term, count = merged()
            for k in range(0, len(term), 100_000):
                yield pa.RecordBatch.from_pydict({"term": term[k:k + 100_000].view(np.int64),
                                                  "df": count[k:k + 100_000]})

        for batch in slices(batches):
            _, term = distinct_terms(batch["text"])
            term, count = np.unique(term, return_counts=True)
            terms, counts, held = [*terms, term], [*counts, count], held + len(term)
            if held > COUNTED:
                term, count = merged()
                terms, counts, held = [term], [count], len(term)
                if held > COUNTED / 2:
                    yield from out()
                    terms, counts, held = [], [], 0
        if terms:
            yield from out()

    return docs.select("text").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """The sorted hashes of the terms within the band.

    It has a bound that does not grow with the corpus: a term in it occurs in at least a
    share exp(-band[1]) of the texts, so there are at most exp(band[1]) times as many terms
    as a text has distinct terms on average.
    """
    texts = docs.count()
    chosen = document_frequencies(docs).where(F.col("df").between(texts * exp(-band[1]), texts * exp(-band[0])))
    return np.sort(chosen.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def members(term: np.ndarray, draw: int) -> Iterator[np.ndarray]:
    """For each size, which terms belong to the draw's subset of it; a term's place never depends on a text."""
    drawn = mix(term + np.uint64((2 * draw + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    for size in range(1, SIZES + 1):
        yield drawn & np.uint64((1 << size) - 1) == 0
        drawn = drawn >> np.uint64(size)


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """``SUBSETS`` hashes of ``DIGITS`` hexadecimal digits for each text; 0 where a subset has none of its terms.

    A text without terms of the lexicon is hashed over all its terms; one without any term gets zeros.
    """
    text, term = distinct_terms(texts)
    known = np.zeros(len(term), bool)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, term), len(lexicon) - 1)] == term
    has = np.bincount(text[known], minlength=len(texts)) > 0
    used = known | ~has[text]
    text, term = text[used], term[used]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    hashed = mix(term)
    found = np.zeros((len(texts), SUBSETS), np.uint8)
    for draw in range(DRAWS):
        for size, chosen in enumerate(members(term, draw)):
            at = np.flatnonzero(chosen)
            # Distinct terms are hashed as a set: the sum of their hashes is the same in any order.
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed[at], dtype=np.uint64)])
            ends = np.searchsorted(at, bounds)
            value = mix(sums[ends[1:]] - sums[ends[:-1]]) % np.uint64(255) + np.uint64(1)
            found[:, draw * SIZES + size] = np.where(ends[1:] > ends[:-1], value, 0)
    digits = found.tobytes().hex()
    width = SUBSETS * DIGITS
    return [digits[k:k + width] for k in range(0, len(digits), width)]


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, text: str = "text",
                     column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text``; null counts as empty, and other columns pass unchanged.

    A column that already has the name ``column`` is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = pa.array(fingerprints(batch[text], shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.StringType())]))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common terms among all lexicon terms of two texts, from 0 to 1, from their fingerprints.

    With a share s in common, two texts have -log2(1 - s) equal hashes for each draw on average.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, at: F.substring(x.cast("binary"), at, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(1), F.lit(SUBSETS * DIGITS), F.lit(DIGITS)), lambda at: (
        part(a, at) == part(b, at)) & (part(a, at) != F.lit("0" * DIGITS).cast("binary")))
    return F.when(a == b, 1.0).otherwise(1 - F.pow(F.lit(2.0), -F.size(same) / DRAWS))
