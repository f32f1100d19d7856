"""Language-model scores with stupid backoff over word pairs, computed by joins.

Every text's word pairs are exploded into rows that meet the pairs' and words' counts over
the whole corpus; logarithms are then summed for each document.  A document's own pairs do
not vouch for it: they are taken off the counts.

All words count.  Common words are numbered, and every task knows their counts; pairs of two
common words are joined to a table of pair counts.  All pairs with a rare word go to the
partition of that word, where both the word and its pairs are counted.  The vocabulary may
thus grow with the corpus, while what every task must know has a bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.imatch import TERMS
from aerostar.llm.words import hash_words, slices
from aerostar.session import cut_lineage

BACKOFF = 0.4
#: Words with at least this share of all words are common; so there are at most its inverse of them.
LEAST_SHARE = 1e-6
#: Word numbers: 0 start of text, 1 end of text, then the common words.
SPECIAL = 2
#: Rare words are known by their hashes with this bit set: negative numbers.
RARE = np.uint64(1 << 63)
BITS = 20
#: A pair fills its key's high bytes.  In shuffled rows it thus stands next to the document's id, which compresses best.
PAD = 64 - 2 * BITS
HELD = 2_000_000


def _sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _counted(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(key, n) rows with each key's number in the parts; a task holds a bounded number of keys."""
    keys, counts, held = [], [], 0

    def out(key: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(key), 100_000):
            yield pa.RecordBatch.from_pydict({"key": key[k:k + 100_000], "n": count[k:k + 100_000]})

    for part in parts:
        key, count = np.unique(part, return_counts=True)
        keys, counts, held = [*keys, key], [*counts, count], held + len(key)
        if held > HELD:
            key, count = _sums(keys, counts)
            keys, counts, held = [key], [count], len(key)
            if held > HELD / 2:
                yield from out(key, count)
                keys, counts, held = [], [], 0
    if keys:
        yield from out(*_sums(keys, counts))


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word's hash occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(hash_words(b["text"], TERMS, lower=True).hashes.view(np.int64) for b in slices(batches))

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pairs_of(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's pairs of neighbouring words, with start and end: (text's index, first word, second word)."""
    words = hash_words(texts, TERMS, lower=True)
    number = (words.hashes | RARE).view(np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, words.hashes), len(common) - 1)
        number = np.where(common[place] == words.hashes, place + SPECIAL, number)
    ends = np.cumsum(np.bincount(words.text_of, minlength=len(texts)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(texts) else np.empty(0, np.int64)
    text = np.concatenate([words.text_of, np.arange(len(texts))])
    return np.sort(text, kind="stable"), np.insert(number, starts, 0), np.insert(number, ends, 1)


def common_pairs(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text's index, pair) for the pairs of two common words."""
    text, first, second = pairs_of(texts, common)
    both = (first >= 0) & (second >= 0)
    return text[both], first[both] << BITS | second[both]


def rare_pairs(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text's index, word, other, n): each text's pairs from the view of each rare word in them.

    The lowest bit of ``word`` tells whether it is the pair's second word.  A pair of two rare
    words is listed twice.
    """
    text, first, second = pairs_of(texts, common)
    a, b = first < 0, second < 0
    text = np.concatenate([text[a], text[b]])
    word = np.concatenate([first[a] << 1, second[b] << 1 | 1])
    other = np.concatenate([second[a], first[b]])
    order = np.lexsort([other, word, text])
    text, word, other = text[order], word[order], other[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1]) | (other[1:] != other[:-1])
    at = np.flatnonzero(new)
    return text[at], word[at], other[at], np.diff(at, append=len(text))


def vocabulary(docs: DataFrame, least_share: float = LEAST_SHARE) -> tuple[np.ndarray, DataFrame, int]:
    """The common words' sorted hashes, (word, n) for every word number, and the number of all words.

    Starts and ends of texts count as words.
    """
    counts = cut_lineage(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    table = counts.where(F.col("n") >= max(1.0, total * least_share)).toPandas()
    hashes, n = table["key"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    texts = docs.count()
    n = np.concatenate([[texts, texts], n[order]])
    words = pa.table({"word": np.arange(len(n)), "n": n})
    return hashes[order], docs.sparkSession.createDataFrame(words), total + 2 * texts


def score(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, n_pairs, log_score, mean_log_score) for every document of (doc_id, text).

    A pair's score is its count after its first word over that word's count, or, if no other
    document has the pair, 0.4 times the second word's share of all words.  Empty and null
    texts have one pair, start and end.  Rows with the same id count as one document.
    ``least_share`` decides how words are counted, not the scores.
    """
    common, words, total = vocabulary(docs, least_share)
    shared = docs.sparkSession.sparkContext.broadcast(common)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(common_pairs(b["text"], shared.value)[1] << PAD for b in slices(batches))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, pair = common_pairs(batch["text"], shared.value)
            both, own = np.unique(text << 2 * BITS | pair, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.astype(np.int32)), pa.array((both & (1 << 2 * BITS) - 1) << PAD),
                 batch["doc_id"].take(pa.array(both >> 2 * BITS))], ["own", "key", "doc_id"])

    def explode_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, word, other, own = rare_pairs(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.astype(np.int32)), pa.array(other), pa.array(word), batch["doc_id"].take(pa.array(text))],
                ["own", "other", "word", "doc_id"])

    others = F.col("n") - F.col("own")

    def seen(n_first: str) -> Column:
        return F.log(others / F.col(n_first))

    def backed_off(n_second: str) -> Column:
        return F.log(BACKOFF * F.col(n_second) / total)

    first = F.broadcast(words.select(F.col("word").alias("first"), F.col("n").alias("n_first")))
    second = F.broadcast(words.select(F.col("word").alias("second"), F.col("n").alias("n_second")))
    # Tasks have counted their pairs and sorted them; sent as they are, they compress better than after another count.
    pairs = (docs.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
             .join(first, F.shiftrightunsigned("key", PAD + BITS) == F.col("first"))
             .join(second, F.shiftrightunsigned("key", PAD).bitwiseAND((1 << BITS) - 1) == F.col("second"))
             .select("key", "n", "n_first", backed_off("n_second").alias("backed_off")))
    of_common = docs.mapInArrow(explode, f"own int, key long, doc_id {id_type}").join(pairs, "key").select(
        "doc_id", "own", F.when(others > 0, seen("n_first")).otherwise(F.col("backed_off")).alias("log"))

    # Of a pair of two rare words, the first word's row scores it if it is seen elsewhere, the second's if not.
    other = F.broadcast(words.select(F.col("word").alias("other"), F.col("n").alias("n_other")))
    is_second, both_rare = F.col("word").bitwiseAND(1) == 1, F.col("other") < 0
    of_rare = (docs.mapInArrow(explode_rare, f"own int, other long, word long, doc_id {id_type}")
               .withColumn("n_word", F.sum("own").over(Window.partitionBy("word")))
               .withColumn("n", F.sum("own").over(Window.partitionBy("word", "other")))
               .where(~both_rare | (is_second == (others == 0)))
               .join(other, "other", "left")
               .select("doc_id", "own", F.when(is_second & (others > 0), seen("n_other")).when(is_second, backed_off("n_word"))
                       .when(others > 0, seen("n_word")).otherwise(backed_off("n_other")).alias("log")))
    return (of_common.unionAll(of_rare).groupBy("doc_id")
            .agg(F.sum("own").alias("n_pairs"), F.sum(F.col("own") * F.col("log")).alias("log_score"))
            .withColumn("mean_log_score", F.col("log_score") / F.col("n_pairs")))
