"""Quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader training.

A text's features are its words and neighbouring word pairs, hashed into a fixed
number of weights; runs of punctuation count as words.  A feature's value is its
share of the text's n-grams times a constant, so long and short texts weigh alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.samples import labelled_sample
from aerostar.llm.words import WORDS_AND_MARKS, hash_words, mix, slices

BITS = 18
SCALE = 30.0
#: Most labelled documents that training reads.
TRAINING_ROWS = 20_000
SHARDS = 6
#: The hash of every pair of equal words, so that what is learnt from one repeated word holds for all.
STUTTER = np.uint64(0x5BD1E995_9E3779B1)


def features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each n-gram its weight's index and its text's index; for each text the value of one n-gram."""
    words = hash_words(texts, WORDS_AND_MARKS)
    first, second = words.hashes[:-1], words.hashes[1:]
    inside = words.text_of[:-1] == words.text_of[1:]
    joined = np.where(first == second, STUTTER, mix(first * np.uint64(3) + second))[inside]
    pairs = words.text_of[1:][inside]
    slot = (np.concatenate([words.hashes, joined]) >> np.uint64(64 - bits)).astype(np.int64)
    text = np.concatenate([words.text_of, pairs])
    return slot, text, SCALE / np.maximum(np.bincount(text, minlength=words.texts), 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int = BITS, passes: int = 4, alpha: float = 1.0,
        beta: float = 1.0, l1: float = 0.002, l2: float = 0.1) -> np.ndarray:
    """Per-coordinate FTRL-proximal over (indices, values, label) rows; the last weight is the intercept."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            i, x, label = rows[k]
            w = weights(i)
            gradient = (_sigmoid(w @ x) - label) * x
            root = np.sqrt(n[i])
            n[i] += gradient ** 2
            z[i] += gradient - (np.sqrt(n[i]) - root) / alpha * w
    return weights(np.arange(size))


def _fit_shard(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches):
            slot, text, value = features(batch["text"], bits)
            order = np.argsort(text, kind="stable")
            ends = np.cumsum(np.bincount(text, minlength=len(batch)))
            for k, (part, label) in enumerate(zip(np.split(slot[order], ends[:-1]), batch["label"].to_pylist())):
                i, count = np.unique(part, return_counts=True)
                rows.append((np.append(i, 1 << bits), np.append(count * value[k], 1.0), label))
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([len(rows)], pa.int64()),
                                              "weights": pa.array([fit(rows, bits).astype("<f4").tobytes()])})
    return run


def train(docs: DataFrame, labels: DataFrame, allowed=None, most: int = TRAINING_ROWS,
          bits: int = BITS) -> np.ndarray:
    """Weights learnt from at most ``most`` labelled documents.

    Each of a few tasks trains on its share of the sample and the weights are
    averaged by rows, so only some vectors of fixed size reach the driver.
    Without any labelled document all weights are 0 and every score is 0.5.
    """
    sample = labelled_sample(docs, labels, most, allowed=allowed)
    parts = (sample.select("text", "label").repartition(SHARDS)
             .mapInArrow(_fit_shard(bits), "rows long, weights binary").collect())
    if not parts:
        return np.zeros((1 << bits) + 1, np.float32)
    return np.average([np.frombuffer(p["weights"], "<f4") for p in parts], axis=0,
                      weights=[p["rows"] for p in parts]).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, column: str = "quality_score") -> DataFrame:
    """Add each text's score from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts have no n-grams and get the intercept's score.  All other
    columns pass unchanged; one that already has the name ``column`` is replaced.
    """
    bits = int(len(weights) - 1).bit_length() - 1
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in slices(batches):
            slot, text, value = features(batch["text"], bits)
            total = np.bincount(text, w[slot], minlength=len(batch)) * value + w[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_sigmoid(total))],
                                             [*batch.schema.names, column])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))
