"""Quality rules: an isolation forest over rule statistics, with its threshold set from labelled documents.

Each text is measured by a few counts.  Two fixed rules reject texts that are too
short or repeat themselves.  For the others, a forest grown on good documents splits the
measured space at random; unusual texts end up alone after few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.samples import one_label
from aerostar.llm.words import WHITESPACE, hash_words, mix, slices, utf8
from aerostar.session import cut_lineage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Trees of the forest, and the number of texts that a tree tells apart.
TREES = 200
TREE_ROWS = 256
#: Steps in which the threshold looks at anomalies.
CELLS = 1 << 16
#: Largest share of labelled good documents that the threshold may reject.
GOOD_LOSS = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_upper", "n_marks", "n_stutters"]


def _repeated_words(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice or more."""
    n = len(hashes) - WINDOW + 1
    covered = np.zeros(len(hashes) + 1, np.int64)
    if n > 0:
        window = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        starts = np.flatnonzero(text_of[:n] == text_of[WINDOW - 1:])
        keys = mix(window[starts] ^ mix(text_of[starts].astype(np.uint64) + np.uint64(1)))
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = starts[np.isin(keys, twice)]
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of every text as int64 arrays; null and empty texts count 0 throughout."""
    words, (data, at) = hash_words(texts), utf8(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[at])

    def per_text_words(marked: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[marked], minlength=words.texts)

    def among(characters: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(characters)] = True
        return table[data]

    lines = [[line for line in (t or "").split("\n") if line.strip(BLANKS)] for t in texts.to_pylist()]
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    return {
        "n_words": np.bincount(words.text_of, minlength=words.texts),
        "word_chars": per_text((WHITESPACE[data] > 0) & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(among(SYMBOLS)),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text_words(_repeated_words(words.hashes, words.text_of)),
        "n_lines": np.array([len(x) for x in lines], np.int64),
        "n_upper": per_text(among(bytes(range(0x41, 0x5B)))),
        "n_marks": per_text(among(b"!?;:=_~^@+/\\{}[]")),
        "n_stutters": per_text_words(same),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The forest's view of the texts: six figures from 0 to 1, which do not depend on a text's length.

    They are the shares of symbols, capitals, other marks, words that repeat the word
    before, and repeated lines, and the logarithm of the mean word length (1 stands for
    256 letters).  Repeated passages are left to the fixed rules: good texts quote and
    repeat themselves too.
    """
    words, letters = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    figures = [counts["n_symbols"] / words, counts["n_upper"] / letters, counts["n_marks"] / words,
               counts["n_stutters"] / words, counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
               np.log2(letters / words) / 8]
    return np.clip(np.column_stack(figures), 0.0, 1.0)


def _average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random search tree of ``n`` points ends."""
    n = np.maximum(n, 1.0)
    return np.where(n < 2, 0.0, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n)


@dataclass
class Forest:
    """Trees as parallel arrays of nodes; a leaf points to itself and holds its path length."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    length: np.ndarray
    roots: np.ndarray
    depth: int
    usual: float
    threshold: float = 1.0

    def ends(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf at which each row ends."""
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = self.child[node, (x[rows, self.feature[node]] >= self.split[node]).astype(np.int64)]
            yield node

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; the shorter the mean path, the higher."""
        total = np.zeros(len(x))
        for node in self.ends(x):
            total += self.length[node]
        return 2.0 ** (-total / len(self.roots) / max(self.usual, 1e-9))

    def count(self, x: np.ndarray) -> np.ndarray:
        """How many rows end at each node."""
        return sum((np.bincount(node, minlength=len(self.length)) for node in self.ends(x)),
                   np.zeros(len(self.length), np.int64))


def plant(features: int, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Full trees of random splits, before any text is known.

    Splits fall anywhere from 0 to 1, not only between known texts.  So small differences
    between usual texts hardly count, and values that no known text has are still set apart.
    """
    random = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    size = (2 << depth) - 1
    feature, split = np.zeros((trees, size), np.int64), np.zeros((trees, size))
    low, high = np.zeros((trees, 1, features)), np.ones((trees, 1, features))
    for level in range(depth):
        here = slice((1 << level) - 1, (2 << level) - 1)
        # Trees share out figures and places of a split evenly, so few trees see as much as many.
        turn = random.permuted(np.tile(np.arange(trees), (1 << level, 1)), axis=1).T
        feature[:, here] = turn % features
        one = np.arange(features) == feature[:, here, None]
        part = np.minimum((turn // features + random.random(turn.shape)) / (trees / features), 1.0)
        split[:, here] = (low * one).sum(2) + part * ((high - low) * one).sum(2)
        cut = split[:, here, None]
        low, high = (np.stack(pair, 2).reshape(trees, -1, features) for pair in (
            (low, np.where(one, cut, low)), (np.where(one, cut, high), high)))
    node = np.arange(trees * size)
    inner = node % size < size // 2
    left = np.where(inner, node + node % size + 1, node)
    return Forest(feature.ravel(), split.ravel(), np.column_stack([left, left + inner]), np.zeros(trees * size),
                  node[::size], depth, 0.0)


def prune(forest: Forest, counts: np.ndarray, rows: int = TREE_ROWS) -> Forest:
    """End each branch where it holds no more than one of ``rows`` texts, given how many texts end at each node.

    All texts are counted, and their numbers scaled to ``rows``: a leaf's length is what trees over
    draws of ``rows`` texts have on average.
    """
    held = counts.reshape(len(forest.roots), -1).astype(float)
    size = held.shape[1]
    for level in range(forest.depth - 1, -1, -1):
        below = held[:, (2 << level) - 1:(4 << level) - 1]
        held[:, (1 << level) - 1:(2 << level) - 1] = below[:, ::2] + below[:, 1::2]
    n = held[0, 0]
    rows = min(rows, n)
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    held = (held * (rows / n)).ravel()
    node = np.arange(len(held))
    level = np.floor(np.log2(node % size + 1)).astype(np.int64)
    leaf = (held <= 1) | (level >= depth)
    return Forest(forest.feature, forest.split, np.where(leaf[:, None], node[:, None], forest.child),
                  level + _average_path(held), forest.roots, depth, float(_average_path(rows)))


def grow(x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """A forest over the given rows."""
    forest = plant(x.shape[1], trees, rows, seed)
    return prune(forest, forest.count(x), rows)


def calibrate(good: np.ndarray, last: np.ndarray, first: np.ndarray, loss: float = GOOD_LOSS) -> float:
    """The anomaly from which texts go: the lowest that rejects at most a share ``loss`` of the good ones.

    The arrays describe steps of rising anomaly: the number of good texts, the largest anomaly of
    a good one, and the smallest of any.  The threshold lies midway to the next step above.
    """
    if not good.sum():
        return 1.0
    above = good.sum() - np.cumsum(good)
    at = np.flatnonzero((good > 0) & (above <= int(loss * good.sum())))[0]
    return float((last[at] + first[at + 1]) / 2) if at + 1 < len(good) else 1.0


FIGURES = [f"x{k}" for k in range(6)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = measure(batch["text"])
        usable = pa.array(~base_failed(counts))
        found = {"doc_id": batch["doc_id"]} | dict(zip(FIGURES, map(pa.array, statistics(counts).T)))
        yield pa.RecordBatch.from_pydict(found).filter(usable)


def _figures(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() for c in FIGURES])


def fit(docs: DataFrame, labels: DataFrame, allowed=None) -> Forest | None:
    """Fit forest and threshold on the counts of all labelled documents that pass the fixed rules.

    The forest learns from the good ones, the threshold from all.  None without good
    documents; then only the fixed rules reject.  Only sums of fixed size reach Spark's driver:
    texts per leaf of the forest, and per step of anomaly.
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.DoubleType()) for c in FIGURES)])
    known = cut_lineage(docs.mapInArrow(_measured, schema).join(one_label(labels, allowed=allowed), "doc_id")
                        .select((F.col("label") == 1).alias("good"), *FIGURES))
    planted = plant(len(FIGURES))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((planted.count(_figures(batch)) for batch in batches), np.zeros(len(planted.length), np.int64))
        node = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"node": node, "n": counts[node]})

    held = known.where("good").mapInArrow(leaves, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    if held.empty:
        return None
    forest = prune(planted, np.bincount(held["node"], held["n"], len(planted.length)))

    def anomalies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"good": batch["good"], "anomaly": forest.anomaly(_figures(batch))})

    steps = (known.mapInArrow(anomalies, "good boolean, anomaly double")
             .groupBy(F.floor(F.col("anomaly") * CELLS).alias("step"))
             .agg(F.count_if("good").alias("good"), F.max(F.when(F.col("good"), F.col("anomaly"))).alias("last"),
                  F.min("anomaly").alias("first")).toPandas().sort_values("step"))
    forest.threshold = calibrate(*(steps[c].to_numpy() for c in ("good", "last", "first")))
    return forest


def judge(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Add the counts, ``base_failed``, ``anomaly`` and ``kept`` to every document.

    All other columns pass unchanged; columns that already have one of these names
    are replaced.  Null and empty texts have no words and so fail the fixed rules.
    """
    added = [*COUNTS, "base_failed", "anomaly", "kept"]
    docs = docs.drop(*added)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("anomaly", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = measure(batch["text"])
            failed = base_failed(counts)
            anomaly = forest.anomaly(statistics(counts)) if forest else np.zeros(len(batch))
            kept = ~failed & (anomaly < forest.threshold if forest else True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(counts[c]) for c in COUNTS), pa.array(failed), pa.array(anomaly),
                 pa.array(kept)], [*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)
