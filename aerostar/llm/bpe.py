"""BPE encoding with content-defined chunk reuse, and decoding.

A rolling hash over a text's bytes decides where chunks end, so passages that
documents share fall into equal chunks, whatever stands before them.  A chunk that a
worker has encoded is looked up from then on.  Chunks end anywhere, even inside words;
a join is repaired by re-encoding outwards to the next blank on either side, from where
the chunks' own ids agree with those of the whole text.

This holds for tokenizers that drop white space before they merge, so that no token
spans a blank.  New words are remembered too: most of a new chunk is known words.  Where the
tokenizer ignores case and parts letters from the marks behind them, "River," needs no encoding
of its own once "river" and "," are known.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from aerostar.llm.words import rolling_hashes, slices, utf8

WINDOW = 16
#: A chunk ends where these many leading bits of the rolling hash are 0: every 256 bytes on average.
CUT_BITS = 8
BLANKS = frozenset(b" \t\n\v\f\r")
#: Entries that a worker remembers; the least recently used half goes when they are full.
KNOWN_WORDS = 600_000
KNOWN_STEMS = 1_000_000
KNOWN_CHUNKS = 40_000
#: Marks that often end a word.
MARKS = b".,;:!?"


def chunk_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks of the texts end, in order; each text's own end is among them.  Characters stay whole."""
    ends = np.zeros(len(data) + 1, bool)
    if len(data) > WINDOW:
        cut = rolling_hashes(data, WINDOW) >> np.uint64(64 - CUT_BITS) == 0
        ends[WINDOW:-1] = cut[:-1] & ((data[WINDOW:] & 0xC0) != 0x80)
        for k in range(1, WINDOW):  # a window must not reach into the text before
            ends[np.minimum(at[:-1] + k, at[1:])] = False
    ends[at[1:]] = True
    return np.flatnonzero(ends)


class Recent:
    """A bounded memory of two halves; the older half is dropped when the newer is full."""

    def __init__(self, most: int, make):
        self.half, self.make, self.new, self.old = most // 2, make, {}, {}

    def __call__(self, key: bytes):
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is None:
                found = self.make(key)
            if len(self.new) >= self.half:
                self.new, self.old = {}, self.new
            self.new[key] = found
        return found


class Codec:
    """Encodes texts to little-endian 32-bit ids, and back, as the tokenizer in ``path`` does without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.word = Recent(KNOWN_WORDS, self._word)
        self.stem = Recent(KNOWN_STEMS, self._stem)
        self.chunk = Recent(KNOWN_CHUNKS, self._chunk)
        self.names = [self.tokenizer.id_to_token(i) or ""
                      for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]

        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.parts_marks = splitter is not None and all(
            [at for _, at in splitter.pre_tokenize_str(f"a{mark}")] == [(0, 1), (1, 2)] for mark in MARKS.decode())
        # Lower-case letters that the tokenizer neither changes nor splits can go straight to its merges.
        self.merges = self.tokenizer.model if (
            self.ignores_case and normalizer.normalize_str(ascii_lowercase) == ascii_lowercase and splitter is not None
            and splitter.pre_tokenize_str(ascii_lowercase) == [(ascii_lowercase, (0, 26))]
            and not any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())) else None

    def _stem(self, word: bytes) -> bytes:
        if self.merges is not None and word.isalpha() and word.islower():
            ids = [token.id for token in self.merges.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS) if self.parts_marks else word
        if not stem[-1:].isalpha():  # marks behind other marks may merge with them
            return self.stem(word)
        marks = word[len(stem):]
        if self.ignores_case and stem.isalpha():
            stem = stem.lower()
        return self.stem(stem) + self.stem(marks) if marks else self.stem(stem)

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        """What stands before the first blank, the ids of the words between, what stands after the last blank."""
        words = chunk.split()
        head = words.pop(0) if words and chunk[0] not in BLANKS else b""
        if len(head) == len(chunk):
            return head, b"", None
        tail = words.pop() if words and chunk[-1] not in BLANKS else b""
        known = self.word.new.get
        return head, b"".join([known(word) or self.word(word) for word in words]), tail

    def encode(self, chunks: list[bytes]) -> bytes:
        """Ids of the text that the chunks make up."""
        out, torn = [], b""
        for chunk in chunks:
            head, ids, tail = self.chunk(chunk)
            torn += head
            if tail is not None:
                if torn:
                    out.append(self.word(torn))
                out.append(ids)
                torn = tail
        if torn:
            out.append(self.word(torn))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:  # the library then puts blanks between the tokens' names
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each worker process, so that its memory serves all the worker's tasks."""
    return Codec(path)


def encode_texts(texts: pa.Array, codec: Codec) -> list[bytes]:
    data, at = utf8(texts)
    ends, raw = chunk_ends(data, at), data.tobytes()
    starts = np.concatenate([[0], ends[:-1]])
    chunks = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    last = np.searchsorted(ends, at, "right")
    last[at == 0] = 0
    return [codec.encode(chunks[a:b]) for a, b in zip(last[:-1].tolist(), last[1:].tolist())]


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text that the ids decode to.

    Null and empty texts have no ids and decode to the empty text.  All other columns
    pass unchanged; columns that already have one of these names are replaced.
    """
    docs = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in slices(batches):
            ids = encode_texts(batch["text"], own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())],
                [*batch.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()),
                                              T.StructField("decoded", T.StringType())]))
