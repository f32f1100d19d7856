"""Packing of token ids into sequences, on made-up texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerostar.llm import bpe, packing
from aerostar.llm.packing import Piece, differencing, sequences


@pytest.mark.parametrize("sizes, windows, widest", [
    ([8, 7, 6, 5, 4], 2, 2), ([5, 5, 5, 4, 4, 3, 3, 1], 3, 2), ([9], 3, 9), ([2, 2], 1, 0)])
def test_differencing_balances_windows(sizes, windows, widest):
    sums = np.bincount(differencing(sizes, windows), sizes, windows)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() == widest


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).lognormal(5.5, 1.2, 3000).astype(int) + 1,
    np.full(700, 2500), np.full(900, 4095), [1], [4096], [100_000, 1, 1], []],
    ids=["prose", "copies", "nearly full", "one id", "one window", "long", "none"])
def test_sequences_hold_every_id_once_with_little_padding(lengths):
    found = list(sequences(Piece(k, b"", 0, int(n)) for k, n in enumerate(lengths)))
    pieces = sorted((p.doc_id, p.start, p.length) for s in found for p in s)
    ends = dict.fromkeys(range(len(lengths)), 0)
    for doc, start, length in pieces:
        assert start == ends[doc] and length > 0
        ends[doc] += length
    assert [*ends.values()] == [*lengths]
    sizes = [sum(p.length for p in s) for s in found]
    assert all(n <= 4096 for n in sizes)
    assert sum(4096 - n for n in sizes if n & (n - 1)) <= 0.002 * sum(sizes)


def test_packed_ids_are_the_tokenizer_s(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = "river stone cloud Amber, field. north Ünïcode 漢字 x".split()
    texts = [" ".join(np.random.default_rng(k).choice(words, n)) for k, n in enumerate([3, 9000, 40, 700, 1, 5000])]
    rows = [*enumerate(texts), (6, None), (7, ""), (8, texts[0]), (8, texts[0]), (None, "cloud")]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, start int, ids string")
    found = packing.pack(docs.coalesce(1), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for _, t in rows)
    whole, ids = [], b""
    for _, piece in found.assign(doc_id=found.doc_id.fillna(-1)).sort_values(["doc_id", "start"]).iterrows():
        if piece["doc_id"] == 8:
            continue
        ids = ids * (piece["start"] > 0) + piece["ids"]
        assert piece["length"] * 4 == len(piece["ids"])
        if len(ids) == piece["doc_tokens"] * 4:
            whole.append(ids)
    copies = [bytes(i) for i in found[found.doc_id == 8].sort_values("start")["ids"]]
    once = np.array(tokenizer.encode(texts[0], add_special_tokens=False).ids + [2], "<u4").tobytes()
    assert sum(map(len, copies)) == 2 * len(once)
    for ids in whole:
        want.remove(ids)
    assert len(want) == 2  # the repeated row's
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert [*sequence["offset"]] == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 4096


def test_packing_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_known_words_are_not_encoded_again_in_other_case_or_before_marks(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, codec, encoded = Tokenizer.from_file(path), bpe.Codec(path), []
    make = codec.stem.make
    monkeypatch.setattr(codec.stem, "make", lambda word: encoded.append(word) or make(word))
    # Made up: marks that merge with those before them, contractions, special tokens and letters beyond ASCII.
    texts = ["river River, RIVER. river!", "river)., it's. IT'S <|endoftext|>. <|ENDOFTEXT|>. Über. über, 漢字. x2. ..., a.b."]
    for text, ids in zip(texts, bpe.encode_texts(pa.array(texts), codec)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded[:4] == [b"river", b",", b".", b"!"] and encoded.count(b"river") == 1
