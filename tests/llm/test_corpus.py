"""Corpus operators on small made-up texts: brute-force versions, exact round trips and odd rows."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from aerostar.llm import bpe, mixing, quality_model, quality_rules, simhash
from aerostar.llm.components import components
from aerostar.llm.words import hash_words, utf8

WORDS = "river stone cloud amber field north quiet lantern copper maple".split()
SCHEMA = "doc_id long, text string, source string, score double, kept string, place int"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, long and repeated texts, a null id, a repeated row, and columns named as the operators' own."""
    rows = [(1, None, "a", 1.0, "x", 1), (2, "", "a", 1.0, "x", 1), (3, " \n\t", None, None, None, None),
            (4, prose(1, 60), "b", 2.0, "y", 2), (5, prose(1, 60), "b", 2.0, "y", 2),
            (6, prose(2, 30_000), "b", 2.0, "y", 2), (6, prose(2, 30_000), "b", 2.0, "y", 2),
            (None, prose(3, 40), "c", 0.0, "z", 3), (7, "Ünï 'tis café <|endoftext|>x", "c", 0.0, "z", 3)]
    return spark.createDataFrame(rows, SCHEMA)


texts = st.lists(st.text(alphabet="ab É!\n#|\t", max_size=60), max_size=6)


@given(texts)
@settings(max_examples=60, deadline=None)
def test_word_hashes_are_equal_only_for_equal_words(found):
    words = hash_words(pa.array(found, pa.string()))
    plain = [(k, w) for k, t in enumerate(found) for w in re.findall(r"[^\x20\x09-\x0D]+", t)]
    assert [k for k, _ in plain] == words.text_of.tolist()
    assert len({w for _, w in plain}) == len(set(words.hashes.tolist())) == len({*zip(words.hashes.tolist(), [w for _, w in plain])})


@given(texts)
@settings(max_examples=60, deadline=None)
def test_rule_counts_match_a_plain_version(found):
    counts = quality_rules.measure(pa.array(found, pa.string()))
    for k, text in enumerate(found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(repeated)]
        assert [counts[c][k] for c in quality_rules.COUNTS] == expected


def test_repeated_windows_are_counted_from_the_first():
    text = " ".join(WORDS[:8] + ["gap"] + WORDS[:9])
    assert quality_rules.measure(pa.array([text]))["n_repeat_words"][0] == 16


def labelled(spark, docs, bad):
    return docs.select("doc_id", F.when(bad, 0).otherwise(1).alias("quality")).where("doc_id is not null")


def test_classifier_separates_held_out_rows(spark):
    rows = [(k, " ".join(w + ("!!" if k % 4 == 0 else "") for w in prose(k, 40).split())) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = labelled(spark, docs, F.col("doc_id") % 4 == 0)
    weights = quality_model.train(docs, labels, allowed=F.col("doc_id") < 300)
    held = quality_model.score(docs, weights).where("doc_id >= 300").collect()
    assert all((r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in held)


def test_classifier_takes_odd_rows_and_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    out = quality_model.score(odd_docs, quality_model.train(odd_docs, labels), "score")
    assert {r["score"] for r in out.collect()} == {0.5} and sorted(out.columns) == sorted(odd_docs.columns)
    assert quality_model.score(odd_docs.limit(0), np.zeros(17)).count() == 0


def test_forest_rejects_unusual_texts_and_keeps_good_ones(spark):
    rows = [(k, " ".join(w + ("$$$" if k % 10 == 0 else "") for turn in range(4)
                         for w in np.random.default_rng([k, turn]).permutation(WORDS))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    forest = quality_rules.fit(docs, labelled(spark, docs, F.col("doc_id") % 10 == 0))
    assert all(r["kept"] == (r["doc_id"] % 10 != 0) for r in quality_rules.judge(docs, forest).collect())


def test_forest_path_lengths_match_a_plain_walk():
    x = np.random.default_rng(8).random((300, 6)) / 4
    forest = quality_rules.grow(x, trees=20, rows=64)
    for row in np.random.default_rng(9).random((20, 6)):
        paths = []
        for node in forest.roots:
            while forest.child[node, 0] != node:
                node = forest.child[node, int(row[forest.feature[node]] >= forest.split[node])]
            paths.append(forest.length[node])
        assert forest.anomaly(row[None])[0] == pytest.approx(2 ** (-np.mean(paths) / forest.usual))


def test_forest_counts_every_labelled_document(spark):
    rows = [(k, " ".join(WORDS) + " " + " ".join(WORDS[::-1])) for k in range(21_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    held = []
    prune = quality_rules.prune
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "prune", lambda forest, counts: held.append(counts.sum()) or prune(forest, counts))
        assert quality_rules.fit(docs, labelled(spark, docs, F.lit(False))) is not None
    assert held == [21_000 * quality_rules.TREES]


def test_forest_knows_kinds_of_junk_that_no_label_showed(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01/"
    docs, labels = (spark.read.parquet(f"{data}{name}.parquet") for name in ("documents", "labels"))
    forest = quality_rules.fit(docs, labels)
    letters, random = list("abcdefghijklmnop"), np.random.default_rng(1)
    advert = "\n".join(f"{prose([5, k], 12)}\nBuy it in our shop" for k in range(20))  # made up for the test
    junk = [advert, " ".join(random.choice(letters, 300)),
            " ".join("".join(random.choice(letters, 200)) for _ in range(60))]
    found = quality_rules.judge(spark.createDataFrame([(t,) for t in junk], "text string"), forest)
    assert [(r["base_failed"], r["kept"]) for r in found.collect()] == [(False, False)] * 3
    good = quality_rules.judge(docs.join(labels.where("quality = 1"), "doc_id"), forest).where("not base_failed")
    assert good.where("kept").count() >= 0.98 * good.count()


def test_rules_take_odd_rows(spark, odd_docs):
    forest = quality_rules.fit(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    kept = quality_rules.judge(odd_docs, forest).where("kept").select("doc_id").collect()
    assert forest is None and {r[0] for r in kept} == {4, 5, 6, None}


def test_fingerprint_matches_a_plain_version():
    for text in [prose(5, 50), "One  Two", "É É é\nA b", "", None]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


@pytest.mark.parametrize("group_rows", [64, 4096])
def test_links_join_exactly_what_lies_within_the_radius(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(4)
    values = list(random.integers(0, 2 ** 64, 500, np.uint64))
    for _ in range(1500):
        flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, random.integers(1, 6)).astype(np.uint64))
        values.append(values[random.integers(len(values))] ^ flips)
    values = np.unique(np.array(values, np.uint64))
    root = np.arange(len(values))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        if (least == root).all():
            break
        root = least
    found = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    groups = {r["node"]: r["root"] for r in components(simhash.links(found)).collect()}
    mine = [groups.get(v, v) for v in values.view(np.int64).tolist()]
    assert len(set(zip(mine, root.tolist()))) == len(set(mine)) == len(set(root.tolist()))


def test_components_of_a_long_chain_a_star_and_no_links(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_near_duplicates_take_odd_rows(spark, odd_docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 5, 6)] == [1, 1, 1, 4, 4, 6]
    kept = simhash.drop_near_duplicates(odd_docs)
    assert sorted(r[0] or 0 for r in kept.select("doc_id").collect()) == [0, 1, 4, 6, 7]
    assert kept.columns == odd_docs.columns
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, rest = {}, sum(sizes.values())
    while True:
        level = (rest - sum(full.values())) / max(sum(w for s, w in weight.items() if s not in full), 1)
        over = {s: most * sizes[s] for s in sizes if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: full.get(s, weight[s] * level) for s in sizes}
        full |= over


def test_mix_reaches_its_targets(spark):
    random = np.random.default_rng(1)
    rows = [(k, prose(k, random.integers(1, 40)), ["small", "big", "mid", None][int(k % 100 > 2) + (k % 100 > 60) + (k % 100 > 80)])
            for k in range(3000)]
    found = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    found["source"] = [rows[k][2] or "none" for k in found["doc_id"]]
    got = found.groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    expected = fair_targets({None if s == "none" else s: n for s, n in got["size"].items()})
    assert (got["size"] == got["source_size"]).all() and (found["taken"] <= 3 * found["size"]).all()
    for source, row in got.iterrows():
        assert row["target"] == pytest.approx(expected[None if source == "none" else source])
        assert abs(row["taken"] - row["target"]) <= 40


def test_mixed_documents_repeat_as_reported(spark, odd_docs):
    assert mixing.mix_report(odd_docs).count() == odd_docs.count()
    rows = spark.createDataFrame([(k, prose(k, 10), f"s{k % 3}") for k in range(300)], "doc_id long, text string, source string")
    taken = mixing.mix_report(rows).agg(F.sum("taken")).first()[0]
    mixed = mixing.mix_documents(rows)
    assert mixed.columns == rows.columns and mixed.agg(F.sum(mixing.word_count())).first()[0] == taken
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.no_padding()
    plain.no_truncation()
    return bpe.codec(path), plain


@given(st.lists(st.text(max_size=400) | st.text(alphabet="the ing'ś E9\n<|>", max_size=900), max_size=4))
@settings(max_examples=150, deadline=None)
def test_chunked_encoding_equals_the_librarys(tokenizer, found):
    own, plain = tokenizer
    for text, ids in zip(found, bpe.encode_texts(pa.array(found, pa.string()), own)):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == plain.decode(expected, skip_special_tokens=False)


def test_shared_passages_fall_into_equal_chunks(tokenizer):
    passage = prose(9, 400)
    ends = bpe.chunk_ends(*utf8(pa.array(["x " + passage, "another start " + passage])))
    assert len(ends) > 6
    first, second = ends[ends <= len(passage) + 2], ends[ends > len(passage) + 2]
    shift = len("x " + passage) + len("another start ") - 2
    assert len(set(first + shift) & set(second)) >= len(first) - 1


def test_encoding_takes_odd_rows(tokenizer, odd_docs):
    own, plain = tokenizer
    out = bpe.encode_decode(odd_docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    for row in out:
        expected = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == expected
