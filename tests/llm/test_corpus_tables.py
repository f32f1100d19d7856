"""Corpus operators that work by joins and higher-order functions, against plain versions on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerostar.llm import backoff, imatch, licenses, preferences, queries, sharding

WORDS = "river stone cloud amber field north quiet lantern copper maple".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and repeated texts, a null id, a repeated row, and columns named as the operators' own."""
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, "MIT License. Mit LICENSE", "x", 1), (4, prose(1, 50), None, None),
            (5, prose(1, 50), "y", 2), (5, prose(1, 50), "y", 2), (None, "Apache\nlicense é", "z", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, shard int")


# Texts that name licences here are made up for the tests.
LICENSED = [
    "This work is licensed under the GNU General Public License, version 3.", "CC BY-NC 4.0 and CC BY",
    "the mit\tlicense; MIT-License! mit éclicense", "K license apache license", "apache  apache license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "gnu general public", "",
    "MİT license", "source and binary forms 12 cc_by",
    "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "We read and write binary forms of the tax return",
]


def test_license_phrases_match_a_plain_version(spark):
    found = licenses.scan(spark.createDataFrame(enumerate(LICENSED), "doc_id long, text string")).collect()
    for row in found:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), LICENSED[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        starts = [(k, n.label) for n in licenses.NAMES for k in range(len(words))
                  if words[k:k + len(n.key.split())] == n.key.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(starts))
        assert row["first_word"] == min((k for k, _ in starts), default=None)
        assert row["last_word"] == max((k for k, _ in starts), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in starts}))
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")}
    labels = {r["doc_id"]: (r["labels"], r["score"]) for r in found}
    assert labels[1][0] == "cc-by,cc-by-nc" and labels[5][0] == "mit" and labels[9][0] == "cc-by"
    assert labels[10][0] == "bsd" and labels[11] == labels[7] == ("", 0.0)
    assert 0 < labels[0][1] < 1 and labels[5][1] == pytest.approx(1.0, abs=1e-5)


def test_license_notices_match_a_plain_version(spark):
    random = np.random.default_rng(6)
    notices = licenses.NAMES + licenses.NOTICES
    texts = []
    for k in range(120):  # notices with some words lost or changed, between other words
        parts = [prose([k, 1], 5).split()]
        for notice in random.choice(len(notices), 2):
            words = notices[notice].text.split()
            parts += [[w if random.random() > k / 400 else "other" for w in words], prose([k, 2], 3).split()]
        texts.append([w for part in parts for w in part])
    held = {w: sum(w in t for t in texts) for n in notices for w in n.text.split()}
    weight = {w: np.log((len(texts) + 1) / (c + 1)) + 1e-6 for w, c in held.items()}
    found = licenses.scan(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    seen = {r["doc_id"]: r["labels"] for r in found.collect()}
    for k, text in enumerate(texts):
        expected = set()
        for n in notices:
            words, key = n.text.split(), n.key.split()
            first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            rare = [(i, w) for i, w in enumerate(words) if w not in licenses.COMMON]
            for at in range(len(text)):
                if text[at:at + len(key)] == key:
                    stand = sum(weight[w] for i, w in rare
                                if 0 <= at + i - first < len(text) and text[at + i - first] == w)
                    if stand >= licenses.LEAST_SHARE * sum(weight[w] for _, w in rare):
                        expected.add(n.label)
        assert seen[k] == ",".join(sorted(expected))


def test_license_phrases_repeated_many_times(spark):
    text = "mit license " * 8000
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (8000, 0, 15998, "mit")


def test_license_scan_takes_odd_rows(spark, odd_docs):
    found = {r["doc_id"]: r["base_labels"] for r in licenses.scan(odd_docs).collect()}
    assert found == {1: "", 2: "", 3: "mit", 4: "", 5: "", None: "apache"}
    assert licenses.scan(odd_docs.limit(0)).count() == 0


def test_shards_fit_and_split_only_where_needed(spark):
    docs = spark.createDataFrame([(k, prose(k, 1 + k % 90)) for k in range(4000)], "doc_id long, text string")
    limit = 20_000
    rows = sharding.assign(docs, limit).toPandas()
    sizes = rows.groupby("shard")["bytes"].sum()
    assert len(rows) == 4000 and (sizes <= limit).all() and len(sizes) > 50
    assert (rows.groupby("shard")["shard_bytes"].first() == sizes).all()
    for shard in sizes.index:  # the parent of every shard is too large
        assert sizes[sizes.index.str.startswith(shard[:-1])].sum() > limit
    assert {*sharding.assign(docs, 10 ** 9).toPandas()["shard"]} == {"all"}


def test_a_document_beyond_the_limit_has_a_shard_of_its_own(spark):
    docs = spark.createDataFrame([(k, "x" * (500 if k == 3 else 10)) for k in range(40)], "doc_id long, text string")
    rows = sharding.assign(docs, 100).toPandas()
    assert rows.groupby("shard")["doc_id"].apply(set)[rows.set_index("doc_id")["shard"][3]] == {3}


def test_shards_take_odd_rows_and_are_written(spark, odd_docs, tmp_path):
    assert sharding.assign(odd_docs, 50).count() == odd_docs.count()
    assert sharding.assign(odd_docs.limit(0)).count() == 0
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), 50)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == odd_docs.count()


def test_shard_report_comes_from_files_that_hold_all_texts(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_shards(spark, scratch)
    files = found.inputFiles()
    assert files and all("/shard=" in f for f in files)
    assert sorted(map(str, spark.read.parquet(*files).select("text").collect())) == sorted(map(str, odd_docs.select("text").collect()))
    sharding.write_shards(odd_docs, f"{scratch}/shards", 50)
    written = sharding.read_shards(spark, f"{scratch}/shards", odd_docs.schema)
    assert sorted(map(str, written.collect())) == sorted(map(str, sharding.assign(odd_docs, 50).collect()))


def many_words():
    """300,000 words, many of them numbers that occur once or a few times."""
    numbers = np.random.default_rng(3).zipf(1.3, (300, 1000)) % 10 ** 9
    return [" ".join(map(str, row)) for row in numbers] + [" ".join(map(str, numbers[0, 300:800]))]


@pytest.mark.parametrize("texts, least_share", [
    ([prose(k, 3 + k) for k in range(30)] + ["", None, "river"], backoff.LEAST_SHARE),
    ([prose(k, 3 + k) for k in range(30)] + ["", None, "river"], 0.095),
    ([prose(k, 3 + k) for k in range(30)] + ["", None, "river"], 1.0),
    (many_words(), 1e-5),
], ids=["common words", "common and rare words", "rare words", "many words"])
def test_pair_scores_match_a_plain_version(spark, texts, least_share):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [["<s>", *(t or "").split(), "</s>"] for t in texts]
    pairs = [Counter(zip(w, w[1:])) for w in words]
    of_all, single = sum(pairs, Counter()), Counter(w for t in words for w in t)
    total = sum(single.values())
    found = backoff.score(docs, least_share).collect()
    assert len(found) == len(texts)
    for row in found:
        own = pairs[row["doc_id"]]
        expected = sum(n * (math.log((of_all[p] - n) / single[p[0]]) if of_all[p] > n
                            else math.log(0.4 * single[p[1]] / total)) for p, n in own.items())
        assert row["n_pairs"] == sum(own.values()) and row["log_score"] == pytest.approx(expected)


def test_pair_scores_take_odd_rows(spark, odd_docs):
    assert backoff.score(odd_docs).count() == 6
    assert backoff.score(odd_docs.limit(0)).count() == 0


def test_fingerprints_agree_for_equal_texts_and_in_part_for_shared_halves(spark):
    random = np.random.default_rng(2)
    terms = [f"t{k}" for k in range(3000)]
    texts = [" ".join(random.choice(terms, 120)) for _ in range(300)]
    halves = [" ".join(a.split()[:60] + b.split()[:60]) for a, b in zip(texts, texts[1:] + texts[:1])]
    rows = list(enumerate(texts + halves + texts[:5]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = imatch.lexicon(docs)
    found = [r["fingerprint"] for r in imatch.add_fingerprints(docs, lexicon).orderBy("doc_id").collect()]
    assert found[600:] == found[:5]
    pairs = spark.createDataFrame([(found[k], found[300 + k], found[(k + 7) % 300]) for k in range(300)], "a string, b string, c string")
    near, far = pairs.agg(F.avg(imatch.likeness("a", "b")), F.avg(imatch.likeness("a", "c"))).first()
    assert near > 0.2 and far < 0.03


def test_a_hash_covers_all_terms_of_its_subset_and_no_others():
    terms = [f"word{k}" for k in range(400)]
    _, hashes = imatch.distinct_terms(pa.array([" ".join(terms)]))
    name = {int(imatch.distinct_terms(pa.array([t]))[1][0]): t for t in terms}
    split = lambda text: np.frombuffer(bytes.fromhex(imatch.fingerprints(pa.array([text]), np.sort(hashes))[0]), np.uint8)
    whole = split(" ".join(terms) + " unknown")
    subsets = [{name[int(h)] for h in hashes[inside]} for draw in range(imatch.DRAWS) for inside in imatch.members(hashes, draw)]
    assert 150 < len(subsets[0]) < 250 and len(set(map(frozenset, subsets))) > 50
    assert (whole > 0).tolist() == [bool(s) for s in subsets]
    for gone in terms[::40]:
        changed = split(" ".join(t for t in reversed(terms) if t != gone)) != whole
        touched = np.array([gone in s for s in subsets])
        assert not (changed & ~touched).any() and changed.sum() >= touched.sum() - 2  # one hash in 255 agrees by chance


def test_likeness_matches_a_plain_count(spark):
    random = np.random.default_rng(8)
    rows = [tuple("".join(f"{v:02x}" for v in random.integers(0, 3, imatch.SUBSETS)) for _ in "ab") for _ in range(50)]
    rows += [("00" * imatch.SUBSETS,) * 2, ("00" * imatch.SUBSETS, "01" * imatch.SUBSETS)]
    for a, b, found in spark.createDataFrame(rows, "a string, b string").select("a", "b", imatch.likeness("a", "b")).collect():
        same = sum(x == y > 0 for x, y in zip(bytes.fromhex(a), bytes.fromhex(b)))
        assert found == pytest.approx(1.0 if a == b else 1 - 2 ** (-same / imatch.DRAWS))


def test_lexicon_holds_exactly_the_terms_within_the_band(spark):
    docs = spark.createDataFrame([("common " + ("mid" if k % 10 == 0 else "") + f" rare{k}",) for k in range(400)], "text string")
    _, mid = imatch.distinct_terms(pa.array(["Mid"]))
    assert imatch.lexicon(docs, (1.0, 5.0)).tolist() == mid.tolist()


def test_fingerprints_take_odd_rows(spark, odd_docs):
    lexicon = imatch.lexicon(odd_docs)
    found = {r["doc_id"]: r["fingerprint"] for r in imatch.add_fingerprints(odd_docs, lexicon).collect()}
    assert found[1] == found[2] == "0" * 198 and found[4] == found[5] != found[3]
    assert len(imatch.lexicon(odd_docs.limit(0))) == 0


PAIRS = "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def test_preference_pairs_share_one_prompt_and_mask_all_but_answers(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Which way is north?"), ("assistant", "Toward the pole."), ("assistant", "No idea é")
    rows = [(1, [ask, good], [ask, bad], "old"), (2, [ask, good, ask, bad], [ask, good], ""), (3, [ask], [ask], None),
            (4, None, [bad], None), (5, [(None, None), good], [(None, None), bad], None), (6, [], [], None)]
    found = {r["id"]: r for r in preferences.format_pairs(spark.createDataFrame(rows, PAIRS)).collect()}
    assert [found[k]["shared_turns"] for k in range(1, 7)] == [1, 2, 1, 0, 1, 0]
    assert found[1]["prompt"] == "<|user|>\nWhich way is north?\n<|end|>\n"
    learnt = lambda r, side: [r[f"{side}_completion"][s["start"]:s["stop"]] for s in r[f"{side}_spans"]]
    assert learnt(found[1], "chosen") == ["Toward the pole.\n<|end|>\n"]
    assert learnt(found[1], "rejected") == ["No idea é\n<|end|>\n"]
    assert learnt(found[2], "chosen") == ["No idea é\n<|end|>\n"] and found[2]["rejected_completion"] == ""
    assert found[3]["chosen_completion"] == found[3]["rejected_completion"] == ""
    assert learnt(found[4], "rejected") == ["No idea é\n<|end|>\n"]
