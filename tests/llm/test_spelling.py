"""Spelling variants, against a comparison of all pairs of made-up words."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from aerostar.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def words_of(text: str) -> list[str]:
    found = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [w for w in (re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found) if len(w) >= 7]


def changed(rng, word: str) -> str:
    k, letter = rng.integers(len(word) + 1), rng.choice([*"abeé"])
    return [word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:], word[:k] + word[k + 1:]][rng.integers(3)]


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice([*"abcdeé"], n)) for n in rng.integers(7, 14, 60)]
    words = {w: int(n) for w, n in zip(base, rng.integers(1, 3000, 60))}
    for _ in range(4):  # chains of variants, ever rarer
        words |= {v: max(1, words[w] // int(rng.integers(5, 20))) for w in [*words] if len(v := changed(rng, w)) >= 7
                  and v not in words}
    words |= {"a" * 300: 5, "a" * 299: 50, "a" * 301: 50}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in around.items()}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.group_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == {
        w: (form[w], root(w), n, len(around[w]), words.get(form[w])) for w, n in words.items()}
    assert sum(v is not None for v in form.values()) > 50 and form["a" * 300] == "a" * 299
    assert any(form[w] and form[form[w]] for w in words)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Wanderung wanderung, WANDERUNG!", "élèvera élèvera×Élèvera", None, "", "short words", "letters1letters",
             "abcdefg", "hijklmn", "漢字wanderungен wanderung", "wanderun"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").coalesce(1)
    want = Counter(w for t in texts for w in words_of(t))
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == want
    assert {r["word"] for r in spelling.spelling_variants(docs).collect()} == {w for w, n in want.items() if n > 1}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    text = "river élèvera 漢字 stone" * 50 + "x" * 300 + "漢" * 90
    batch = pa.RecordBatch.from_arrays([pa.array([text, "short"])], ["text"])
    parts = [bytes(data).decode() for _, data, _ in spelling.pieces(iter([batch]), 40)]
    assert "".join(parts) == text + "short" and len(parts) > 20
    letters = "[A-Za-zÀ-ÿ]+"
    assert [w for p in parts for w in re.findall(letters, p)] == re.findall(letters, text) + ["short"]
