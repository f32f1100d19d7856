"""Licence scans with a positional index of licence words.

The index lists, for each word, the notices that hold it and where.  A text is reduced to
the places of indexed words.  Its rarest ones say which notices may stand in it at all;
each place of a word then votes for the position at which such a notice would begin.
A position counts if every word of the notice's key phrase voted for it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.session import cut_lineage


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words, with the phrase in it that a file must hold."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
NAMES = [
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
]
#: Names of related licences, then sentences of common notices.
NOTICES = [
    Notice("agpl", "gnu affero general public license", "gnu affero general public license"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "binary forms"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "hereby granted free"),
    Notice("mit", "released under the mit license", "mit license"),
]
#: Share of a notice's word weights that must stand in place for its label.
LEAST_SHARE = 0.6
#: Too common to be worth a place in the index; no key phrase holds one.
COMMON = {"a", "and", "any", "are", "in", "is", "of", "or", "the", "to", "under", "use", "with"}
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _indexed(notice: Notice) -> list[tuple[int, str]]:
    return [(k, w) for k, w in enumerate(notice.text.split()) if w not in COMMON]


def word_places(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places): where in each text the indexed words stand, as (at, word) in order."""
    vocabulary = sorted({w for n in NAMES + NOTICES for _, w in _indexed(n)})
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    placed = F.transform("words", lambda w, k: F.struct(k.alias("at"), F.lower(w).alias("word"),
                                                        F.octet_length(w).alias("bytes")))
    # Lower-casing turns a few other letters into ASCII ones, which changes their length.
    known = F.filter(placed, lambda p: p["word"].isin(vocabulary) & (F.octet_length(p["word"]) == p["bytes"]))
    return docs.select("doc_id", words.alias("words")).select("doc_id", F.size("words").cast("long").alias("n_words"),
                                                              known.alias("places"))


def rarity(places: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each indexed word over the whole corpus; words never seen are rarest."""
    texts = places.count()
    seen = places.select(F.explode(F.array_distinct("places.word")).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in seen}
    return {w: log((texts + 1) / (counts.get(w, 0) + 1)) + 1e-6 for n in NAMES + NOTICES for _, w in _indexed(n)}


def postings(idf: dict[str, float]) -> list[tuple]:
    """(word, notice, label, named, offset, share, in_key, key_words, lead) for each indexed word of each notice.

    ``offset`` counts from the key phrase's first word; ``share`` is the word's part of the
    notice's weight in millionths; ``lead`` is the key phrase's rarest word.
    """
    rows = []
    for number, notice in enumerate(NAMES + NOTICES):
        key, words = notice.key.split(), _indexed(notice)
        first, weight = notice.text[:notice.text.index(notice.key)].count(" "), sum(idf[w] for _, w in words)
        lead = max(key, key=lambda w: (idf[w], w))
        rows += [(w, number, notice.label, number < len(NAMES), at - first, round(1e6 * idf[w] / weight),
                  int(0 <= at - first < len(key)), len(key), lead) for at, w in words]
    return rows


def _index(spark: SparkSession, idf: dict[str, float]) -> DataFrame:
    names = ["word", "notice", "label", "named", "offset", "share", "in_key", "key_words", "lead"]
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in postings(idf)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _standing(places: DataFrame, idf: dict[str, float]) -> DataFrame:
    """(row, notice, label, named, start, share): every place where a notice's whole key phrase stands."""
    index = _index(places.sparkSession, idf)
    leads = F.array(*(F.lit(w) for w in sorted({row[-1] for row in postings(idf)})))
    rare = F.array_intersect("places.word", leads)
    votes = (places.select("row", rare.alias("rare"), "places").where(F.size("rare") > 0)
             .select("row", "rare", F.inline("places")).join(F.broadcast(index), "word")
             .where(F.array_contains("rare", F.col("lead"))))
    return (votes.groupBy("row", "notice", "label", "named", "key_words", (F.col("at") - F.col("offset")).alias("start"))
            .agg(F.sum("share").alias("share"), F.sum("in_key").alias("found")).where("found = key_words"))


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` count and locate the phrases in NAMES, and
    ``base_labels`` names them; ``labels`` adds those of NOTICES of which enough stands in
    place.  ``score`` is the mean, over the notices of these labels whose key phrase stands,
    of how completely each stands in the text; 0 without labels.  Null and empty texts have
    no words.  Repeated rows and rows without an id are scanned each by itself.
    """
    places = cut_lineage(word_places(docs).withColumn("row", F.monotonically_increasing_id()))
    best = _standing(places, rarity(places)).groupBy("row", "notice", "label", "named").agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("first"), F.max("start").alias("last"),
        F.least(F.lit(1.0), F.max("share") / 1e6).alias("share"))
    enough = F.col("named") | (F.col("share") >= LEAST_SHARE)
    by_label = best.groupBy("row", "label").agg(
        F.sum(F.when(F.col("named"), F.col("n"))).alias("n"), F.min(F.when(F.col("named"), F.col("first"))).alias("first"),
        F.max(F.when(F.col("named"), F.col("last"))).alias("last"), F.max("named").alias("named"),
        F.max(enough).alias("enough"), F.array_sort(F.collect_list("share")).alias("shares")).where("enough")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = by_label.groupBy("row").agg(
        F.sum("n").alias("n_base"), F.min("first").alias("first_word"), F.max("last").alias("last_word"),
        joined(F.when(F.col("named"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.array_sort(F.flatten(F.collect_list("shares"))).alias("shares"))
    total = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b)
    return places.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ["base_labels", "labels"]),
        F.when(F.col("shares").isNull(), 0.0).otherwise(F.least(F.lit(1.0), total / F.size("shares"))).alias("score"))
