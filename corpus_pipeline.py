"""Prepare a text corpus for training: filter, remove near-duplicates, mix the sources and encode.

Each stage takes (spark, docs, data folder) and returns the documents that go on; the
last returns each document's token ids with digests of ids and decoded text.  Labelled
documents for fitting come from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import bpe, mixing, quality_model, quality_rules, simhash
from aerostar.llm.queries import held_out, table, token_digests, tokenizer_path
from aerostar.session import cut_lineage


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    weights = quality_model.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"),
                                  allowed=~held_out())
    return quality_model.score(docs, weights, "__score").where("__score >= 0.3").select(*docs.columns)


def pass_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or that the isolation forest finds unusual."""
    forest = quality_rules.fit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, forest).where("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop and repeat documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    found = bpe.encode_decode(docs.select("doc_id", "text"), tokenizer_path()).drop("text")
    return token_digests(found.withColumn("token_ids", F.col("ids")))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", pass_rules),
    ("near-duplicates", one_of_each),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one starts."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
