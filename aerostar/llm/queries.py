"""The corpus operators applied to whole tables, each as ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import backoff, bpe, licenses, mixing, packing, quality_model, quality_rules, sharding, simhash, whitening
from aerostar.session import checkpoint_dir, remove_at_end


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out():
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it passes at 0.3."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model.train(docs, table(spark, data_dir, "labels"), allowed=~held_out())
    return quality_model.score(docs, weights, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    forest = quality_rules.fit(docs, table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, forest).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(found: DataFrame) -> DataFrame:
    """Replace token ids and decoded text by their number and SHA-256 digests."""
    return found.select(*(c for c in found.columns if c not in ("ids", "decoded")),
                        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's token ids and of the text that they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(bpe.encode_decode(docs, tokenizer_path()).drop("text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual every document's word pairs are in the rest of the corpus."""
    return backoff.score(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards for this session; every written document's shard, with the shard's size in bytes."""
    docs = table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/aerostar-shards/{uuid.uuid4().hex}"
    sharding.write_shards(docs, folder)
    remove_at_end(spark, folder)
    return sharding.read_shards(spark, folder, docs.schema)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and where."""
    return licenses.scan(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four directions of largest variance, one row for each."""
    found = whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("k")].alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document's token ids stand in training sequences, with a checksum of each."""
    found = packing.pack(table(spark, data_dir, "documents"), tokenizer_path())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
