"""The corpus pipeline, whole and stage by stage, over the small tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerostar.llm.simhash import near_duplicates

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.001"


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """The documents before the first stage and after every stage but the last."""
    found = [spark.read.parquet(f"{DATA}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path_factory.mktemp("stage") / "docs")
        stage(spark, found[-1], DATA).write.parquet(path)
        found.append(spark.read.parquet(path))
    return found


def test_stages_keep_the_columns_and_only_given_documents(kept):
    for before, after in zip(kept, kept[1:]):
        assert after.columns == before.columns
        assert after.join(before, "doc_id", "left_anti").count() == 0


def test_filters_drop_bad_documents_and_keep_good_ones(spark, kept):
    labels = spark.read.parquet(f"{DATA}/labels.parquet").where("quality is not null")
    rates = [kept[k].join(labels, "doc_id").groupBy("quality").count().collect() for k in (0, 2)]
    before, after = ({r["quality"]: r["count"] for r in found} for found in rates)
    assert after.get(0, 0) <= 0.1 * before[0] and after[1] >= 0.9 * before[1]


def test_one_document_of_each_near_duplicate_group_stays(kept):
    groups = near_duplicates(kept[2]).select("component_id").distinct().count()
    assert kept[3].count() == groups


def test_whole_run_encodes_what_the_mix_took(spark, kept):
    tokens = corpus_pipeline.run(spark, DATA)
    counts = [{r["doc_id"]: r["count"] for r in df.groupBy("doc_id").count().collect()} for df in (tokens, kept[-1])]
    assert counts[0] == counts[1]
    assert tokens.where(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0
