"""Labels of documents, and bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_label(labels: DataFrame, label: str = "quality", allowed: Column | None = None) -> DataFrame:
    """One row (doc_id, label) for each labelled id.

    ``allowed`` limits which rows of ``labels`` may serve.  Rows without an id or
    a label are left out, and an id with contradicting labels counts once, with
    the larger.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if allowed is not None:
        labels = labels.where(allowed)
    return labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, label: str = "quality",
                    allowed: Column | None = None) -> DataFrame:
    """At most ``most`` documents with a label, as (doc_id, text, label): those whose ids hash lowest.

    Labels count as in ``one_label``.  The chosen ids are few enough to broadcast.
    """
    chosen = one_label(labels, label, allowed).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
