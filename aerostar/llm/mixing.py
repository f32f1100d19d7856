"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source has a target: its weight's share of all words, at most a few times what
it holds.  Whole copies of the source fill most of the target.  The rest comes from the
documents whose hash lies below a threshold, found from histograms of words by hash
range: the range in which the budget runs out is split again until it holds about one
document.  Only histograms are shuffled, and the same rows always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
LEVELS = 3
LEVEL_BITS = 12


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place() -> Column:
    """A document's fixed place among 2^36, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * LEVEL_BITS)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) for each source of (source, size).

    Sources in code-point order, null last, take the weights in turn.  They share all
    words by weight; a source stops at ``most`` times its own size and the others share
    the excess.  The common level (words per weight) that this ends at is the highest
    level that results from capping the sources that fill up first.  These windows hold
    one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(0))
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - before("cap"))
                        / (F.sum("weight").over(everything) - before("weight")))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets with ``copies`` (whole copies of the source) and ``threshold`` (places below it give one more copy),
    from (source, size, place)."""
    state = cut_lineage(targets(sizes, weights, most)
                        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
                        .withColumn("threshold", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        below = (LEVELS - level) * LEVEL_BITS
        bucket = F.shiftright("place", below)
        inside = sizes.alias("s").join(state.select(F.col("source").alias("of"), "threshold", "budget"),
                                       F.col("source").eqNullSafe(F.col("of")))
        words = (inside.where(F.shiftright("place", below + LEVEL_BITS) == F.col("threshold"))
                 .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"),
                                                                F.first("budget").alias("budget")))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (words.withColumn("left", F.col("budget") - up_to + F.col("words"))
                .where("left >= 0 and left < words").groupBy("source").agg(F.min_by("bucket", "bucket").alias("bucket"),
                                                                          F.min_by("left", "bucket").alias("left"),
                                                                          F.min_by("words", "bucket").alias("words")))
        last = F.when(F.lit(level == LEVELS) & (F.col("left") * 2 > F.col("words")), 1).otherwise(0)
        found = edge.select(F.col("source").alias("of"), (F.col("bucket") + last).alias("found"), "left")
        state = cut_lineage(
            state.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("threshold", F.coalesce("found", F.shiftleft("threshold", LEVEL_BITS)))
            .withColumn("budget", F.coalesce("left", F.lit(0.0))).drop("of", "found", "left"))
    return state.drop("budget")


def _planned(rows: DataFrame, plan: DataFrame, place: Column) -> DataFrame:
    """Add ``taken_copies`` and the plan's columns to rows with a source."""
    plan = plan.withColumnRenamed("source", "__of")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("__of")), "left").drop("__of")
            .withColumn("taken_copies", F.col("copies") + (place < F.col("threshold")).cast("long")))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place) of every document, written once."""
    return cut_lineage(docs.select("doc_id", "source", word_count().alias("size"), place().alias("place")))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of (doc_id, source, text).

    A null text has size 0, and null is a source of its own.  Equal rows share their
    place and are taken together.
    """
    sizes = measured(docs)
    return _planned(sizes, plan(sizes, weights, most), F.col("place")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns only."""
    chosen = plan(measured(docs), weights, most).select("source", "copies", "threshold")
    renamed = docs.select(F.struct(*docs.columns).alias("row"), "source", place().alias("place"))
    taken = _planned(renamed, chosen, F.col("place")).where("taken_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int")))).select("row.*")
