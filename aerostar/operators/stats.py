"""Distribution statistics that stay distributed.

Exact quantiles neither sort nor sample the values.  Rows are first reduced to
(group, value, count) with map-side partial aggregation.  A histogram then tells
which cells hold the wanted ranks; only the values in these cells are looked at
again, in finer cells, until so few are left that one task can rank them.  The
quantile is read at the interpolated position q * (n - 1), as pandas and Spark's
``percentile`` define it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.session import cut_lineage

#: Most distinct values of a histogram cell that are ranked in one task; larger cells are split.
MOST_RANKED = 500_000
#: Equal parts into which such a cell is split.
PARTS = 1024


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups..., value, cnt) over non-NULL values."""
    return df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))


def _first_cell(v: Column) -> Column:
    """Number of the histogram cell of a value: eighths of a power of two, in the values' order."""
    v = v.cast("double")
    size = F.least(F.abs(v), F.lit(1.7e308))
    return (F.when(F.isnan(v), 100_000).when(v == 0, 0)
            .otherwise(F.signum(v) * (F.floor(8 * (F.log2(size) + 1075)) + 1)).cast("long"))


def _wanted_ranks(qs: dict[str, float]) -> list[Column]:
    return [end(F.lit(q) * (F.col("n") - 1)) for q in qs.values() for end in (F.floor, F.ceil)]


def _ranked(counts: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """The values near the wanted quantiles with first rank ``r0``, last rank ``r1`` and their group's size ``n``."""
    keys = [*groups, "__at", "__cell"]
    rows = counts.select(*groups, value, "cnt", F.lit(None).cast("long").alias("n"), F.lit(0).cast("long").alias("__at"),
                         _first_cell(F.col(value)).alias("__cell"))
    while True:
        # A cell is known by the rank at which it begins, so cells of all rounds have the values' order.
        earlier = Window.partitionBy(*groups, "__at").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
        cells = rows.groupBy(*keys).agg(
            F.sum("cnt").alias("__size"), F.count(F.lit(1)).alias("__values"), F.max("n").alias("n"),
            F.min(value).cast("double").alias("__low"), F.max(value).cast("double").alias("__high"))
        cells = (cells.withColumn("__from", F.col("__at") + F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
                 .withColumn("n", F.coalesce("n", F.sum("__size").over(Window.partitionBy(*groups)))))
        inside = [(F.col("__from") <= r) & (r < F.col("__from") + F.col("__size")) for r in _wanted_ranks(qs)]
        held = cut_lineage(cells.where(F.greatest(*inside, F.lit(False))))
        found = held.select(*(F.col(k).alias(f"__of{k}") for k in keys), "__from", "__low", "__high",
                            F.col("n").alias("__n"))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"__of{k}"))
        rows = rows.join(found, same).select(*groups, value, "cnt", F.col("__n").alias("n"),
                                             F.col("__from").alias("__at"), "__low", "__high")
        if (held.agg(F.max("__values")).first()[0] or 0) <= MOST_RANKED:
            break
        part = (F.col(value) - F.col("__low")) / F.nullif(F.col("__high") - F.col("__low"), F.lit(0.0))
        rows = (rows.withColumn("__cell", F.coalesce(F.floor(part * PARTS), F.lit(0)).cast("long"))
                .drop("__low", "__high"))
    before = Window.partitionBy(*groups, "__at").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("r0", F.col("__at") + F.coalesce(F.sum("cnt").over(before), F.lit(0)))
            .withColumn("r1", F.col("r0") + F.col("cnt") - 1).select(*groups, value, "cnt", "r0", "r1", "n"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group: ``n`` and one column per entry of ``qs``, linearly interpolated."""
    counts = cut_lineage(value_counts(df, groups, value))
    return _quantiles_from_ranked(_ranked(counts, groups, value, qs), groups, value, qs)


def _quantiles_from_ranked(ranked: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    aggs = [F.max("n").alias("n")]
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("r0") <= lo) & (lo <= F.col("r1")), F.col(value))).alias(f"__{name}_lo"))
        aggs.append(F.max(F.when((F.col("r0") <= hi) & (hi <= F.col("r1")), F.col(value))).alias(f"__{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"__{name}_f"))
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [*groups, F.col("n").cast("long").alias("n")]
    for name in qs:
        lo_v, hi_v, frac = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_f")
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return out.select(*cols)


def _attach(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Join per-group figures back; a one-row figure table is broadcast."""
    return left.join(right, groups, "inner") if groups else left.crossJoin(F.broadcast(right))


def box_summary(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR (last value inside the fence) and outlier count."""
    vc = cut_lineage(value_counts(df, groups, value))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    q = _quantiles_from_ranked(_ranked(vc, groups, value, quartiles), groups, value, quartiles)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    fenced = v.between(F.col("q1") - reach, F.col("q3") + reach)
    return _attach(vc, q, groups).groupBy(*groups).agg(
        *(F.max(c).alias(c) for c in ["n", *quartiles]),
        F.min(F.when(fenced, v)).alias("lower_whisker"),
        F.max(F.when(fenced, v)).alias("upper_whisker"),
        F.sum(F.when(~fenced, F.col("cnt")).otherwise(0)).cast("long").alias("n_outliers"),
    )


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin over [lo, hi]; the maximum falls in the last bin; lo = hi gives 1."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((value - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
