"""Declarative data-quality rules compiled to per-batch aggregates.

A suite is a list of ``Rule`` values.  Evaluating a suite over a table with a
``batch_no`` column runs one grouped aggregate for all simple rules and one
two-level aggregate per uniqueness rule, so thousands of batches are scored
by one Spark job and nothing loops over batches on the driver.

Semantics: ``not_null`` evaluates every row; the other kinds evaluate
non-NULL values only.  ``unexpected`` counts failing evaluated values (for
``unique``, every occurrence of a repeated value).  A rule succeeds when
nothing is unexpected, or, with ``mostly`` m, when nothing was evaluated or
the good share reaches m (compared in exact integer arithmetic).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["batch_no", "table_name", "rule", "evaluated", "unexpected", "success"]


@dataclass(frozen=True)
class Rule:
    kind: str              # not_null, unique, between, in_set, match_regex, not_match_regex
    column: str
    lo: float | None = None
    hi: float | None = None
    values: tuple = ()
    regex: str | None = None
    mostly: float | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


def not_null(c, mostly=None):
    return Rule("not_null", c, mostly=mostly)


def unique(c):
    return Rule("unique", c)


def between(c, lo=None, hi=None, mostly=None):
    return Rule("between", c, lo=lo, hi=hi, mostly=mostly)


def in_set(c, values):
    return Rule("in_set", c, values=tuple(values))


def match_regex(c, regex):
    return Rule("match_regex", c, regex=regex)


def not_match_regex(c, regex, mostly=None):
    return Rule("not_match_regex", c, regex=regex, mostly=mostly)


# Rule suites of the streamed batches.
SUITE_DIM_DATE = [
    *[not_null(c) for c in ["id_date", "Date", "Year", "Month", "Day", "Day_of_Year"]],
    unique("id_date"),
    between("Year", 1993, 2025), between("Month", 1, 12), between("Day", 1, 31), between("Day_of_Year", 1, 366),
    match_regex("Date", r"^\d{4}-\d{2}-\d{2}$"),
]
SUITE_DIM_SITE = [
    *[not_null(c) for c in ["AERONET_Site", "Latitude", "Longitude", "Elevation", "id_site"]],
    not_null("Country", 0.85), not_null("Continent", 0.85),
    unique("id_site"),
    between("Latitude", -90, 90), between("Longitude", -180, 180), between("Elevation", -400, 9000),
    not_match_regex("AERONET_Site", r"^\s*$"),
    not_match_regex("Country", r"^\s*$", 0.85), not_match_regex("Continent", r"^\s*$", 0.85),
]
SUITE_DIM_WAVELENGTH = [
    *[not_null(c) for c in ["id_wavelength", "Wavelength_nm", "Spectral_Band", "Sensitive_Aerosol"]],
    unique("id_wavelength"),
    between("Wavelength_nm", 300, 2000),
    in_set("Spectral_Band", ["UV", "VIS", "NIR"]),
    in_set("Sensitive_Aerosol", ["fine-sensitive", "balanced", "coarse-sensitive"]),
]
_MEASURES = [
    "temperature_2m_mean", "shortwave_radiation_sum", "relative_humidity_2m_mean", "wind_speed_10m_max",
    "wind_direction_10m_dominant", "et0_fao_evapotranspiration", "sunshine_duration",
]
SUITE_DIM_WEATHER = [
    *[not_null(c) for c in ["id_weather", "Date", "Latitude", "Longitude", *_MEASURES]],
    *[between(c, -500, 200000) for c in _MEASURES],
]
SUITE_FACT = [
    not_null("Fact_ID"), unique("Fact_ID"),
    *[not_null(c) for c in ["id_date", "id_wavelength", "id_site", "id_weather"]],
    in_set("Particle_type", ["fine", "coarse"]),
    between("AOD_Value", 0, None),
    not_null("Precipitable_Water", 0.99), between("Precipitable_Water", 0, None, 0.99),
    between("Angstrom_Exponent", 0, None),
    in_set("is_enriched", [0, 1]),
]
BATCH_SUITES = {
    "fact": SUITE_FACT,
    "dim_date": SUITE_DIM_DATE,
    "dim_site": SUITE_DIM_SITE,
    "dim_wavelength": SUITE_DIM_WAVELENGTH,
    "dim_weather": SUITE_DIM_WEATHER,
}

# The batch job's suite over the enriched fine-particle table.
SUITE_FINE_ENRICHED = [
    not_null("Fact_ID"), unique("Fact_ID"),
    *[not_null(c) for c in ["id_date", "id_wavelength", "id_site", "Date"]],
    between("Year", 1993, 2025), between("Month", 1, 12), between("Day", 1, 31), between("Day_of_Year", 1, 366),
    *[not_null(c) for c in ["AOD_Value", "Precipitable_Water", "Angstrom_Exponent", "Latitude", "Longitude",
                            "Elevation", "Wavelength_nm", *_MEASURES]],
    *[not_null(c) for c in ["Particle_type", "AERONET_Site", "Country", "Continent", "Spectral_Band",
                            "Sensitive_Aerosol"]],
]


def _bad(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "between":
        cond = F.lit(True)
        if rule.lo is not None:
            cond = cond & (c >= F.lit(rule.lo))
        if rule.hi is not None:
            cond = cond & (c <= F.lit(rule.hi))
        return c.isNotNull() & ~cond
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "match_regex":
        return c.isNotNull() & ~c.cast("string").rlike(rule.regex)
    if rule.kind == "not_match_regex":
        return c.isNotNull() & c.cast("string").rlike(rule.regex)
    raise ValueError(f"unknown rule kind {rule.kind}")


def _success(rule: Rule) -> Column:
    e, u = F.col("evaluated"), F.col("unexpected")
    if rule.mostly is None:
        return u == 0
    m = Fraction(str(rule.mostly)).limit_denominator(1_000_000)
    return (e == 0) | ((e - u) * F.lit(m.denominator) >= e * F.lit(m.numerator))


def evaluate(table: DataFrame, table_name: str, rules: list[Rule], by: str = "batch_no") -> DataFrame:
    """One row per (batch, rule): evaluated, unexpected and success.

    Batches without rows in ``table`` yield nothing.  Rows that come partitioned by
    ``by`` are not shuffled again, not even for rules on unique values.
    """
    aggs = []
    for i, r in enumerate(rules):
        rows, present = F.count(F.lit(1)), F.count(r.column)
        if r.kind == "not_null":
            evaluated, unexpected = rows, rows - present
        elif r.kind == "unique":
            copies = f"__copies{i}"
            table = table.withColumn(copies, F.count(r.column).over(Window.partitionBy(by, r.column)))
            evaluated, unexpected = present, F.count_if(F.col(copies) > 1)
        else:
            evaluated, unexpected = present, F.count_if(_bad(r))
        aggs += [evaluated.alias(f"e{i}"), unexpected.alias(f"u{i}")]
    cells = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"e{i}").cast("long").alias("evaluated"),
                 F.col(f"u{i}").cast("long").alias("unexpected"))
        for i, r in enumerate(rules)
    ])
    res = table.groupBy(by).agg(*aggs).select(by, F.inline(cells))
    by_name = {r.name: r for r in rules}
    success = F.lit(None).cast("boolean")
    for name, r in by_name.items():
        success = F.when(F.col("rule") == name, _success(r)).otherwise(success)
    return res.select(
        F.col(by).alias("batch_no") if by != "batch_no" else F.col("batch_no"),
        F.lit(table_name).alias("table_name"), "rule", "evaluated", "unexpected",
        success.alias("success"),
    )


def suite_scores(results: DataFrame, batches: DataFrame, suites: dict[str, list[Rule]]) -> DataFrame:
    """(batch_no, table_name, n_rules, n_passed, score); an empty table scores 1 with 0 rules."""
    per = results.groupBy("batch_no", "table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_rules"),
        F.count_if("success").cast("int").alias("n_passed"),
    )
    tables = F.array(*[F.lit(t) for t in suites])
    grid = batches.select("batch_no", F.explode(tables).alias("table_name"))
    return grid.join(per, ["batch_no", "table_name"], "left").select(
        "batch_no", "table_name",
        F.coalesce("n_rules", F.lit(0)).alias("n_rules"),
        F.coalesce("n_passed", F.lit(0)).alias("n_passed"),
        F.when(F.col("n_rules").isNull() | (F.col("n_rules") == 0), F.lit(1.0))
        .otherwise(F.col("n_passed") / F.col("n_rules")).alias("score"),
    )


def gate(scores: DataFrame, suites: dict[str, list[Rule]], threshold: float) -> DataFrame:
    """(batch_no, score, accepted): the unweighted mean of suite scores against ``threshold``.

    The decision is made in integers: every table score is scaled by the least
    common multiple of the suite sizes, so a mean exactly at the threshold is
    accepted regardless of floating-point summation order.
    """
    sizes = {t: len(r) for t, r in suites.items()}
    L = reduce(lcm, sizes.values(), 1)
    th = Fraction(str(threshold)).limit_denominator(1_000_000)
    term = F.lit(0)
    for t, n in sizes.items():
        term = F.when(F.col("table_name") == t, F.when(F.col("n_rules") == 0, F.lit(L))
                      .otherwise(F.col("n_passed") * F.lit(L // n))).otherwise(term)
    k = len(sizes)
    agg = scores.groupBy("batch_no").agg(
        F.avg("score").alias("score"),
        F.sum(term.cast("long")).alias("__num"),
    )
    # mean = num / (k * L) >= th  <=>  num * th.den >= th.num * k * L
    accepted = F.col("__num") * F.lit(th.denominator) >= F.lit(th.numerator * k * L)
    return agg.select("batch_no", "score", accepted.alias("accepted"))


def table_score(table: DataFrame, rules: list[Rule], threshold: float) -> DataFrame:
    """Score a whole table as one batch: n_rules, n_passed, score and passed (one row)."""
    res = evaluate(table.withColumn("__all", F.lit(0)), "table", rules, by="__all")
    n = len(rules)
    th = Fraction(str(threshold)).limit_denominator(1_000_000)
    agg = res.agg(F.count_if("success").cast("int").alias("n_passed"))
    return agg.select(
        F.lit(n).alias("n_rules"), "n_passed",
        (F.col("n_passed") / F.lit(n)).alias("score"),
        (F.col("n_passed") * F.lit(th.denominator) >= F.lit(th.numerator * n)).alias("passed"),
    )
