"""Distributed exact quantiles and box summaries against numpy."""

import numpy as np
import pytest

from aerostar.operators import stats
from aerostar.operators.stats import box_summary, equal_width_bin, exact_quantiles
from pyspark.sql import functions as F


def test_p90_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10)], "x double")
    assert abs(exact_quantiles(df, [], "x", {"p90": 0.9}).first()["p90"] - 7.6) < 1e-12


def test_quantiles_match_numpy_with_repeats(spark):
    rnd = np.random.default_rng(3)
    vals = np.round(rnd.gamma(2.0, 0.2, 4000), 3)
    groups = rnd.integers(0, 3, 4000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g long, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"q1": .25, "med": .5, "p90": .9}).collect()}
    for g in range(3):
        v = vals[groups == g]
        assert got[g]["n"] == len(v)
        for name, q in (("q1", .25), ("med", .5), ("p90", .9)):
            assert abs(got[g][name] - np.quantile(v, q)) < 1e-9


@pytest.mark.parametrize("most", [1, 20])
def test_large_cells_are_split_until_the_quantile_is_exact(spark, monkeypatch, most):
    monkeypatch.setattr(stats, "MOST_RANKED", most)
    monkeypatch.setattr(stats, "PARTS", 16)
    rnd = np.random.default_rng(4)
    groups = {"near": 1 + rnd.random(3000) / 1e6, "signs": rnd.normal(0, 1, 3000), None: np.repeat([0.0, 2.0], 50),
              "wide": np.concatenate([-10.0 ** rnd.uniform(-300, 300, 500), 10.0 ** rnd.uniform(-300, 300, 501)])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, x double")
    qs = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    assert {*got} == {*groups}
    for g, values in groups.items():
        assert [got[g][name] for name in qs] == pytest.approx([np.quantile(values, q) for q in qs.values()], rel=1e-12)


def test_quantiles_of_no_rows(spark):
    empty = spark.createDataFrame([], "g string, x double")
    assert exact_quantiles(empty, ["g"], "x", {"p90": 0.9}).count() == 0
    assert exact_quantiles(empty, [], "x", {"p90": 0.9}).first()["p90"] is None


def test_box_summary_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, -50.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, x double")
    r = box_summary(df, ["g"], "x").first()
    q1, q3 = np.quantile(vals, .25), np.quantile(vals, .75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert (r["n"], r["q1"], r["q3"]) == (7, q1, q3)
    assert (r["lower_whisker"], r["upper_whisker"]) == (min(inside), max(inside))
    assert r["n_outliers"] == 2


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    b = equal_width_bin(F.col("x"), F.lit(0.0), F.lit(10.0), 4)
    assert [r[0] for r in df.select(b).collect()] == [1, 3, 4]
    same = equal_width_bin(F.col("x"), F.lit(3.0), F.lit(3.0), 4)
    assert [r[0] for r in df.select(same).collect()] == [1, 1, 1]
