"""Rule semantics, suite sizes and the exact gate threshold."""

from aerostar.operators import quality as Q


def test_suite_sizes():
    assert [len(Q.BATCH_SUITES[t]) for t in ("dim_date", "dim_site", "dim_wavelength", "dim_weather", "fact")] == [
        12, 14, 8, 18, 12]
    assert len(Q.SUITE_FINE_ENRICHED) == 30


def test_mostly_boundary(spark):
    rows = [(0, i, None if i < 1 else 1.0) for i in range(100)] + [(1, i, None if i < 2 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "batch_no long, i long, v double")
    res = {r["batch_no"]: r for r in Q.evaluate(df, "t", [Q.not_null("v", 0.99)]).collect()}
    assert res[0]["success"] is True and res[0]["unexpected"] == 1
    assert res[1]["success"] is False and res[1]["unexpected"] == 2


def test_unique_counts_every_occurrence_and_null_skipped(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (0, 2), (0, None), (1, 5)], "batch_no long, k long")
    res = {r["batch_no"]: (r["evaluated"], r["unexpected"], r["success"])
           for r in Q.evaluate(df, "t", [Q.unique("k")]).collect()}
    assert res == {0: (3, 2, False), 1: (1, 0, True)}


def test_between_in_set_regex(spark):
    df = spark.createDataFrame([(0, 5.0, "fine", "2020-01-01", " "), (0, None, "mixed", "20-1-1", "x")],
                               "batch_no long, a double, t string, d string, s string")
    rules = [Q.between("a", 0, None), Q.in_set("t", ["fine", "coarse"]), Q.match_regex("d", r"^\d{4}-\d{2}-\d{2}$"),
             Q.not_match_regex("s", r"^\s*$")]
    res = {r["rule"]: (r["evaluated"], r["unexpected"], r["success"]) for r in Q.evaluate(df, "t", rules).collect()}
    assert res == {"between:a": (1, 0, True), "in_set:t": (2, 1, False), "match_regex:d": (2, 1, False),
                   "not_match_regex:s": (2, 1, False)}


def test_gate_accepts_exactly_085(spark):
    # Perfect dimension suites; facts pass 3 of 12, then 2 of 12.
    rows = []
    for b, fact_passed in ((0, 3), (1, 2)):
        rows += [(b, "fact", 12, fact_passed), (b, "dim_date", 12, 12), (b, "dim_site", 14, 14),
                 (b, "dim_wavelength", 8, 8), (b, "dim_weather", 0, 0)]
    scores = spark.createDataFrame(rows, "batch_no long, table_name string, n_rules int, n_passed int")
    from pyspark.sql import functions as F
    scores = scores.withColumn("score", F.when(F.col("n_rules") == 0, 1.0).otherwise(F.col("n_passed") / F.col("n_rules")))
    got = {r["batch_no"]: r["accepted"] for r in Q.gate(scores, Q.BATCH_SUITES, 0.85).collect()}
    assert got == {0: True, 1: False}


def test_table_score_threshold(spark):
    df = spark.createDataFrame([(1, 1.0)], "a long, b double")
    rules = [Q.not_null("a")] * 27 + [Q.between("b", 5, 6)] * 3
    assert Q.table_score(df, rules, 0.9).first()["passed"] is True
    rules = [Q.not_null("a")] * 26 + [Q.between("b", 5, 6)] * 4
    assert Q.table_score(df, rules, 0.9).first()["passed"] is False
