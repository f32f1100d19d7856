"""Dense numbering helpers against a brute-force numbering."""

import random

from pyspark.sql import functions as F

from aerostar.operators.ordering import block_offsets, number_by_batch, rank_positions, rank_unique, tasks_for


def test_rank_unique_matches_sorted_positions(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(-50_000, 400_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["r"] for r in rank_unique(df, "k", "r", start=5, block_bits=8).collect()}
    assert got == {k: i + 5 for i, k in enumerate(sorted(keys))}


def test_block_offsets_is_running_sum(spark):
    rows = [(b, (b * 7) % 5 + 1) for b in range(0, 5000, 3)]
    df = spark.createDataFrame(rows, "b long, w long")
    got = {r["b"]: r["o"] for r in block_offsets(df, "b", "w", "o", block_bits=4).collect()}
    run, want = 0, {}
    for b, w in rows:
        want[b] = run
        run += w
    assert got == want


def test_number_by_batch_orders_by_batch_then_key(spark):
    rows = [(3, "b"), (0, "z"), (3, "a"), (0, "y"), (7, "c"), (1, None)]
    df = spark.createDataFrame(rows, "first_batch long, name string")
    got = number_by_batch(df, "first_batch", [F.col("name").asc_nulls_last()], "id", start=10).collect()
    ids = {(r["first_batch"], r["name"]): r["id"] for r in got}
    assert ids == {(0, "y"): 11, (0, "z"): 12, (1, None): 13, (3, "a"): 14, (3, "b"): 15, (7, "c"): 16}


def test_positions_without_gaps_are_ranked_in_place(spark):
    def ranks(keys):
        df = spark.createDataFrame([(k,) for k in keys], "k long")
        found = rank_positions(df, "k", "r")
        return {(r["k"], r["r"]) for r in found.collect()}, "Exchange" in found._jdf.queryExecution().toString()

    dense = [*range(32_000, 33_500)]
    assert ranks(dense[::-1]) == ({(k, k - 32_000) for k in dense}, False)
    assert ranks([7, 3, 4, 40_000]) == ({(3, 0), (4, 1), (7, 2), (40_000, 3)}, True)
    assert ranks([1, 1, 3])[1] and ranks([1, 1, 4, 4])[1] and ranks([1, None, 3])[1]


def test_tasks_grow_with_the_rows_that_they_sort(spark):
    assert tasks_for(spark.range(0), 10) == 1
    assert tasks_for(spark.range(1_000), 10) == 100
    assert tasks_for(spark.range(4_000), 10) == 200
    assert tasks_for(spark.range(20_000), 10) == 500
