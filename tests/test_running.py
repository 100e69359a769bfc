"""Distributed running sums against a plain Python loop."""

import random

from pyspark.sql import functions as F

from shelfwise.operators.running import ordered_running_sum


def test_running_sum_across_blocks_matches_a_loop(spark):
    rnd = random.Random(11)
    rows = []
    # One hot group holding most rows, a few small ones, and a NULL group.
    for g, n in (("hot", 400), ("a", 5), ("b", 1), (None, 7)):
        for i in range(n):
            rows.append((g, f"k{i:04d}", rnd.choice([0, 1, 1, 2, 3, 50, 1000])))
    df = spark.createDataFrame(rows, "g string, k string, v bigint")
    got = ordered_running_sum(df, ["g"], [F.col("v").desc(), F.col("k").asc()], "v",
                              "run", blocks=16)
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        total = 0
        for r in members:
            total += r[2]
            expected[(g, r[1])] = total
    result = {(r.g, r.k): r.run for r in got.collect()}
    assert result == expected
    assert got.columns == ["g", "k", "v", "run"]


def test_running_sum_with_negative_values_over_many_blocks(spark):
    values = [(i * 37) % 23 - 11 for i in range(80)]
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, i int, v bigint")
    got = ordered_running_sum(df, ["g"], [F.col("i")], "v", blocks=6).orderBy("i").collect()
    assert [r.running for r in got] == [sum(values[:i + 1]) for i in range(80)]
