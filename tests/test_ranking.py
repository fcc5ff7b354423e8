"""Distributed ranking over many partitions against a sort in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logweave.operators.metrics import global_rank, ranked_top


def test_global_rank_many_partitions(spark):
    rng = random.Random(9)
    rows = [(f"ip{i:05d}", rng.randint(1, 40)) for i in range(5000)]
    df = spark.createDataFrame(rows, "ip string, cnts long").repartition(13)
    got = global_rank(df, [F.desc("cnts"), F.asc("ip")]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    ranked = sorted(((r.rank, r.ip, r.cnts) for r in got))
    assert [(ip, c) for _, ip, c in ranked] == want
    assert [rk for rk, _, _ in ranked] == list(range(1, len(rows) + 1))


def test_top_k_ties_by_value(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "v string, cnts long")
    got = [tuple(r) for r in ranked_top(df, [F.desc("cnts"), F.asc("v")], 3)
           .orderBy("rank").collect()]
    assert got == [("c", 5, 1), ("a", 2, 2), ("b", 2, 3)]
