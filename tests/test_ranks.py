"""Exact per-group percentiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from reelhouse.operators.ranks import nearest_rank_percentiles


def _brute(rows, percents):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        vs = sorted(vs)
        n = len(vs)
        out[g] = (tuple(vs[math.ceil(n * p / 100) - 1] for p in percents), n, sum(vs), max(vs))
    return out


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_matches_brute_force(spark, partitions):
    rng = random.Random(3)
    rows = [("hot", rng.randint(-50, 10_000)) for _ in range(3000)]          # one group holds most rows
    rows += [("ties", 5) for _ in range(40)] + [("ties", 6)]                  # repeated values
    rows += [("one", 42)]                                                     # a single row
    rows += [(None, rng.randint(0, 9)) for _ in range(25)]                    # null key is its own group
    rows += [("neg", -v) for v in range(1, 12)]
    df = spark.createDataFrame(rows, "g string, v long")
    percents = [1, 50, 90, 99, 100]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        pct, stats = nearest_rank_percentiles(df, ["g"], "v", percents)
        got_p = {r["g"]: tuple(r[f"p{p}"] for p in percents) for r in pct.collect()}
        got_s = {r["g"]: (r["n"], r["total"], r["max"]) for r in stats.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = _brute(rows, percents)
    assert got_p == {g: w[0] for g, w in want.items()}
    assert got_s == {g: w[1:] for g, w in want.items()}
