"""Nearest neighbours against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, step, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for q in np.flatnonzero(ids % step == 0):
        score = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def answers(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return dict(out)


def test_all_axes_give_brute_force(spark):
    """Probing everything is exact: many equal vectors, ties, and vectors of different lengths."""
    rng = np.random.default_rng(1)
    pool = rng.integers(-2, 3, (60, 5)).astype(float)
    pool = pool[np.abs(pool).sum(axis=1) > 0]
    rows = [(k, pool[0 if k % 3 == 0 else rng.integers(len(pool))].tolist(), 0) for k in range(400)]
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=7, tables=1, probes=16))
    assert got == brute(rows, 10, 7)


def test_recall(spark, data_dir):
    """Nine of ten true neighbours, although most of these vectors have no close ones."""
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    want = brute([tuple(r) for r in table.collect()], 20, 20)
    got = answers(nearest_neighbours(table, F.col("vec_id") % 20 == 0))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)


@pytest.mark.parametrize("lengths", ["one doubled", "0.7 to 1.3", "heavy tail"])
def test_recall_with_unequal_lengths(spark, data_dir, lengths):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()]
    rng = np.random.default_rng(3)
    factors = {"one doubled": np.where(np.arange(len(rows)) == 7, 2.0, 1.0), "0.7 to 1.3": rng.uniform(0.7, 1.3, len(rows)),
               "heavy tail": rng.lognormal(size=len(rows))}[lengths]
    rows = [(r[0], (np.array(r[1]) * f).tolist(), r[2]) for r, f in zip(rows, factors)]
    want = brute(rows, 20, 20)
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, None, 1), (3, [], 1), (4, [0.0, 0.0], 1),
            (5, [None, 1.0], 1), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 1.0], 1), (None, [1.0, 1.0], 1), (20, [0.0, -3.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as low", "3 as score")
    got = answers(nearest_neighbours(table, F.col("vec_id") % 20 == 0))
    assert got == {0: [(1, 0.5), (20, 0.0)], 20: [(0, 0.0), (1, -1.5)]}
    assert answers(nearest_neighbours(table.limit(0), F.lit(True))) == {}
