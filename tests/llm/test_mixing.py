"""Raked weights against a plain numpy fit, and the sample's shares against the targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.mixing import calibrated


def test_equals_numpy_raking(documents):
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, (3, 2, 2))
    rows = [(k, "word " * 20, f"s{s}", f"l{lang}-{t}") for k, (s, lang, t) in enumerate(
        (s, lang, t) for (s, lang, t), n in np.ndenumerate(counts) for _ in range(n))]
    docs = documents(rows).withColumn("t", F.split("lang", "-")[1]).withColumn("lang", F.split("lang", "-")[0])
    targets = {"source": {"s0": 1, "s1": 1, "s2": 2}, "lang": {"l0": 0.5, "l1": 0.5}}
    got = calibrated(docs, topic=F.col("t"), targets=targets, temper=0.5).collect()
    weights, topic = counts.astype(float), np.sqrt(counts.sum(axis=(0, 1)))
    for _ in range(200):
        weights *= (np.array([.25, .25, .5]) / weights.sum(axis=(1, 2)))[:, None, None]
        weights *= (np.array([.5, .5]) / weights.sum(axis=(0, 2)))[None, :, None]
        weights *= (topic / topic.sum() / weights.sum(axis=(0, 1)))[None, None, :]
    rates = weights / counts
    # The scale at which the cells, none more than whole, give half of all tokens.
    low, high = 0.0, 1 / rates.min()
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (scale, high) if (counts * np.minimum(scale * rates, 1)).sum() < counts.sum() / 2 else (low, scale)
    for r in got:
        want = min(scale * rates[int(r.source[1]), int(r.lang[1]), int(r.t)], 1)
        assert r.mix.probability == pytest.approx(want, rel=0.01)


def test_sample_meets_the_targets(documents):
    """A third of all rows from one source; targets ask for equal sources."""
    docs = documents([(k, "some text " * 10, f"s{0 if k % 3 == 0 else k % 7}", "en") for k in range(9000)])
    even = {"source": {f"s{k}": 1.0 for k in range(7)}}
    sampled = calibrated(docs, targets=even).where("mix.sampled").groupBy("source").count().collect()
    shares = np.array([r["count"] for r in sampled]) / sum(r["count"] for r in sampled)
    assert len(shares) == 7 and np.abs(shares - 1 / 7).max() < 0.02


def test_a_rare_category_does_not_shrink_the_sample(documents):
    """One short text with a source and language of its own is kept whole; the rest still gives its half."""
    rows = [(k, "some text " * 10, f"s{k % 3}", "en") for k in range(4000)]
    got = calibrated(documents([*rows, (-1, "a rare text", "rare", "xx")])).select("doc_id", "mix.*").collect()
    expected = sum(r.probability * r.tokens for r in got)
    assert expected == pytest.approx(sum(r.tokens for r in got) / 2, rel=0.001)
    assert [r.probability for r in got if r.doc_id == -1] == [1.0]
    assert sum(r.sampled for r in got) > 1800


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "text", None, None), (None, "text"), (4, "text"), (4, "text")]).selectExpr(
        "*", "1 as tokens", "2 as topic", "3 as probability", "4 as doc")
    rows = calibrated(docs).collect()
    assert len(rows) == 6 and rows[0].asDict().keys() == {*docs.columns, "mix"}
    assert all(r.mix.sampled == (r.mix.probability == 1) or 0 < r.mix.probability < 1 for r in rows)
    assert all(r.mix.probability == 0 for r in rows if r.doc_id in (1, 2))
    assert calibrated(documents([])).collect() == []
